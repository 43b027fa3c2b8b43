"""Byte-level BPE that encodes each distinct word in the corpus only once.

1. Documents are batched into *blocks* and split into words. Each block is dictionary-encoded: it
   stores its distinct words and a word index for every position.
2. The words are hash-partitioned into *buckets*. Each bucket encodes its distinct words once and
   emits their token ids for every block that contains them.
3. The token ids are joined back to the blocks and reassembled by position.

Even the most frequent word is shuffled only once per block, which avoids skew. All words for a
given block and bucket are shuffled as a single compressed row.
"""

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    inline,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm import tables
from creditloom.llm.arrays import (
    binary_array,
    concat_lists,
    flatten_bytes,
    unpack_int_lists,
    list_array,
    lengths_to_offsets,
    positions_by_value,
    rebatch_by_bytes,
    iter_slices,
)
from creditloom.llm.planes import pack_planes, unpack_planes
from creditloom.llm.tokenizing import distinct_pieces, tokenizer_file
from creditloom.sources.scratch import create_scratch_folder

# The published pre-tokenization pattern for the 50,000-token byte-level vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
# Word indices take one byte each. This value means the actual index is in an overflow list.
_RARE_WORD_MARKER = 255
_BLOCK_BYTES = 16 << 20
_ITEMS_PER_STEP = 1 << 16
_PIECES_PER_STEP = 1 << 10

_WORDS = pa.list_(pa.binary())
_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "words_per_doc": pa.binary(),
        "word_at": pa.binary(),
        "rare_word_at": pa.binary(),
        "bucket_of_word": pa.binary(),
        "requests": pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.binary()})),
    }
)
_ENCODED_WORDS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "bucket": pa.int32(),
        "lengths": pa.binary(),
        "ids": pa.binary(),
    }
)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also token ids."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no token")
    return ranks


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word by merging adjacent pairs in ascending rank order, leftmost first on ties.

    A heap of candidate merges keeps the runtime near linear, even for multi-megabyte words.
    """
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    # Indexed by a token's start offset: its end (0 once absorbed) and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    merges = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(merges)
    while merges:
        _, start, end = heapq.heappop(merges)
        middle = ends[start]
        if not 0 < middle < size or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(merges, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Return ``(doc_id, ids)`` for every row, including duplicates and rows with a null id.

    Empty text yields no ids, and special tokens are encoded as ordinary text. Each block holds
    about ``block_bytes`` of text and there are as many buckets as blocks, so ``block_bytes``
    bounds task memory in every step.
    """
    blocks = _encode_blocks(docs, ranks, block_bytes)
    return blocks.mapInArrow(_assemble_blocks, "doc_id bigint, ids array<int>")


def _encode_blocks(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int
) -> DataFrame:
    """Batch documents into blocks and join each block to the token ids of its words."""
    spark = docs.sparkSession
    n_buckets = tables.choose_partition_count(
        spark, tables.total_text_bytes(docs), block_bytes
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, block_bytes):
            yield pa.RecordBatch.from_pylist(
                [_split_block(batch, n_buckets)], _BLOCK_SCHEMA
            )

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[bytes, bytes] = {}
        for batch in batches:
            encoded_rows = [
                _encode_words(request, cache, ranks) for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(encoded_rows, _ENCODED_WORDS_SCHEMA)

    # Materialize the blocks so that their ids and contents are stable across task retries.
    blocks = tables.write_packed(
        docs.select(tables.doc_id(), tables.valid_text())
        .mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        .withColumn("block", monotonically_increasing_id()),
        f"{create_scratch_folder(spark)}/blocks",
    )
    encoded_words = (
        blocks.select("block", inline("requests"))
        .groupBy("bucket")
        .applyInArrow(encode_bucket, from_arrow_schema(_ENCODED_WORDS_SCHEMA))
        .groupBy("block")
        .agg(collect_list(struct("bucket", "lengths", "ids")).alias("answers"))
    )
    return blocks.drop("requests").join(encoded_words.hint("merge"), "block", "left")


def _split_words(texts: pa.Array) -> tuple[pa.BinaryArray, pa.ListArray]:
    """Return the distinct words, and each text as a list of indices into them."""
    pieces, piece_idx, offsets = distinct_pieces(texts)
    find_words = regex.compile(WORD_PATTERN).findall
    chunks = (
        pa.array(map(find_words, chunk), _WORDS)
        for chunk in batched(pieces, _PIECES_PER_STEP)
    )
    matches = pa.concat_arrays([pa.array([], _WORDS), *chunks])
    words = matches.values.dictionary_encode()
    return words.dictionary, concat_lists(
        list_array(words.indices, matches.offsets), piece_idx, offsets
    )


def _split_block(batch: pa.RecordBatch, n_buckets: int) -> dict:
    words, indices_by_doc = _split_words(batch["text"])
    pa.default_memory_pool().release_unused()
    word_idx = indices_by_doc.values.to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words)
    )
    buckets = (hashes % n_buckets).astype(np.int32)

    # Give frequent words small indices and sort similar words together to improve compression.
    counts = np.bincount(word_idx, minlength=len(words))
    order = pc.sort_indices(
        pa.table({"count": counts, "bucket": buckets, "word": words}),
        [("count", "descending"), ("bucket", "ascending"), ("word", "ascending")],
    ).to_numpy()
    words, buckets = words.take(order).to_numpy(zero_copy_only=False), buckets[order]
    word_idx = _invert_permutation(order)[word_idx]
    compress = zstandard.ZstdCompressor(level=9).compress
    return {
        "doc_ids": batch["doc_id"].to_pylist(),
        "words_per_doc": pack_planes(np.diff(indices_by_doc.offsets)),
        "word_at": pack_planes(np.minimum(word_idx, _RARE_WORD_MARKER)),
        "rare_word_at": pack_planes(word_idx[word_idx >= _RARE_WORD_MARKER]),
        "bucket_of_word": pack_planes(buckets),
        "requests": [
            {"bucket": bucket, "words": compress(_WORD_SEPARATOR.join(words[indices]))}
            for bucket, indices in positions_by_value(buckets)
        ],
    }


def _encode_words(
    request: dict, cache: dict[bytes, bytes], ranks: Mapping[bytes, int]
) -> dict:
    words = zstandard.decompress(request["words"]).split(_WORD_SEPARATOR)
    for word in words:
        if word not in cache:
            cache[word] = array("i", merge_word(word, ranks)).tobytes()
    ids = unpack_int_lists([cache[word] for word in words])
    return {
        "block": request["block"],
        "bucket": request["bucket"],
        "lengths": pack_planes(np.diff(ids.offsets)),
        "ids": pack_planes(ids.values.to_numpy()),
    }


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            yield from _assemble_block(block.as_py())


def _assemble_block(block: dict) -> Iterator[pa.RecordBatch]:
    encoded_rows = sorted(block["answers"] or [], key=lambda row: row["bucket"])
    ids, lengths = (
        _unpack_all([row[name] for row in encoded_rows]) for name in ("ids", "lengths")
    )
    ids_by_bucket = list_array(ids, lengths_to_offsets(lengths))
    positions = _invert_permutation(
        np.argsort(unpack_planes(block["bucket_of_word"]), kind="stable")
    )
    ids_by_word = ids_by_bucket.take(positions)

    doc_ids = pa.array(block["doc_ids"], pa.int64())
    word_idx = unpack_planes(block["word_at"], np.int32)
    word_idx[word_idx == _RARE_WORD_MARKER] = unpack_planes(
        block["rare_word_at"], np.int32
    )
    offsets = lengths_to_offsets(unpack_planes(block["words_per_doc"]))
    for start, stop in iter_slices(offsets, _ITEMS_PER_STEP):
        bounds = offsets[start : stop + 1]
        ids = concat_lists(
            ids_by_word, word_idx[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        yield pa.record_batch({"doc_id": doc_ids[start:stop], "ids": ids})


def _unpack_all(packed: Sequence[bytes]) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int32), *(unpack_planes(p, np.int32) for p in packed)]
    )


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def decode(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Decode a list of token ids to bytes; null if the list is null or contains an unknown id.

    The token lookup table is no larger than the vocabulary, so it is shipped to every task for a
    map-side join. This preserves token order and avoids a shuffle.
    """
    decoder = _make_decoder(ranks)

    @arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return decoder(id_lists)

    return decoded((col(ids) if isinstance(ids, str) else ids).cast("array<int>"))


def _make_decoder(
    ranks: Mapping[bytes, int],
) -> Callable[[pa.ListArray], pa.BinaryArray]:
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    # The last entry is null, and all out-of-range ids map to it.
    token_bytes = pa.array(
        map(tokens_by_id.get, range(max(tokens_by_id) + 2)), pa.binary()
    )

    def decode_chunk(id_lists: pa.ListArray, offsets: np.ndarray) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = token_bytes.take(np.minimum(flat_ids, len(token_bytes) - 1))
        unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        is_valid = pc.and_(
            id_lists.is_valid(), np.diff(np.searchsorted(unknown_idx, offsets)) == 0
        )
        data, token_offsets = flatten_bytes(tokens)
        decoded = binary_array(data, token_offsets[offsets]).cast(pa.binary())
        return pc.if_else(is_valid, decoded, None)

    def decode_in_chunks(id_lists: pa.ListArray) -> pa.BinaryArray:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        chunks = [
            decode_chunk(
                id_lists[start:stop], offsets[start : stop + 1] - offsets[start]
            )
            for start, stop in iter_slices(offsets, _ITEMS_PER_STEP)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return decode_in_chunks


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids, decoded_sha256)`` using the multilingual vocabulary.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task, not two.
    """
    ranks = read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir))
    decoder = _make_decoder(ranks)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _assemble_blocks(batches):
            digests = [
                hashlib.sha256(text).hexdigest()
                for text in decoder(batch["ids"]).to_pylist()
            ]
            yield batch.append_column("decoded_sha256", pa.array(digests, pa.string()))

    return (
        _encode_blocks(docs, ranks, _BLOCK_BYTES)
        .mapInArrow(round_trip, "doc_id bigint, ids array<int>, decoded_sha256 string")
        .select(
            "doc_id",
            F.size("ids").cast("bigint").alias("n_tokens"),
            "ids",
            "decoded_sha256",
        )
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its ids and of the decoded bytes."""
    encoded = encode_and_decode(tables.read_corpus(spark, data_dir), tokenizer_dir)
    ids_sha256 = sha2(concat_ws(",", col("ids").cast("array<string>")), 256)
    return encoded.select(
        "doc_id", "n_tokens", ids_sha256.alias("ids_sha256"), "decoded_sha256"
    )
