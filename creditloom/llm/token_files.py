"""Store a corpus as a single stream of token ids in compressed byte planes.

Directory layout:

* ``chunks``: one Parquet file per ``doc_id`` range, one row per *chunk* of whole documents. A
  chunk's token ids are split into fixed-size blocks (the last may be shorter), each encoded by the
  ``planes`` module. Parquet is only a container, so that Spark can commit and split the files.
* ``index``: each chunk's position in the stream and its first and last document ids.
* ``manifest.json``: the tokenizer, the sizes and each file's start offset. It is written last, so
  a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.functions.literals import literal_rows
from creditloom.llm import tables
from creditloom.llm.arrays import binary_array, lengths_to_offsets, rebatch_by_bytes
from creditloom.llm.planes import pack_planes, unpack_planes
from creditloom.llm.tokenizing import BATCH_BYTES, TextEncoder, tokenizer_file
from creditloom.sources import files
from creditloom.sources.scratch import resolve_output_folder

_CHUNK = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "blocks": pa.list_(pa.binary()),
    }
)


class TokenFiles:
    """Reader for a stored token stream. Returns ``ids`` as little-endian uint32 values."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = files.read_json(spark, f"{path}/manifest.json")
        self.index = spark.read.parquet(f"{path}/index")
        self._chunks = spark.read.schema(from_arrow_schema(_CHUNK)).parquet(
            f"{path}/chunks"
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset."""
        return self._unpack(self._chunks)

    def documents_between(self, start: int, stop: int) -> DataFrame:
        """Return documents overlapping token range ``[start, stop)``, reading only their chunks."""
        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        part, offset = col("part"), col("offset")
        chunk_key = struct(part, offset)
        first, last = (
            self.index.where(overlaps).agg(F.min(chunk_key), F.max(chunk_key)).first()
        )
        if first is None:
            return self._unpack(self._chunks.where(lit(False)))
        from_first = (part > first.part) | (
            (part == first.part) & (offset >= first.offset)
        )
        to_last = (part < last.part) | ((part == last.part) & (offset <= last.offset))
        return self._unpack(self._chunks.where(from_first & to_last)).where(overlaps)

    def _unpack(self, chunks: DataFrame) -> DataFrame:
        part_starts = dict(self.manifest["part_starts"])

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                row.as_py() for batch in batches for row in batch.to_struct_array()
            ):
                ids = np.concatenate(
                    [unpack_planes(block, np.uint32) for block in chunk["blocks"]]
                )
                lengths = unpack_planes(chunk["lengths"])
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                        "start": part_starts[chunk["part"]]
                        + chunk["offset"]
                        + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": binary_array(ids, ids.itemsize * offsets).cast(
                            pa.binary()
                        ),
                    }
                )

        return chunks.mapInArrow(
            unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def write_token_files(
    docs: DataFrame,
    encoder: TextEncoder,
    path: str,
    end_id: int,
    block_ids: int = 1 << 16,
    chunk_bytes: int = BATCH_BYTES,
    partition_bytes: int = 256 << 20,
) -> TokenFiles:
    """Tokenize documents into a new directory in ``doc_id`` order, appending ``end_id`` to each.

    A chunk covers about ``chunk_bytes`` of text and a file about ``partition_bytes``. Rows are not
    deduplicated. Null ids sort first, ties are broken by a hash of the text, and an empty text is
    encoded as just ``end_id``.
    """
    spark = docs.sparkSession

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, token_offset = encoder.start(), 0
        for batch in rebatch_by_bytes(batches, chunk_bytes):
            encoded = encode(batch["text"])
            doc_ids = batch["doc_id"].to_pylist()
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().view(np.uint32), offsets[1:], end_id
            )
            blocks = np.split(ids, range(block_ids, len(ids), block_ids))
            chunk = {
                "part": TaskContext.get().partitionId(),
                "offset": token_offset,
                "n_tokens": len(ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "doc_ids": doc_ids,
                "lengths": pack_planes(np.diff(offsets) + 1),
                "blocks": [pack_planes(block) for block in blocks],
            }
            token_offset += len(ids)
            yield pa.RecordBatch.from_pylist([chunk], _CHUNK)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        docs.select(tables.doc_id(), "text")
        .repartitionByRange(
            tables.choose_partition_count(
                spark, tables.total_text_bytes(docs), partition_bytes
            ),
            *sort_keys,
        )
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", tables.valid_text())
    )
    packed = sorted_docs.mapInArrow(pack, from_arrow_schema(_CHUNK))
    chunks = tables.write_packed(packed, f"{path}/chunks")

    part_sizes = dict(sorted(chunks.groupBy("part").agg(F.sum("n_tokens")).collect()))
    *starts, n_tokens = lengths_to_offsets(list(part_sizes.values())).tolist()
    part_starts = list(zip(part_sizes, starts))
    joined = chunks.join(
        literal_rows(spark, part_starts, "part int, part_start bigint"), "part"
    )
    start = (col("part_start") + col("offset")).alias("start")
    index = joined.select(
        "part", "offset", start, "n_tokens", "first_doc_id", "last_doc_id"
    )
    index.write.parquet(f"{path}/index")
    manifest = {
        "tokenizer": encoder.version,
        "end_id": end_id,
        "block_ids": block_ids,
        "n_tokens": n_tokens,
        "part_starts": part_starts,
    }
    files.create_json(spark, f"{path}/manifest.json", manifest)
    return TokenFiles(spark, path)


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and return each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    token_files = write_token_files(
        tables.read_corpus(spark, data_dir), encoder, path, end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)
