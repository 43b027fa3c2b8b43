"""Exact substring deduplication: remove byte spans that also occur in an earlier document.

All suffixes in the corpus are radix-sorted, but only up to the minimum match length. The first sort
key is the route hash (see ``suffix_sort``): one half selects the *bucket* that a task sorts, and
the other half, the *tag*, is the leading key of that sort. The rest is compared byte by byte, so
hash collisions cannot cause false matches.

Two measures limit bucket skew. Identical runs are deduplicated map-side, so their bytes are
shuffled once per batch. Hot routes, which have many distinct runs, are split by the full window.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm import tables
from creditloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    positions_by_value,
    concat_ranges,
    rebatch_by_bytes,
    run_offsets,
    iter_slices,
)
from creditloom.llm.planes import pack_planes, unpack_planes
from creditloom.llm.suffix_sort import (
    find_later_repeats,
    route_runs,
    mix_hashes,
    words_at_every_byte,
)

_BYTES_PER_STEP = 1 << 17
_SUFFIXES_PER_STEP = 1 << 16
_HOT_ROUTES_PER_BUCKET = 4

# A packet holds one batch's runs for one bucket. Null tag and bytes mark repeats already found.
_RUN_COLUMNS = ("doc_id", "text_crc32", "start", "length")
_PACKET = pa.schema(
    {
        "bucket": pa.int32(),
        **dict.fromkeys([*_RUN_COLUMNS, "tag", "bytes"], pa.binary()),
    }
)
_SPANS = "doc_id bigint, text_crc32 bigint, start bigint, length bigint"
_RESULT = (
    "doc_id bigint, n_bytes bigint, n_removed bigint,"
    " spans array<struct<start: bigint, stop: bigint>>, kept binary"
)


def remove_repeated_spans(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove repeated spans, returning ``(doc_id, n_bytes, n_removed, spans, kept)`` per row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs in the input text
    of a smaller ``doc_id``. ``spans`` are the maximal removed byte ranges. ``kept`` is the remaining
    text, as binary because a span may end inside a character. Repeats within one id are kept, so
    duplicate rows do not erase each other. Rows with a null id cannot be ordered: they are unchanged
    and do not affect others. A task sorts the suffixes of about ``bucket_bytes`` of text at a time.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(tables.doc_id(), tables.text_as_bytes())
    texts = texts.withColumn("text_crc32", crc32("text"))
    texts_with_id = texts.where(col("doc_id").isNotNull())
    n_buckets = tables.choose_partition_count(
        docs.sparkSession, tables.total_text_bytes(docs), bucket_bytes
    )
    hot_routes = _find_hot_routes(texts_with_id, window, n_buckets, bucket_bytes)

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in rebatch_by_bytes(
            _extract_runs(batches, window, hot_routes), 2 * bucket_bytes, "bytes"
        ):
            yield pa.RecordBatch.from_pylist(list(_pack_runs(runs, n_buckets)), _PACKET)

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _repeats_in_bucket(batches, window)

    def drop_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, rebatch_by_bytes(batches, bucket_bytes // 4))

    # Sort so that a retried task produces the same batches and packets.
    spans = tables.settle(
        texts_with_id.sortWithinPartitions("doc_id", "text_crc32")
        .mapInArrow(partition_runs, from_arrow_schema(_PACKET))
        .groupBy("bucket")
        .applyInArrow(find_repeats, _SPANS)
        .groupBy("doc_id", "text_crc32")
        .agg(sort_array(collect_list(struct("start", "length"))).alias("spans"))
    )
    return texts.join(spans, ["doc_id", "text_crc32"], "left").mapInArrow(
        drop_spans, _RESULT
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], window: int, hot_routes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BYTES_PER_STEP):
        data, offsets = flatten_bytes(batch["text"])
        starts, n_windows, routes = route_runs(data, offsets, window, hot_routes)
        if not len(starts):
            continue
        rows = np.searchsorted(offsets, starts, "right") - 1
        lengths = n_windows + window - 1
        max_length = lengths.max()
        padded = sliding_window_view(np.pad(data, (0, max_length)), max_length)[starts]
        in_run = np.tri(max_length + 1, max_length, -1, bool)[lengths]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_crc32": batch["text_crc32"].take(rows),
                "start": starts - offsets[rows],
                "length": lengths,
                "route": routes,
                "bytes": binary_array(padded[in_run], lengths_to_offsets(lengths)),
            }
        )


def _find_hot_routes(
    texts: DataFrame, window: int, n_buckets: int, batch_bytes: int
) -> np.ndarray:
    """Return routes with enough distinct runs to skew a bucket, at most a few per bucket."""
    limit = n_buckets * _HOT_ROUTES_PER_BUCKET
    no_routes = np.empty(0, np.uint64)

    def hash_runs(chunk: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(chunk["text"])
        starts, n_windows, routes = route_runs(data, offsets, window, no_routes)
        words = words_at_every_byte(data)
        last = starts + np.maximum(n_windows + window - 9, 0)
        return np.array([routes, mix_hashes(routes ^ words[starts]) ^ words[last]])

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, batch_bytes):
            routes, hashes = np.hstack(
                [*map(hash_runs, rebatch_by_bytes([batch], _BYTES_PER_STEP))]
            )
            _, unique_indices = np.unique(hashes, return_index=True)
            routes, counts = np.unique(routes[unique_indices], return_counts=True)
            is_frequent = 2 * limit * (counts - 1) > len(hashes)
            routes = routes[is_frequent].view(np.int64)
            counts = counts[is_frequent]
            yield pa.record_batch({"route": routes, "n_runs": counts})
            yield pa.record_batch(
                {"route": pa.nulls(1, pa.int64()), "n_runs": [len(hashes)]}
            )

    counts = tables.settle(
        texts.select("text")
        .mapInArrow(count_runs, "route bigint, n_runs bigint")
        .groupBy("route")
        .agg(F.sum("n_runs").alias("n_runs"))
    )
    is_total = col("route").isNull()
    n_runs = counts.where(is_total).agg(F.sum("n_runs")).first()[0] or 0
    hot_routes = counts.where(~is_total & (col("n_runs") > n_runs // limit))
    return hot_routes.toArrow()["route"].to_numpy().view(np.uint64)


def _pack_runs(runs: pa.RecordBatch, n_buckets: int) -> Iterator[dict]:
    columns = {name: runs[name].to_numpy() for name in _RUN_COLUMNS}
    content_ids = runs["bytes"].dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, content_ids, columns["doc_id"])
    is_repeat = columns["doc_id"] > min_doc_ids[content_ids]
    routes = mix_hashes(runs["route"].to_numpy())
    buckets = (routes >> 32) % n_buckets
    tags = routes.astype(np.uint32)

    if is_repeat.any():
        repeats = _merge_adjacent_spans(
            {name: values[is_repeat] for name, values in columns.items()}
        )
        any_bucket = int(routes.sum() % n_buckets)
        yield {"bucket": any_bucket} | {
            name: pack_planes(repeats[name]) for name in _RUN_COLUMNS
        }
    unresolved_runs = np.flatnonzero(~is_repeat)
    compressor = zstandard.ZstdCompressor()
    for bucket, positions in positions_by_value(buckets[unresolved_runs]):
        indices = unresolved_runs[positions]
        yield {
            "bucket": bucket,
            **{name: pack_planes(values[indices]) for name, values in columns.items()},
            "tag": pack_planes(tags[indices]),
            "bytes": compressor.compress(flatten_bytes(runs["bytes"].take(indices))[0]),
        }


def _repeats_in_bucket(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    packets = []
    for packet in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        if packet["bytes"] is None:
            yield pa.record_batch(
                {name: unpack_planes(packet[name]) for name in _RUN_COLUMNS}
            )
        else:
            packets.append(packet)
    if not packets:
        return
    runs, words = _runs_with_shared_tags(packets)
    n_windows = runs["length"] - window + 1
    tag_offsets = run_offsets(runs["tag"])
    for start, stop in iter_slices(
        lengths_to_offsets(n_windows)[tag_offsets], _SUFFIXES_PER_STEP
    ):
        selected = np.arange(tag_offsets[start], tag_offsets[stop])
        run = np.repeat(selected, n_windows[selected])
        positions = concat_ranges(runs["place"][selected], n_windows[selected])
        matches = find_later_repeats(
            words, positions, runs["tag"][run], runs["doc_id"][run], window
        )
        run = run[matches]
        repeats = {
            "doc_id": runs["doc_id"][run],
            "text_crc32": runs["text_crc32"][run],
            "start": runs["start"][run] + positions[matches] - runs["place"][run],
            "length": np.full(len(matches), window),
        }
        yield pa.record_batch(_merge_adjacent_spans(repeats))


def _runs_with_shared_tags(
    packets: list[dict],
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Sort runs by tag and id (the first radix pass), keeping tags shared by several documents."""

    def unpack_column(name: str) -> np.ndarray:
        return np.concatenate([unpack_planes(packet[name]) for packet in packets])

    tags = unpack_column("tag")
    doc_ids = unpack_column("doc_id")
    order = np.lexsort((doc_ids, tags))
    tag_offsets = run_offsets(tags[order])
    is_shared = doc_ids[order[tag_offsets[:-1]]] != doc_ids[order[tag_offsets[1:] - 1]]
    order = order[np.repeat(is_shared, np.diff(tag_offsets))]
    is_selected = np.zeros(len(tags), bool)
    is_selected[order] = True

    selected_bytes, offset = [], 0
    for packet in packets:
        lengths = unpack_planes(packet["length"])
        data = np.frombuffer(zstandard.decompress(packet["bytes"]), np.uint8)
        selected_bytes.append(
            data[np.repeat(is_selected[offset : offset + len(lengths)], lengths)]
        )
        offset += len(lengths)
    runs = {name: unpack_column(name)[order] for name in (*_RUN_COLUMNS, "tag")}
    runs["place"] = lengths_to_offsets(unpack_column("length") * is_selected)[order]
    return runs, words_at_every_byte(np.concatenate(selected_bytes))


def _merge_adjacent_spans(spans: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Merge each span into the previous one if it extends that span in the same text."""
    doc_id, crc, start, length = (spans[name] for name in _RUN_COLUMNS)
    stop = start + length
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (doc_id[1:] != doc_id[:-1]) | (crc[1:] != crc[:-1])
    is_boundary[1:-1] |= (
        (start[1:] < start[:-1]) | (start[1:] > stop[:-1]) | (stop[1:] < stop[:-1])
    )
    first_spans = {name: values[is_boundary[:-1]] for name, values in spans.items()}
    return first_spans | {"length": stop[is_boundary[1:]] - first_spans["start"]}


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's sorted spans where they overlap or touch, and remove those byte ranges."""
    data, offsets = flatten_bytes(batch["text"])
    n_spans = pc.list_value_length(batch["spans"]).fill_null(0).to_numpy()
    rows = np.repeat(np.arange(len(batch)), n_spans)
    starts, lengths = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    starts = starts + offsets[rows]
    max_stop = np.maximum.accumulate(starts + lengths)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > max_stop[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    stops = max_stop[is_boundary[1:]]

    segment_lengths = np.diff(
        np.r_[0, np.column_stack([starts, stops]).ravel(), len(data)]
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    removed_offsets = lengths_to_offsets(stops - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_offsets),
            "spans": list_array(spans, span_offsets),
            "kept": binary_array(retained_bytes, offsets - removed_offsets).cast(
                pa.binary()
            ),
        }
    )


def repeated_span_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 50 bytes found in earlier documents, and summarize each result."""
    return remove_repeated_spans(tables.read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
