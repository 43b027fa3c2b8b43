"""Skew-aware exact deduplication that avoids shuffling large duplicate groups.

Texts are duplicates if they are identical after ASCII lowercasing. Misra-Gries summaries find the
frequent digests, and an exact aggregation picks the id to keep for each. These heavy hitters are
broadcast, so their rows are resolved map-side. Only the remaining digests, which include no hot
keys, are shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    desc_nulls_last,
    row_number,
)

from creditloom.llm import tables

_COUNTERS = 10_000
_SUMMARY = pa.schema({"text_sha256": pa.string(), "weight": pa.int64()})

EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                            'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def text_digest() -> Column:
    """Return the SHA-256 hex digest of the normalised text."""

    @arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        digests = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in texts]
        return pa.array(digests, pa.string())

    return digest(tables.text_as_bytes())


def misra_gries(batches: Iterable[pa.Array], counters: int) -> tuple[pa.Table, int]:
    """Return a summary of at most ``counters`` weighted digests, and the input count ``n``.

    Each weight (0 for an absent digest) is at most ``n / (counters + 1)`` below the true count.
    """
    summary, n_seen = _SUMMARY.empty_table(), 0
    for digests in batches:
        n_seen += len(digests)
        new_rows = pa.table([digests, np.ones(len(digests), np.int64)], schema=_SUMMARY)
        groups = pa.concat_tables([summary, new_rows]).group_by(
            "text_sha256", use_threads=False
        )
        merged = groups.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([merged["text_sha256"], weights], schema=_SUMMARY).filter(
            weights > 0
        )
    return summary, n_seen


def find_heavy_hitters(digests: DataFrame, counters: int = _COUNTERS) -> DataFrame:
    """Return exact ``(text_sha256, keep_id, group_size)`` for up to ``counters`` frequent digests.

    Includes every duplicated digest that accounts for more than ``2 / (counters + 1)`` of the rows.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary, n_seen = misra_gries(
            (batch["text_sha256"] for batch in batches), counters
        )
        yield from summary.to_batches()
        yield pa.record_batch([[None], [n_seen]], schema=_SUMMARY)

    merged = tables.settle(
        digests.select("text_sha256")
        .mapInArrow(summarise_partition, "text_sha256 string, weight bigint")
        .groupBy("text_sha256")
        .agg(F.sum("weight").alias("weight"))
    )
    is_total = col("text_sha256").isNull()
    n_rows = merged.filter(is_total).agg(F.sum("weight")).first()[0] or 0
    # The weights sum to at most the row count, which bounds the number of candidates.
    candidates = merged.filter(
        ~is_total & (col("weight") > max(1, n_rows // (counters + 1)))
    )
    return tables.settle(
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )


def _digests(docs: DataFrame) -> DataFrame:
    return tables.settle(
        docs.select(tables.doc_id(), text_digest().alias("text_sha256"))
    )


def find_exact_duplicates(docs: DataFrame, counters: int = _COUNTERS) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row.

    Each duplicate group keeps its largest id, or null if all its ids are null. Null and empty texts
    form one group. Identical rows each count towards ``group_size`` and share the ``kept`` value.
    """
    digests = _digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("text_sha256")
    non_skewed = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    resolved = digests.join(heavy_hitters, "text_sha256").unionByName(non_skewed)
    return resolved.select("doc_id", "keep_id", "group_size", is_kept, "text_sha256")


def drop_exact_duplicates(docs: DataFrame, counters: int = _COUNTERS) -> DataFrame:
    """Keep exactly one row per normalised text, chosen as in ``find_exact_duplicates``.

    Ties on id are broken by ascending text, and any remaining ties arbitrarily.
    """
    digest_col, hot_digest_col, keep_id_col, rank_col = (
        tables.unique_column_name(docs, name)
        for name in ("digest", "frequent", "keep_id", "place")
    )
    heavy_hitters = find_heavy_hitters(_digests(docs), counters).select(
        "text_sha256", "keep_id"
    )
    is_hot_duplicate = (col(digest_col) == col(hot_digest_col)) & ~col(
        "doc_id"
    ).eqNullSafe(col(keep_id_col))
    dedup_window = Window.partitionBy(digest_col).orderBy(
        desc_nulls_last("doc_id"), "text"
    )
    return (
        docs.withColumn(digest_col, text_digest())
        .join(
            broadcast(heavy_hitters.toDF(hot_digest_col, keep_id_col)),
            is_hot_duplicate,
            "left_anti",
        )
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(digest_col, rank_col)
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id kept for that group."""
    return find_exact_duplicates(tables.read_corpus(spark, data_dir))
