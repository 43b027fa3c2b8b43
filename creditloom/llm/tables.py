"""Helpers for reading, keying, filtering and materializing corpus tables."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)

from creditloom.operators.skew import broadcast_if_small
from creditloom.sources.scratch import materialize

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Parquet options for already compressed rows of a megabyte or more.
_PACKED_PARQUET = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_as_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def valid_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD and nulls by empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def document_key() -> Column:
    """Return a join key that distinguishes documents even when ids are null or duplicated."""
    return struct(doc_id(), xxhash64(text_as_bytes()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``document_key`` appears in the single-column DataFrame ``keys``."""
    key_column = unique_column_name(docs, "unwanted")
    excluded_keys = broadcast_if_small(settle(keys.toDF(key_column)))
    return docs.join(excluded_keys, document_key() == col(key_column), "left_anti")


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def choose_partition_count(
    spark: SparkSession, n_bytes: int, partition_bytes: int
) -> int:
    """Return a partition count that meets the target partition size and uses every core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_bytes / partition_bytes)
    )


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Configure the session to reduce executor disk and memory usage.

    Inside the ``with`` block, shuffle files are deleted when their query ends instead of at a later
    garbage collection. If no Arrow batch size is configured, a small one is set, since an executor
    and its Python worker each hold several copies of a batch. The batch size is not restored on
    exit, because operators return lazily evaluated plans.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with frugally(df.sparkSession):
        return materialize(df)


def write_packed(df: DataFrame, path: str) -> DataFrame:
    """Write large binary rows to Parquet with small row groups, and read them back."""
    with frugally(df.sparkSession):
        df.write.options(**_PACKED_PARQUET).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
