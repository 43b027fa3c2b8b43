"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from creditloom.sources.files import TemporaryFolder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return TemporaryFolder(spark, _get_scratch_root(spark)).path


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir or create_scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream steps accurate size statistics and column
    pruning.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def briefly_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the ``with`` block exits."""
    temp_dir = TemporaryFolder(rows.sparkSession, _get_scratch_root(rows.sparkSession))
    try:
        yield _write_and_read(rows, temp_dir.path)
    finally:
        temp_dir.remove()


def _write_and_read(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory for Spark ML's iterative algorithms if none is set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
