"""File stream sources and exactly-once micro-batch writes."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from creditloom.operators.skew import broadcast_if_small
from creditloom.sources.schemas import schema_ddl
from creditloom.sources.scratch import briefly_materialized
from creditloom.sources.store import StoredTable

# Session config key and default for the maximum input bytes per micro-batch.
BATCH_BYTES_SETTING = "spark.creditloom.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = 8 << 30

# The streams accept arbitrarily late data, so state cannot be evicted. RocksDB keeps it off-heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's database preallocates 4 MB of disk on every start, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive file stream reader that splits a backlog into size-limited batches."""
    return spark.readStream.options(
        recursiveFileLookup="true",
        # By default Spark ignores files modified more than a week before the newest file.
        maxFileAge="36500d",
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES)
        ),
    )


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, columns: Iterable[str]
) -> DataFrame:
    """Stream incoming Parquet files using the table's declared schema."""
    return (
        create_file_stream_reader(spark)
        .schema(schema_ddl(table_name, columns))
        .parquet(input_dir)
    )


class MicroBatch:
    """A micro-batch with idempotent writes to its output tables.

    Spark reprocesses an interrupted batch on restart. Each table records its latest batch ID in
    the same commit as that batch's rows, so a retry writes no duplicates.
    """

    def __init__(
        self,
        batch_df: DataFrame,
        batch_id: int,
        get_table: Callable[[str], StoredTable],
    ):
        self.rows = batch_df
        self.table = get_table
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.facts = {"query_id": query_id, "batch_id": batch_id}

    def narrowing(self, key: str) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters a static table to rows matching this batch's keys.

        The key range predicate enables file skipping. The keys of a small batch are broadcast to
        avoid shuffling the table.
        """
        n_rows, min_key, max_key = self.rows.agg(
            count("*"), F.min(key), F.max(key)
        ).first()
        batch_keys = broadcast_if_small(self.rows.select(key).distinct(), n_rows)
        in_range = col(key).between(min_key, max_key)
        return lambda df: df.filter(in_range).join(batch_keys, key, "left_semi")

    def _is_due(self, table: StoredTable) -> bool:
        if table.exists and table.facts.get("query_id") != self.facts["query_id"]:
            raise RuntimeError(
                f"{table.path} was not written from this stream's checkpoint"
            )
        return table.facts.get("batch_id", -1) < self.facts["batch_id"]

    def append(self, name: str, df: DataFrame) -> None:
        if self._is_due(table := self.table(name)):
            table.append(df, **self.facts)

    def upsert(self, name: str, df: DataFrame, key: list[str]) -> None:
        if self._is_due(table := self.table(name)):
            table.upsert(df, key, **self.facts)


def start_micro_batch_stream(
    stream_df: DataFrame,
    write_batch: Callable[[MicroBatch], None],
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a stream that passes each micro-batch's new and updated rows to ``write_batch``.

    The query triggers every ``interval``, such as '1 minute'. Without an interval it processes all
    available files and then stops.
    """

    @cache
    def get_output_table(name: str) -> StoredTable:
        return StoredTable(stream_df.sparkSession, f"{output_dir}/{name}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, so state is updated even if every table skips the write.
        with briefly_materialized(batch_df) as materialized_df:
            write_batch(MicroBatch(materialized_df, batch_id, get_output_table))

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_state_store_defaults(stream_df.sparkSession):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults. A stream copies the config at start, so it keeps them."""
    defaults = dict(_STATE_STORE_DEFAULTS)
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        # Each partition has its own database, and committing the default 200 is slow on one machine.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
