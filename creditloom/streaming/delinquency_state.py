"""Track each customer's latest delinquency state across snapshots, reruns and late-arriving rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.dates import day_of
from creditloom.functions.lending import flag
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table
from creditloom.streaming.micro_batches import (
    MicroBatch,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_SNAPSHOT_COLUMNS = ("customer_id", "snapshot_at", "loan_id", "due_date_days_late")


def customer_states(loan_states: DataFrame) -> DataFrame:
    """Aggregate each customer's loan states for that customer's latest ``state_day``."""
    daily_states = loan_states.groupBy("customer_id", "state_day").agg(
        count("loan_id").alias("n_loans"),
        F.max("due_date_days_late").alias("max_days_late"),
    )
    latest = F.max(struct("state_day", "n_loans", "max_days_late")).alias("latest")
    states = (
        daily_states.groupBy("customer_id")
        .agg(latest)
        .select("customer_id", "latest.*")
    )
    return states.withColumn("is_late", flag(col("max_days_late") > 0))


def start_delinquency_state(
    spark: SparkSession,
    snapshot_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each customer's latest delinquency state.

    Streaming state is one small row per customer and loan, so it does not grow with the number of
    days, and the house account's loans do not accumulate under one key. Each micro-batch upserts
    ``loan_states``, then re-aggregates the affected customers and upserts ``customer_states``.
    """
    snapshots = read_table_stream(
        spark, snapshot_dir, "delinquency_snapshots", _SNAPSHOT_COLUMNS
    )
    latest = F.max(
        struct(day_of("snapshot_at").alias("state_day"), "due_date_days_late")
    )
    loan_states = (
        snapshots.dropna(subset=["customer_id", "snapshot_at"])
        .groupBy("customer_id", "loan_id")
        .agg(latest.alias("latest"))
        .select("customer_id", "loan_id", "latest.*")
        # Upsert keys must be non-null, but loan_id is nullable.
        .withColumn("loan_key", concat_ws("/", "customer_id", "loan_id"))
    )

    def write_batch(batch: MicroBatch) -> None:
        batch.upsert("loan_states", batch.rows, ["loan_key"])
        loans = batch.table("loan_states").read(batch.narrowing("customer_id"))
        batch.upsert("customer_states", customer_states(loans), ["customer_id"])

    return start_micro_batch_stream(
        loan_states, write_batch, output_dir, checkpoint_dir, interval
    )


def stream_delinquency_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily snapshots as a stream and return each customer's latest delinquency state."""
    snapshots = read_table(spark, data_dir, "delinquency_snapshots").select(
        *_SNAPSHOT_COLUMNS
    )
    output_dir = replay(partial(start_delinquency_state, spark), snapshot_dir=snapshots)
    return StoredTable(spark, f"{output_dir}/customer_states").read()
