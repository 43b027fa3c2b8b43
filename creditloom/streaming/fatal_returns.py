"""Streaming alerts for loans whose first payment is returned with a fatal return code."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.lending import is_fatal_return
from creditloom.functions.text import normalize_text
from creditloom.plans.extract.payments import filter_first_period
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table
from creditloom.streaming.micro_batches import (
    MicroBatch,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_PAYMENT_COLUMNS = ("loan_id", "period_number", "return_code")


def start_fatal_return_alerts(
    spark: SparkSession,
    data_dir: str,
    payment_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts fatal first-payment returns and alerts once per warehouse loan.

    Appends to ``fatal_return_alerts`` and upserts the running counts to ``fatal_returns``.
    """
    payments = read_table_stream(spark, payment_dir, "loan_payments", _PAYMENT_COLUMNS)
    loans = read_table(spark, data_dir, "loans").select(
        "loan_id", "customer_id", "funded_amount"
    )
    return_counts = (
        filter_first_period(payments)
        .filter(is_fatal_return() & col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            count("*").alias("fatal_returns"),
            F.min(normalize_text("return_code")).alias("lowest_code"),
        )
    )

    def write_batch(batch: MicroBatch) -> None:
        filter_to_batch = batch.narrowing("loan_id")
        alerts = batch.table("fatal_return_alerts")
        matched_loans = new_alerts = filter_to_batch(loans).join(batch.rows, "loan_id")
        if alerts.exists:
            new_alerts = matched_loans.join(
                alerts.read(filter_to_batch), "loan_id", "left_anti"
            )
        batch.append("fatal_return_alerts", new_alerts)
        batch.upsert("fatal_returns", matched_loans, ["loan_id"])

    return start_micro_batch_stream(
        return_counts, write_batch, output_dir, checkpoint_dir, interval
    )


def stream_fatal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay loan payments as a stream and return the loans with a fatal first-payment return."""
    payments = read_table(spark, data_dir, "loan_payments").select(*_PAYMENT_COLUMNS)
    output_dir = replay(
        partial(start_fatal_return_alerts, spark, data_dir), payment_dir=payments
    )
    return StoredTable(spark, f"{output_dir}/fatal_returns").read()
