"""Credit bureau inquiry velocity and distinct applicant counts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    zeroifnull,
)

from creditloom.functions.dates import month_of
from creditloom.operators.running import with_running_aggregates
from creditloom.operators.shaping import for_sketching, union_by_name
from creditloom.plans.extract.bureau import bureau_inquiries
from creditloom.sources.scratch import (
    briefly_materialized,
    materialize,
    resolve_output_folder,
)
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

LOOKBACKS = {"prior_1d": timedelta(hours=24), "prior_30d": timedelta(hours=720)}

# 2**16 registers give a standard error of 0.4 percent.
_SKETCH_SIZE_BITS = 16


def _read_inquiries_with_ssn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bureau inquiries that have a request date and an SSN."""
    inquiry_log = read_table(spark, data_dir, "service_inquiries")
    inquiries = bureau_inquiries(inquiry_log.filter(col("date_requested").isNotNull()))
    return inquiries.filter(col("ssn_key") != "").select(
        "inquiry_id", "ssn_key", "date_requested"
    )


def inquiry_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bureau inquiry, count prior inquiries for the same SSN within 1 and 30 days.

    Each inquiry emits an entry event at its request time and one expiry event per lookback window.
    The count at any point is cumulative entries minus cumulative expiries for the SSN, which
    avoids a self-join.
    """
    inquiries = materialize(_read_inquiries_with_ssn(spark, data_dir).distinct())
    requested_at = col("date_requested")
    increment = lit(1)
    entry_events = inquiries.select(
        "ssn_key",
        requested_at.alias("at"),
        increment.alias("enters"),
        requested_at.alias("made_at"),
    )
    expiry_events = [
        inquiries.select(
            "ssn_key",
            (requested_at + lookback).alias("at"),
            increment.alias(f"leaves_{name}"),
        )
        for name, lookback in LOOKBACKS.items()
    ]
    # Inquiry rows sort before events with the same timestamp, so their totals exclude those events.
    timeline = union_by_name(
        inquiries.withColumn("at", requested_at), entry_events, *expiry_events
    )
    running_totals = with_running_aggregates(
        timeline.withColumn("is_event", col("inquiry_id").isNull()),
        groups=["ssn_key"],
        order=["at", "is_event"],
        sums={
            "entered": "enters",
            **{f"left_{name}": f"leaves_{name}" for name in LOOKBACKS},
        },
        maxima={"previous_at": "made_at"},
    )
    return running_totals.filter(~col("is_event")).select(
        "inquiry_id",
        "date_requested",
        *((col("entered") - col(f"left_{name}")).alias(name) for name in LOOKBACKS),
        "previous_at",
    )


def _update_delivery_counts(delivery_table: StoredTable, batch: DataFrame) -> None:
    """Append per-inquiry row counts to the delivery table, excluding rows already counted.

    A batch is a contiguous range of the log, in which ids increase. Two batches overlap if one
    contains the other's last id. In that case, an inquiry in both is a replay and is not counted
    again. Otherwise it is a duplicate log entry and is counted.
    """
    last_id = batch.agg(F.max("inquiry_id")).first()[0]
    is_last_id = col("inquiry_id") == last_id
    key_cols = ["inquiry_id", "request_month"]
    new_counts = batch.groupBy(key_cols).agg(count("*").alias("n_rows"))
    if delivery_table.exists:
        existing_counts = materialize(
            delivery_table.read()
            .join(new_counts.select(key_cols), key_cols, "left_semi")
            .groupBy(key_cols)
            .agg(
                F.sum("n_rows").alias("n_known"),
                bool_or("ends_load").alias("ended_load"),
            )
        )
        if not existing_counts.filter(is_last_id | col("ended_load")).isEmpty():
            count_delta = (col("n_rows") - zeroifnull("n_known")).alias("n_rows")
            new_counts = new_counts.join(existing_counts, key_cols, "left").select(
                *key_cols, count_delta
            )
    delivery_table.append(
        new_counts.filter("n_rows > 0").withColumn("ends_load", is_last_id)
    )


def approx_distinct_inquirers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct people with a bureau inquiry, per month and to date.

    Maintains ``inquirer_sketches`` (one HyperLogLog sketch per month) and ``inquiry_deliveries``
    (the ids already counted). Neither stores SSNs. Incremental runs need only the new log rows,
    including late-arriving ones, and may overlap or replay earlier batches.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    delivery_table = StoredTable(spark, f"{output_dir}/inquiry_deliveries")
    sketch_table = StoredTable(spark, f"{output_dir}/inquirer_sketches")
    month = month_of("date_requested").alias("request_month")
    inquiries = _read_inquiries_with_ssn(spark, data_dir).select(
        "inquiry_id", "ssn_key", month
    )
    with briefly_materialized(inquiries) as batch:
        _update_delivery_counts(delivery_table, batch)
        sketch = hll_sketch_agg("ssn_key", _SKETCH_SIZE_BITS).alias("sketch")
        partial_aggregates = [
            for_sketching(batch).groupBy("request_month").agg(sketch),
            delivery_table.read()
            .groupBy("request_month")
            .agg(F.sum("n_rows").alias("n_rows")),
            *([sketch_table.read().drop("n_rows")] if sketch_table.exists else []),
        ]
        merge_exprs = F.sum("n_rows").alias("n_rows"), hll_union_agg("sketch").alias(
            "sketch"
        )
        sketch_table.replace(
            union_by_name(*partial_aggregates)
            .groupBy("request_month")
            .agg(*merge_exprs)
        )
    # An unpartitioned window is safe here: there is only one row per month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("request_month"))
    return sketch_table.read().select(
        "request_month",
        "n_rows",
        hll_sketch_estimate("sketch").alias("people_in_month"),
        hll_sketch_estimate(cumulative_sketch).alias("people_to_date"),
    )
