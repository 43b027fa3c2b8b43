"""Delinquency bucket history and roll rates."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    struct,
)

from creditloom.functions.dates import day_of, snapshot_day
from creditloom.functions.lending import flag
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import estimate_salt_counts
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

_ROLL_PERIOD_DAYS = 7


def get_daily_buckets(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per loan and ``day``, breaking ties by greatest bucket name."""
    df = snapshots.select("loan_id", "snapshot_at", "bucket_name").dropna()
    df = df.withColumn("day", day_of("snapshot_at"))
    # Most loans have one row per day, so pre-aggregation is only worth the shuffle for hot keys.
    if (salt_count := estimate_salt_counts(df, ["loan_id"])) is not None:
        is_hot_key = salt_count > 1
        latest = F.max(struct("snapshot_at", "bucket_name")).alias("last")
        deduplicated = df.filter(is_hot_key).groupBy("loan_id", "day").agg(latest)
        df = union_by_name(
            df.filter(~is_hot_key), deduplicated.select("loan_id", "day", "last.*")
        )
    loan_window = Window.partitionBy("loan_id").orderBy(
        "day", "snapshot_at", "bucket_name"
    )
    df = df.withColumn(
        "ends_day", ~lead("day").over(loan_window).eqNullSafe(col("day"))
    )
    return df.filter("ends_day").select("loan_id", "day", "snapshot_at", "bucket_name")


def delinquency_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven-day roll rates between delinquency buckets for each start date."""
    daily_buckets = get_daily_buckets(
        read_table(spark, data_dir, "delinquency_snapshots")
    )
    next_week_bucket = expr(
        "first(bucket_name) OVER (PARTITION BY loan_id ORDER BY day"
        f" RANGE BETWEEN {_ROLL_PERIOD_DAYS} FOLLOWING AND {_ROLL_PERIOD_DAYS} FOLLOWING)"
    )
    transitions = materialize(
        daily_buckets.select(
            col("day").alias("from_day"),
            col("bucket_name").alias("from_bucket"),
            coalesce(next_week_bucket, lit("(gone)")).alias("to_bucket"),
        )
        .groupBy("from_day", "from_bucket", "to_bucket")
        .agg(count("*").alias("n_loans"))
    )
    days_with_followup = transitions.select(
        date_sub("from_day", _ROLL_PERIOD_DAYS).alias("from_day")
    ).distinct()
    cohort_size = F.sum("n_loans").over(Window.partitionBy("from_day", "from_bucket"))
    transitions = transitions.join(days_with_followup, "from_day", "left_semi")
    return transitions.withColumn("roll_rate", col("n_loans") / cohort_size)


def merge_bucket_history(table: StoredTable, snapshots: DataFrame) -> None:
    """Merge snapshots, including late-arriving ones, into the stored bucket history.

    Each history row stores the latest snapshot time of each day in ``observed_at``, so a batch can
    be merged without rereading earlier ones. Only loans with a new or updated day are upserted,
    and the merge is idempotent.
    """
    daily_buckets = get_daily_buckets(snapshots)
    if not table.exists:
        table.replace(_collapse_into_runs(daily_buckets))
        return
    existing_buckets = (
        table.read()
        .join(snapshots.select("loan_id").distinct(), "loan_id", "left_semi")
        .select("loan_id", "bucket_name", explode("observed_at").alias("snapshot_at"))
        .withColumns({"day": day_of("snapshot_at"), "is_stored": lit(True)})
    )
    merged = (
        union_by_name(
            daily_buckets.withColumn("is_stored", lit(False)), existing_buckets
        )
        .repartition("loan_id")
        .groupBy("loan_id", "day")
        .agg(F.max(struct("snapshot_at", "bucket_name", "is_stored")).alias("last"))
        .select("loan_id", "day", "last.*")
        .withColumn(
            "is_unchanged", bool_and("is_stored").over(Window.partitionBy("loan_id"))
        )
    )
    table.upsert(_collapse_into_runs(merged.filter("NOT is_unchanged")), ["loan_id"])


def _collapse_into_runs(daily_buckets: DataFrame) -> DataFrame:
    loan_window = Window.partitionBy("loan_id")
    bucket_changed = flag(
        col("bucket_name") != lag("bucket_name").over(loan_window.orderBy("day"))
    )
    return (
        daily_buckets.withColumn("starts_run", bucket_changed)
        .withColumn("run", F.sum("starts_run").over(loan_window.orderBy("day")))
        .groupBy("loan_id", "run", "bucket_name")
        .agg(
            F.min("day").alias("valid_from"),
            count("*").cast("int").alias("n_days"),
            collect_list("snapshot_at").alias("observed_at"),
        )
        .withColumn(
            "valid_to", lead("valid_from").over(loan_window.orderBy("valid_from"))
        )
        .select(
            "loan_id", "valid_from", "valid_to", "bucket_name", "n_days", "observed_at"
        )
    )


def delinquency_history_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_starts: tuple[date, ...] = (date(2021, 11, 20),),
) -> DataFrame:
    """Compact the daily snapshots into an SCD Type 2 history of each loan's bucket.

    Maintains ``bucket_history``. Snapshots are merged in separately committed batches, with a new
    batch starting on each date in ``load_starts``. The result does not depend on those dates.
    """
    snapshots = read_table(spark, data_dir, "delinquency_snapshots")
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/bucket_history"
    )
    day = snapshot_day(snapshots)
    for start_date, end_date in pairwise([None, *sorted(load_starts), None]):
        batch = snapshots.filter(day >= start_date) if start_date else snapshots
        merge_bucket_history(table, batch.filter(day < end_date) if end_date else batch)
    return table.read().drop("observed_at")
