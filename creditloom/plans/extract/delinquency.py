"""Customer delinquency on the day before the as-of date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from creditloom.defaults import AS_OF
from creditloom.functions.dates import snapshot_day
from creditloom.functions.lending import flag
from creditloom.operators.skew import fan_out_join, lookup_join
from creditloom.sources.warehouse import Tables, read_tables

SNAPSHOT_COLUMNS = (
    "db_date",
    "current_period",
    "days_since_due_date",
    "is_late",
    "db_last_balance",
    "db_loan_status",
)


def _filter_prior_day(snapshots: DataFrame, as_of: date) -> DataFrame:
    return snapshots.filter(snapshot_day(snapshots) == as_of - timedelta(days=1))


def with_prior_day_snapshots(
    loans: DataFrame, snapshots: DataFrame, as_of: date
) -> DataFrame:
    """Left join each loan to the prior-day snapshots of all of its customer's loans."""
    prior_day_snapshots = _filter_prior_day(snapshots, as_of).select(
        "customer_id",
        col("loan_id").alias("db_loan_id"),
        col("snapshot_at").alias("db_date"),
        "current_period",
        col("due_date_days_late").alias("days_since_due_date"),
        col("last_balance").alias("db_last_balance"),
        col("loan_status").alias("db_loan_status"),
    )
    joined = fan_out_join(loans, prior_day_snapshots, ["customer_id"])
    return joined.withColumn("is_late", flag(col("days_since_due_date") > 0))


def with_prior_day_summary(loans: DataFrame, tables: Tables, as_of: date) -> DataFrame:
    """Add the customer's prior-day ``n_snapshots`` and ``is_late``, preserving the row count."""
    summary = (
        _filter_prior_day(tables["delinquency_snapshots"], as_of)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_snapshots"),
            flag(F.max("due_date_days_late") > 0).alias("is_late"),
        )
    )
    joined = lookup_join(loans, summary, ["customer_id"], measure=tables["loans"])
    return joined.fillna(0, ["n_snapshots", "is_late"])


def loan_prior_day_delinquency(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each loan with its customer's prior-day snapshots and a delinquency flag."""
    tables = read_tables(spark, data_dir, "loans", "delinquency_snapshots")
    joined = with_prior_day_snapshots(
        tables["loans"], tables["delinquency_snapshots"], as_of
    )
    return joined.select("loan_id", *SNAPSHOT_COLUMNS)
