"""Customer delinquency history beyond the single day covered by an extract run."""

from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    getbit,
    lead,
    lit,
    posexplode,
    row_number,
    when,
    zeroifnull,
)

from creditloom.defaults import AS_OF
from creditloom.functions.dates import day_of, days_between, snapshot_day
from creditloom.functions.lending import flag, sum_amounts
from creditloom.functions.literals import literal_rows
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.loans import get_distinct_new_loans
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import (
    Tables,
    compute_input_fingerprint,
    read_table,
    read_tables,
)

# Each date uses one bit of a bigint bitmask, which limits the dates per pass.
_MAX_DATES_PER_PASS = 63


def compute_daily_lateness_flags(tables: Tables, dates: list[date]) -> DataFrame:
    """Compute ``is_matched`` and ``is_late`` for each date and each new loan funded before it.

    Each customer's snapshots are aggregated into two bitmasks with one bit per date. Loans are
    joined to the bitmasks once and exploded by date only after the last shuffle.
    """
    if len(dates) > _MAX_DATES_PER_PASS:
        raise ValueError(f"one pass covers at most {_MAX_DATES_PER_PASS} dates")
    prior_days = [as_of - timedelta(days=1) for as_of in dates]
    snapshots = tables["delinquency_snapshots"]
    day = snapshot_day(snapshots)
    bitmasks = (
        snapshots.filter(day.isin(prior_days))
        .withColumn("position", (array_position(lit(prior_days), day) - 1).cast("int"))
        .groupBy("customer_id")
        .agg(
            expr("bit_or(shiftleft(1L, position)) AS matched"),
            expr(
                "bit_or(shiftleft(1L, position)) FILTER (WHERE due_date_days_late > 0) AS late"
            ),
        )
    )
    loans = lookup_join(
        get_distinct_new_loans(tables),
        bitmasks,
        ["customer_id"],
        measure=tables["loans"],
    )
    return (
        loans.select("*", posexplode(lit(dates)).alias("position", "as_of"))
        .filter(day_of("funding_date") < col("as_of"))
        .select(
            "as_of",
            "loan_id",
            "funded_amount",
            flag(getbit("matched", "position") == 1).alias("is_matched"),
            flag(getbit("late", "position") == 1).alias("is_late"),
        )
    )


def delinquency_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first: date = date(2021, 11, 2),
    last: date = AS_OF,
    dates_per_commit: int = 16,
) -> DataFrame:
    """Backfill the extract's prior-day delinquency flags for each date from ``first`` to ``last``.

    Writes each loan's flags to ``daily_lateness``, partitioned by date, and returns daily totals.
    Partitions already written with the same input fingerprint are skipped.
    """
    tables = read_tables(
        spark, data_dir, "loans", "applicants", "delinquency_snapshots"
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily_lateness"
    )
    fingerprints = dict.fromkeys(
        days_between(first, last), compute_input_fingerprint(spark, data_dir, tables)
    )
    for dates in batched(table.stale_partitions(fingerprints), dates_per_commit):
        flags = compute_daily_lateness_flags(tables, list(dates))
        table.replace_partitions(
            flags, "as_of", {as_of: fingerprints[as_of] for as_of in dates}
        )

    date_spine = literal_rows(spark, zip(fingerprints), "as_of date")
    is_late = col("is_late") == 1
    return (
        union_by_name(
            table.read().filter(col("as_of").between(first, last)), date_spine
        )
        .groupBy("as_of")
        .agg(
            count("loan_id").alias("n_loans"),
            count_if(col("is_matched") == 1).alias("n_matched"),
            count_if(is_late).alias("n_late"),
            sum_amounts(when(is_late, col("funded_amount"))).alias("late_funded"),
        )
    )


def borrower_late_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's continuous delinquency spells, with max days past due and cure status.

    The windows run over one row per customer and day, and loans are counted by aggregation, so
    the house account's many loans do not cause skew.
    """
    snapshots = read_table(spark, data_dir, "delinquency_snapshots")
    snapshots = snapshots.withColumn("day", day_of("snapshot_at"))
    snapshots = snapshots.dropna(subset=["customer_id", "day"])
    is_late = col("due_date_days_late") > 0
    customer_days = snapshots.groupBy("customer_id", "day").agg(
        zeroifnull(F.max("due_date_days_late")).alias("due_date_days_late")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    late_days = materialize(
        customer_days.withColumns(
            {
                "spell": count_if(~is_late).over(customer_window),
                "day_number": row_number().over(customer_window),
                "is_followed": lead("day").over(customer_window).isNotNull(),
            }
        ).filter(is_late)
    )
    late_snapshots = snapshots.filter(is_late).select("customer_id", "day", "loan_id")
    return (
        lookup_join(late_snapshots, late_days, ["customer_id", "day"], "inner")
        .groupBy("customer_id", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            (F.max("day_number") - F.min("day_number") + 1).alias("n_days"),
            F.max("due_date_days_late").alias("max_days_late"),
            count_distinct("loan_id").alias("n_late_loans"),
            bool_and("is_followed").alias("cured"),
        )
        .drop("spell")
    )
