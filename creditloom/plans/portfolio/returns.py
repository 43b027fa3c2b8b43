"""Defaults and returned payments of new loans, by channel and by funding month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from creditloom.functions.dates import month_of
from creditloom.functions.lending import sum_amounts, outcome_counts
from creditloom.functions.text import normalize_text
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.loans import get_distinct_new_loans
from creditloom.plans.extract.payments import (
    summarize_first_payments,
    with_payment_summary,
)
from creditloom.sources.warehouse import read_tables

CHANNEL_COLUMNS = ("lead_source", "affiliate", "advertisement")


def default_rate_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, defaults and fatal returns by lead source, affiliate and advertisement."""
    tables = read_tables(spark, data_dir, "loans", "applicants", "loan_payments")
    payments = summarize_first_payments(tables["loan_payments"])
    channel_stats = (
        with_payment_summary(get_distinct_new_loans(tables), payments)
        .groupBy(
            *(
                coalesce(normalize_text(name), lit("(none)")).alias(name)
                for name in CHANNEL_COLUMNS
            )
        )
        .agg(*outcome_counts(), sum_amounts("funded_amount").alias("funded_total"))
    )
    count_cols = [name for name in channel_stats.columns if name.startswith("n_")]
    return (
        channel_stats.rollup(*CHANNEL_COLUMNS)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            try_divide(F.sum("n_fpd"), F.sum("n_labelled")).alias("fpd_rate"),
            sum_amounts("funded_total").alias("funded_total"),
        )
        .fillna("(all)", CHANNEL_COLUMNS)
    )


def vintage_return_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of new loans with a returned payment, by vintage and period."""
    tables = read_tables(spark, data_dir, "loans", "applicants", "loan_payments")
    funding_month = month_of("funding_date").alias("funding_month")
    loans = get_distinct_new_loans(tables).select("loan_id", funding_month).dropna()
    payments = tables["loan_payments"].filter(col("period_number") >= 1)
    first_returns = (
        payments.filter(col("return_code").isNotNull())
        .groupBy("loan_id")
        .agg(F.min("period_number").alias("first_return"))
    )
    billed_periods = lookup_join(
        payments.select("loan_id", "period_number").distinct(),
        loans.join(first_returns, "loan_id", "left"),
        ["loan_id"],
        how="inner",
        measure=payments,
    )
    period_counts = billed_periods.groupBy("funding_month", "period_number").agg(
        count("*").alias("n_billed"),
        count_if(col("first_return") == col("period_number")).alias("n_first_returns"),
    )
    vintage_sizes = loans.groupBy("funding_month").agg(count("*").alias("n_loans"))
    cumulative_window = Window.partitionBy("funding_month").orderBy("period_number")
    return period_counts.join(vintage_sizes, "funding_month").select(
        "funding_month",
        "period_number",
        "n_loans",
        "n_billed",
        "n_first_returns",
        (F.sum("n_first_returns").over(cumulative_window) / col("n_loans")).alias(
            "cumulative_rate"
        ),
    )
