"""First-period loan payments and their return codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from creditloom.functions.lending import flag, is_fatal_return
from creditloom.operators.skew import fan_out_join
from creditloom.sources.warehouse import read_tables

_COUNT_COLUMNS = ("n_first_payments", "n_returned", "fatal_returns")


def filter_first_period(payments: DataFrame) -> DataFrame:
    return payments.filter(col("period_number") == 1)


def summarize_first_payments(payments: DataFrame) -> DataFrame:
    """Return the first-period debit counts and ``base_payment`` for each loan.

    The base payment is the minimum amount, since a re-presented debit may include a fee.
    """
    return (
        filter_first_period(payments)
        .groupBy("loan_id")
        .agg(
            count("*").alias("n_first_payments"),
            count("return_code").alias("n_returned"),
            count_if(is_fatal_return()).alias("fatal_returns"),
            F.min("schedule_payment").alias("base_payment"),
        )
    )


def with_payment_summary(loans: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the ``summarize_first_payments`` columns and ``is_fatal``; missing counts become 0."""
    joined = loans.join(summary, "loan_id", "left").fillna(0, _COUNT_COLUMNS)
    return joined.withColumn("is_fatal", flag(col("fatal_returns") > 0))


def with_first_payments(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join each loan to its first-period debits and their summary."""
    debits = filter_first_period(payments).select(
        "loan_id", "schedule_payment", "return_code"
    )
    loans = with_payment_summary(loans, summarize_first_payments(payments))
    return fan_out_join(loans, debits, ["loan_id"])


def loan_first_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's first-period payments and whether any had a fatal return code."""
    tables = read_tables(spark, data_dir, "loans", "loan_payments")
    return with_first_payments(tables["loans"], tables["loan_payments"]).select(
        "loan_id", "schedule_payment", "return_code", "fatal_returns", "is_fatal"
    )
