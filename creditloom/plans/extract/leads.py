"""Purchased leads within a date window around each loan's funding date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
    zeroifnull,
)

from creditloom.functions.dates import day_of
from creditloom.operators.skew import fan_out_join, lookup_join
from creditloom.sources.warehouse import read_tables

LEAD_SCORES = ("bank_behavior_score", "credit_risk_score")

# Inclusive window for matching a lead to a loan, in calendar days before and after funding.
DAYS_BEFORE = 15
DAYS_AFTER = 5

# The range join is binned into blocks of funding dates to avoid comparing each loan with its
# applicant's entire lead history.
LEAD_JOIN_KEYS = ("applicant_id", "funding_block")
_DAYS_PER_BLOCK = 64


def _date_block(day: Column) -> Column:
    return floor(unix_date(day) / _DAYS_PER_BLOCK).cast("int")


def with_funding_block(loans: DataFrame) -> DataFrame:
    return loans.withColumn("funding_block", _date_block(day_of("funding_date")))


def explode_leads_by_funding_block(leads: DataFrame) -> DataFrame:
    """Add ``lead_day`` and explode each dated lead into the one or two blocks it can match."""
    day = day_of("lead_date")
    blocks = sequence(_date_block(day - DAYS_AFTER), _date_block(day + DAYS_BEFORE))
    return leads.select(
        "*", day.alias("lead_day"), explode(blocks).alias("funding_block")
    )


def days_before_funding(lead_day: Column | str = "lead_day") -> Column:
    return datediff(day_of("funding_date"), lead_day)


def is_in_lead_window(lead_day: Column | str = "lead_day") -> Column:
    return days_before_funding(lead_day).between(-DAYS_AFTER, DAYS_BEFORE)


def with_leads(loans: DataFrame, leads: DataFrame) -> DataFrame:
    """Left join each loan to its applicant's leads within the lead window."""
    joined = fan_out_join(
        with_funding_block(loans),
        explode_leads_by_funding_block(leads),
        LEAD_JOIN_KEYS,
        condition=is_in_lead_window(),
        condition_reads=["lead_day"],
    )
    return joined.drop("funding_block", "lead_day")


def with_lead_count(
    loans: DataFrame, leads: DataFrame, all_loans: DataFrame
) -> DataFrame:
    """Add ``n_leads``, the number of leads in the window, without a fan-out join."""
    daily_counts = leads.groupBy(
        "applicant_id", day_of("lead_date").alias("lead_date")
    ).count()
    lead_days = collect_list(struct("lead_day", "count")).alias("lead_days")
    blocks = (
        explode_leads_by_funding_block(daily_counts)
        .groupBy(*LEAD_JOIN_KEYS)
        .agg(lead_days)
    )
    joined = lookup_join(
        with_funding_block(loans),
        blocks,
        LEAD_JOIN_KEYS,
        measure=with_funding_block(all_loans),
    )
    in_window = F.filter("lead_days", lambda day: is_in_lead_window(day["lead_day"]))
    n_leads = aggregate(
        in_window, lit(0).cast("bigint"), lambda acc, day: acc + day["count"]
    )
    return joined.withColumn("n_leads", zeroifnull(n_leads)).drop(
        "funding_block", "lead_days"
    )


def loan_leads_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its applicant's leads from 15 days before to 5 days after funding."""
    tables = read_tables(spark, data_dir, "loans", "leads")
    joined = with_leads(tables["loans"], tables["leads"])
    return joined.select("loan_id", "funding_date", "lead_date", *LEAD_SCORES)
