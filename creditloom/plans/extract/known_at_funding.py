"""Point-in-time bureau features as of loan funding, to prevent data leakage.

Loans and bureau events are unioned into one timeline per person, and each loan takes the running
aggregates at its funding time. Cost scales with the row count, not the number of loan-event pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from creditloom.operators.running import with_running_aggregates
from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.bureau import get_applicant_ssn_keys, bureau_inquiries
from creditloom.plans.extract.leads import LEAD_SCORES, is_in_lead_window
from creditloom.plans.extract.loans import join_new_loans_to_applicants
from creditloom.session import run_concurrently
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import read_tables

# On timestamp ties, events sort before loans so that they count as known at funding.
_TIMELINE_ORDER = ("at", "is_loan")


def _build_timeline(loans: DataFrame, events: DataFrame, key: str) -> DataFrame:
    funding_events = loans.select("loan_id", key, col("funding_date").alias("at"))
    return union_by_name(
        funding_events.withColumn("is_loan", lit(True)),
        events.dropna(subset=[key, "at"]).withColumn("is_loan", lit(False)),
    )


def get_leads_at_funding(loans: DataFrame, leads: DataFrame) -> DataFrame:
    """Return ``lead_date`` and both scores of each loan's latest in-window lead as of funding.

    Timestamp ties are broken by the highest scores.
    """
    events = leads.select(
        "applicant_id",
        col("lead_date").alias("at"),
        struct("lead_date", *LEAD_SCORES).alias("lead"),
    )
    timeline = _build_timeline(loans, events, "applicant_id")
    cumulative = with_running_aggregates(
        timeline, ["applicant_id"], _TIMELINE_ORDER, maxima={"latest": "lead"}
    )
    lead = when(is_in_lead_window(col("latest.lead_date").cast("date")), col("latest"))
    funding_events = cumulative.filter("is_loan").withColumnRenamed(
        "at", "funding_date"
    )
    return funding_events.withColumn("lead", lead).select("loan_id", "lead.*")


def count_inquiries_at_funding(loans: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Count the ``(ssn_key, at)`` inquiries up to and after each loan's funding time."""
    events = inquiries.withColumns({"n": lit(1), "requested_at": col("at")})
    cumulative = with_running_aggregates(
        _build_timeline(loans, events, "ssn_key"),
        ["ssn_key"],
        _TIMELINE_ORDER,
        sums={"n_prior_inquiries": "n"},
        maxima={"last_inquiry_at": "requested_at"},
    )
    totals = inquiries.groupBy("ssn_key").agg(count("at").alias("n_dated"))
    cumulative = lookup_join(
        cumulative.filter("is_loan"), totals, ["ssn_key"], measure=loans
    )
    n_later = when(col("at").isNotNull(), col("n_dated") - col("n_prior_inquiries"))
    return cumulative.select(
        "loan_id",
        "n_prior_inquiries",
        "last_inquiry_at",
        zeroifnull(n_later).alias("n_later_inquiries"),
    )


def bureau_facts_at_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new loan with its lead scores and bureau inquiry counts as of funding."""
    tables = read_tables(
        spark, data_dir, "loans", "applicants", "leads", "service_inquiries"
    )
    loans = join_new_loans_to_applicants(
        tables, get_applicant_ssn_keys(tables["applicants"])
    )
    inquiries = bureau_inquiries(tables["service_inquiries"]).select(
        "inquiry_id", "ssn_key", col("date_requested").alias("at")
    )
    loans, inquiries = run_concurrently(
        spark,
        materialize,
        [
            loans.select("loan_id", "applicant_id", "ssn_key", "funding_date"),
            inquiries.distinct(),
        ],
    )
    leads = get_leads_at_funding(loans, tables["leads"])
    return leads.join(count_inquiries_at_funding(loans, inquiries), "loan_id")
