"""Borrower attributes: pay frequency, emails, employer, address and bank account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from creditloom.functions.lending import (
    account_age_months,
    age_at_funding,
    email_domain,
    income_class,
    months_on_job,
)
from creditloom.operators.skew import fan_out_join, lookup_join
from creditloom.sources.registry import with_code_name
from creditloom.sources.warehouse import Tables, read_table, read_tables

BORROWER_TABLES = ("borrowers", "borrower_links", "borrower_details", "registry")

# Detail kinds with one current record per borrower, mapped to the columns used from each.
PROFILE_COLUMNS = {
    "employer": (
        "salary",
        "place_of_employ",
        "work_department",
        "years_on_job",
        "employer_months_on_job",
    ),
    "address": ("resident_type_id", "state_id"),
    "bank": ("bank_name", "acc_len_year", "acc_len_month"),
}


def with_details(links: DataFrame, tables: Tables, kinds: list[str]) -> DataFrame:
    """Left-join links to their borrower details on ``(kind, detail_id)``."""
    is_requested_kind = col("kind").isin(kinds)
    return lookup_join(
        links,
        tables["borrower_details"].filter(is_requested_kind),
        ["detail_id", "kind"],
        measure=tables["borrower_links"].filter(is_requested_kind),
    )


def get_pay_frequency_and_dob(tables: Tables) -> DataFrame:
    """Return each borrower with their ``pay_frequency`` and ``dob``."""
    return with_code_name(
        tables["borrowers"],
        tables["registry"],
        kind="pay_frequency",
        code="pay_frequency_type_id",
        name="pay_frequency",
    )


def build_borrower_profiles(tables: Tables, newest_email: bool = False) -> DataFrame:
    """Return borrowers with pay frequency, birth date and latest enabled employer, address and bank.

    ``newest_email`` also adds the latest email address, enabled or not. All kinds are selected in
    one aggregation, so customers with very many links are reduced map-side before the shuffle.
    """
    columns = dict(PROFILE_COLUMNS)
    is_candidate = col("kind").isin(*columns) & (col("is_enabled") == 1)
    if newest_email:
        columns["email"] = ("email_address",)
        is_candidate |= col("kind") == "email"
    latest_links = (
        tables["borrower_links"]
        .filter(is_candidate)
        .groupBy("customer_id", "kind")
        .agg(F.max("detail_id").alias("detail_id"))
    )
    pivot_exprs = [
        expr(
            f"first(struct({', '.join(names)})) FILTER (WHERE kind = '{kind}') AS {kind}"
        )
        for kind, names in columns.items()
    ]
    # A customer has one row per kind, so there is nothing to gain from aggregating map-side.
    details = with_details(latest_links, tables, list(columns)).repartition(
        "customer_id"
    )
    details = details.groupBy("customer_id").agg(*pivot_exprs)
    details = details.select("customer_id", *(f"{kind}.*" for kind in columns))
    profiles = get_pay_frequency_and_dob(tables).join(details, "customer_id", "left")
    registry = tables["registry"]
    profiles = with_code_name(profiles, registry, "state", "state_id", "state_code")
    return with_code_name(
        profiles, registry, "resident_type", "resident_type_id", "residence_type"
    )


def get_email_links(tables: Tables) -> DataFrame:
    """Return all email links, including disabled links and duplicates."""
    links = tables["borrower_links"].filter(col("kind") == "email")
    return links.select("customer_id", "kind", "detail_id")


def with_borrower(loans: DataFrame, borrowers: DataFrame, tables: Tables) -> DataFrame:
    """Left-join loans to borrowers, adding ``borrower_id`` (null for unmatched customers)."""
    borrowers = borrowers.withColumn("borrower_id", col("customer_id"))
    return lookup_join(loans, borrowers, ["customer_id"], measure=tables["loans"])


def with_emails(loans: DataFrame, tables: Tables) -> DataFrame:
    """Left-join loans to emails on ``borrower_id``: one row per link, or one if there are none."""
    emails = with_details(get_email_links(tables), tables, ["email"]).select(
        col("customer_id").alias("borrower_id"), "detail_id", "email_address"
    )
    links = get_email_links(tables).withColumnRenamed("customer_id", "borrower_id")
    joined = fan_out_join(loans, emails, ["borrower_id"], measure=links)
    return joined.drop("detail_id").withColumn("email_domain", email_domain())


def borrower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borrower's latest enabled employer, address and bank account."""
    return build_borrower_profiles(
        read_tables(spark, data_dir, *BORROWER_TABLES)
    ).select(
        "customer_id",
        *PROFILE_COLUMNS["employer"],
        months_on_job().alias("months_on_job"),
        "residence_type",
        "state_code",
        *PROFILE_COLUMNS["bank"],
        account_age_months().alias("acc_len"),
    )


def loan_borrower_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with its borrower's pay frequency, age at funding and email addresses."""
    tables = read_tables(spark, data_dir, "loans", *BORROWER_TABLES)
    loans = with_borrower(tables["loans"], get_pay_frequency_and_dob(tables), tables)
    return with_emails(loans, tables).select(
        "loan_id",
        "pay_frequency",
        "dob",
        age_at_funding().alias("age_of_customer"),
        "email_address",
        "email_domain",
    )


def employer_income_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify employer records: 1 benefits or retired, 2 no income, 3 self-employed, 4 other."""
    employers = read_table(spark, data_dir, "borrower_details").filter(
        col("kind") == "employer"
    )
    return employers.select("detail_id", income_class().alias("flag_company_name"))
