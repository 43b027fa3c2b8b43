"""The extract's base loan population, enriched with applicant attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, explode_outer, zeroifnull

from creditloom.functions.lending import is_new_loan, social_number
from creditloom.operators.skew import lookup_join
from creditloom.sources.registry import with_code_name
from creditloom.sources.warehouse import Tables, read_tables

NOT_MIGRATED = "NL"


def get_distinct_new_loans(tables: Tables) -> DataFrame:
    """Return the new, non-cancelled loans that have a matching applicant."""
    applicant_ids = tables["applicants"].select("applicant_id")
    return lookup_join(
        tables["loans"].filter(is_new_loan()),
        applicant_ids,
        ["applicant_id"],
        "left_semi",
    )


def get_applicant_attributes(tables: Tables) -> DataFrame:
    """Return ``app_status``, ``ssn`` and ``migration_types`` for each applicant."""
    applicants = tables["applicants"].select(
        "applicant_id", "status_id", "migration_types", social_number().alias("ssn")
    )
    return with_code_name(
        applicants, tables["registry"], "status", "status_id", "app_status"
    )


def join_new_loans_to_applicants(tables: Tables, applicants: DataFrame) -> DataFrame:
    """Inner join the distinct new loans to a DataFrame with one row per applicant."""
    return lookup_join(
        tables["loans"].filter(is_new_loan()), applicants, ["applicant_id"], "inner"
    )


def migration_count() -> Column:
    return zeroifnull(array_size("migration_types")).cast("bigint")


def with_migration_types(loans: DataFrame) -> DataFrame:
    """Explode ``migration_types``, keeping a single ``NOT_MIGRATED`` row for loans with none."""
    exploded = loans.withColumn("migration_type", explode_outer("migration_types"))
    return exploded.fillna({"migration_type": NOT_MIGRATED})


def new_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new, non-cancelled loans with migration type, application status and SSN."""
    tables = read_tables(spark, data_dir, "loans", "applicants", "registry")
    return with_migration_types(
        join_new_loans_to_applicants(tables, get_applicant_attributes(tables))
    ).select(
        "loan_id",
        "customer_id",
        "applicant_id",
        "funded_amount",
        "funding_date",
        "migration_type",
        "is_cycled",
        "is_fpd",
        "is_zpd",
        "loan_type",
        "lead_source",
        "advertisement",
        "affiliate",
        "app_status",
        "ssn",
        "principal_paid",
        "payments_amount",
    )
