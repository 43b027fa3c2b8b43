"""Audit the warehouse for ambiguous model inputs and inconsistent labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from creditloom.functions.lending import account_age_months, months_on_job
from creditloom.plans.extract.borrowers import (
    BORROWER_TABLES,
    PROFILE_COLUMNS,
    with_details,
)
from creditloom.plans.extract.loans import get_distinct_new_loans
from creditloom.plans.extract.payments import (
    summarize_first_payments,
    with_payment_summary,
)
from creditloom.sources.registry import with_code_name
from creditloom.sources.warehouse import read_tables


def ambiguous_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find borrowers with multiple enabled records of a kind, and flag conflicting model inputs."""
    tables = read_tables(spark, data_dir, *BORROWER_TABLES)
    kinds = list(PROFILE_COLUMNS)
    links = (
        tables["borrower_links"]
        .filter(col("kind").isin(kinds) & (col("is_enabled") == 1))
        .filter(col("detail_id").isNotNull())
        .select("customer_id", "kind", "detail_id")
        .distinct()
    )
    details = with_details(links, tables, kinds)
    details = with_code_name(
        details, tables["registry"], "state", "state_id", "state_code"
    )
    model_inputs = {
        "employer": struct("salary", months_on_job()),
        "address": col("state_code"),
        "bank": struct("bank_name", account_age_months()),
    }
    variant_cols = [
        when(col("kind") == kind, inputs) for kind, inputs in model_inputs.items()
    ]
    return (
        details.groupBy("customer_id", "kind", *variant_cols)
        .count()
        .groupBy("customer_id", "kind")
        .agg(F.sum("count").alias("n_details"), count("*").alias("n_variants"))
        .filter(col("n_details") > 1)
        .join(tables["borrowers"], "customer_id", "left_semi")
        .withColumn("pick_matters", col("n_variants") > 1)
    )


def default_label_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new loan's first-payment default label against the payment ledger."""
    tables = read_tables(spark, data_dir, "loans", "applicants", "loan_payments")
    payments = summarize_first_payments(tables["loan_payments"])
    evidence = (
        when(col("n_first_payments") == 0, "no_payment")
        .when(col("n_returned") == 0, "clean")
        .when(col("is_fatal") == 1, "fatal")
        .when(col("n_returned") < col("n_first_payments"), "recovered")
        .otherwise("returned")
    )
    implied_label = when(evidence == "clean", 0).when(
        evidence.isin("fatal", "returned"), 1
    )
    return with_payment_summary(get_distinct_new_loans(tables), payments).select(
        "loan_id",
        "is_fpd",
        evidence.alias("evidence"),
        coalesce(col("is_fpd") == 1 - implied_label, lit(False)).alias("disagrees"),
    )
