"""End-to-end feature extraction and default scoring from the raw warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from creditloom.defaults import AS_OF
from creditloom.functions.lending import is_new_loan, payment_to_income
from creditloom.operators.skew import product_join
from creditloom.plans.audits.join_keys import extract_fanout_audit
from creditloom.plans.extract.borrowers import (
    build_borrower_profiles,
    with_borrower,
    with_emails,
)
from creditloom.plans.extract.feature_table import (
    with_borrower_features,
    write_feature_table,
)
from creditloom.plans.extract.loans import get_distinct_new_loans
from creditloom.plans.extract.model_rows import MODEL_ROW_TABLES
from creditloom.plans.extract.payments import with_first_payments
from creditloom.session import run_concurrently
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_tables


def extract_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    release: str | None = None,
) -> DataFrame:
    """Build the feature table for new loans and score each row.

    Writes ``loan_features`` and then ``loan_scores``. A completed feature table is reused if it
    was built for the same input files and date.
    """
    model_release = resolve_release(spark, data_dir, release)
    output_dir = resolve_output_folder(spark, output_dir)
    features = write_feature_table(spark, data_dir, output_dir, as_of, resume=True)
    scores = model_release.score(features).select(
        "loan_id", "is_fpd", "email_domain", "bank_name", "pti", "score", "predicted"
    )
    table = StoredTable(spark, f"{output_dir}/loan_scores")
    return table.replace(scores, as_of=str(as_of), release_code=model_release.code)


def loan_score_spread(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, release: str | None = None
) -> DataFrame:
    """Return the score range over each loan's extract rows and flag conflicting predictions.

    A loan with multiple email addresses or first payments has multiple scores, so its decision can
    depend on which row a consumer reads. No other input varies within a loan, so only distinct
    domain and amount combinations are scored, and extract rows are counted without building them.
    """
    model_release = resolve_release(spark, data_dir, release)
    tables = read_tables(spark, data_dir, *MODEL_ROW_TABLES)
    new_loans = tables["loans"].filter(is_new_loan())
    emails = with_emails(with_borrower(new_loans, tables["borrowers"], tables), tables)
    payments = with_first_payments(new_loans, tables["loan_payments"])
    distinct_value_dfs = [
        emails.select("loan_id", "email_domain").distinct(),
        payments.select("loan_id", "schedule_payment").distinct(),
    ]
    loans = with_borrower(
        get_distinct_new_loans(tables), build_borrower_profiles(tables), tables
    )
    combinations = product_join(
        loans, "loan_id", run_concurrently(spark, materialize, distinct_value_dfs)
    )
    score_ranges = (
        model_release.score(
            with_borrower_features(combinations).withColumn("pti", payment_to_income())
        )
        .groupBy("loan_id")
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            (F.min("predicted") != F.max("predicted")).alias("is_disputed"),
        )
    )
    row_counts = extract_fanout_audit(spark, data_dir, as_of)
    return row_counts.select("loan_id", col("extract_rows").alias("n_rows")).join(
        score_ranges, "loan_id"
    )
