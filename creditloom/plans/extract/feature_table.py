"""The feature table: one row per new loan and combination of matching warehouse records."""

import logging
from contextlib import ExitStack
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.defaults import AS_OF
from creditloom.functions.lending import (
    account_age_months,
    age_at_funding,
    income_class,
    is_new_loan,
    months_on_job,
    payment_to_income,
)
from creditloom.operators.skew import product_join
from creditloom.plans.extract.borrowers import (
    BORROWER_TABLES,
    build_borrower_profiles,
    with_borrower,
    with_emails,
)
from creditloom.plans.extract.bureau import (
    bureau_inquiries,
    with_inquiries,
    with_replies,
    with_risk_score,
)
from creditloom.plans.extract.delinquency import (
    SNAPSHOT_COLUMNS,
    with_prior_day_snapshots,
)
from creditloom.plans.extract.leads import LEAD_SCORES, with_leads
from creditloom.plans.extract.loans import (
    get_applicant_attributes,
    join_new_loans_to_applicants,
    with_migration_types,
)
from creditloom.plans.extract.payments import with_first_payments
from creditloom.session import run_concurrently
from creditloom.sources.scratch import briefly_materialized, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import Tables, compute_input_fingerprint, read_tables

_log = logging.getLogger(__name__)

EXTRACT_TABLES = (
    "loans",
    "applicants",
    *BORROWER_TABLES,
    "leads",
    "loan_payments",
    "delinquency_snapshots",
    "bureau_responses",
    "service_inquiries",
)

EXTRACT_COLUMNS = (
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
    "db_date",
    "current_period",
    "days_since_due_date",
    "is_late",
    "db_current_period",
    "pay_frequency",
    "dob",
    "email_address",
    "salary",
    "place_of_employ",
    "work_department",
    "years_on_job",
    "employer_months_on_job",
    "residence_type",
    "state_code",
    "acc_len_year",
    "acc_len_month",
    "bank_name",
    "risk_score",
    "principal_paid",
    "payments_amount",
    "db_last_balance",
    "db_loan_status",
    "is_fatal",
    "schedule_payment",
    "return_code",
    "lead_date",
    "bank_behavior_score",
    "credit_risk_score",
    "service_response_detail",
    "email_domain",
    "age_of_customer",
    "flag_company_name",
    "acc_len",
    "pti",
    "months_on_job",
)

PII_COLUMNS = ("ssn", "dob", "email_address", "service_response_detail")


def with_borrower_features(loans: DataFrame) -> DataFrame:
    """Derive the features that depend only on the loan and its borrower's profile."""
    return loans.withColumns(
        {
            "age_of_customer": age_at_funding(),
            "flag_company_name": income_class(),
            "acc_len": account_age_months(),
            "months_on_job": months_on_job(),
        }
    )


class Extract:
    """Context manager that builds the warehouse extract for any as-of date.

    Each one-to-many source is joined to the loan keys only and materialized. A final join adds
    the wide per-loan columns, so the fanned-out rows are never shuffled. Only the snapshots
    depend on the as-of date; the other sources are joined on construction.

    The intermediate results, and DataFrames built on them, are valid until the ``with`` block
    exits. With ``replies=False``, the bureau response text is never read and is set to null.
    """

    def __init__(self, tables: Tables, replies: bool = True):
        self._tables, self._replies = tables, replies
        self._loans = tables["loans"].filter(is_new_loan())
        self._scratch = ExitStack()
        self.invalid_inquiries = 0
        builders = [self._first_payments, self._emails, self._leads, self._inquiries]
        spark = self._loans.sparkSession
        self._matches = run_concurrently(
            spark, lambda build: self._stored(build()), builders
        )

    def __enter__(self) -> "Extract":
        return self

    def __exit__(self, *_) -> None:
        self._scratch.close()

    def rows(self, as_of: date) -> DataFrame:
        matches = [*self._matches, self._stored(self._snapshots(as_of))]
        return (
            with_migration_types(
                product_join(self._one_row_per_loan(), "loan_id", matches)
            )
            .withColumns(
                {"db_current_period": col("current_period"), "pti": payment_to_income()}
            )
            .select(*EXTRACT_COLUMNS)
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(briefly_materialized(df))

    def _one_row_per_loan(self) -> DataFrame:
        tables = self._tables
        applicants = with_risk_score(
            get_applicant_attributes(tables), tables["bureau_responses"]
        )
        loans = with_borrower(
            join_new_loans_to_applicants(tables, applicants),
            build_borrower_profiles(tables),
            tables,
        )
        return with_borrower_features(loans)

    def _first_payments(self) -> DataFrame:
        return with_first_payments(
            self._loans.select("loan_id"), self._tables["loan_payments"]
        )

    def _emails(self) -> DataFrame:
        loans = with_borrower(self._loans, self._tables["borrowers"], self._tables)
        return with_emails(loans, self._tables).select(
            "loan_id", "email_address", "email_domain"
        )

    def _leads(self) -> DataFrame:
        joined = with_leads(self._loans, self._tables["leads"])
        return joined.select("loan_id", "lead_date", *LEAD_SCORES)

    def _inquiries(self) -> DataFrame:
        service_log = self._tables["service_inquiries"]
        inquiries = self._stored(
            bureau_inquiries(service_log).drop("service_response_detail")
        )
        self.invalid_inquiries = inquiries.filter("is_invalid").count()
        joined = with_inquiries(self._loans, self._tables["applicants"], inquiries)
        joined = joined.select("loan_id", "inquiry_id")
        if self._replies:
            return with_replies(self._stored(joined), service_log)
        return joined.withColumn("service_response_detail", lit(None).cast("string"))

    def _snapshots(self, as_of: date) -> DataFrame:
        snapshots = self._tables["delinquency_snapshots"]
        joined = with_prior_day_snapshots(self._loans, snapshots, as_of)
        return joined.select("loan_id", *SNAPSHOT_COLUMNS)


def write_extract(
    target: StoredTable, tables: Tables, as_of: date, **metadata
) -> DataFrame:
    """Overwrite ``target`` with the extract, recording how many inquiries had invalid JSON."""
    with Extract(tables) as extract:
        n_invalid = extract.invalid_inquiries
        _log.info("%d bureau inquiries have no valid JSON and match no loan", n_invalid)
        df = extract.rows(as_of)
        return target.replace(
            df, as_of=str(as_of), invalid_inquiries=n_invalid, **metadata
        )


def write_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: date,
    resume: bool = False,
) -> DataFrame:
    """Write the extract to ``loan_features`` and return the written data.

    With ``resume``, reuse a completed table built from the same input files and as-of date.
    """
    tables = read_tables(spark, data_dir, *EXTRACT_TABLES)
    fingerprint = compute_input_fingerprint(spark, data_dir, tables, as_of)
    table = StoredTable(spark, f"{output_dir}/loan_features")
    if resume and table.facts.get("stamp") == fingerprint:
        return table.read()
    return write_extract(table, tables, as_of, stamp=fingerprint)


def loan_feature_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the feature table of new, non-cancelled loans.

    Writes ``loan_features``, whose metadata records how many bureau inquiries had invalid JSON.
    """
    return write_feature_table(
        spark, data_dir, resolve_output_folder(spark, output_dir), as_of
    )
