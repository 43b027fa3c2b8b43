"""One row of features per new loan, for training and for loan-level reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditloom.functions.lending import email_domain, is_new_loan, payment_to_income
from creditloom.model.features import FEATURES, NUMERIC_FEATURES
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.borrowers import BORROWER_TABLES, build_borrower_profiles
from creditloom.plans.extract.bureau import with_risk_score
from creditloom.plans.extract.feature_table import with_borrower_features
from creditloom.plans.extract.known_at_funding import get_leads_at_funding
from creditloom.plans.extract.leads import LEAD_SCORES
from creditloom.plans.extract.loans import (
    get_distinct_new_loans,
    join_new_loans_to_applicants,
)
from creditloom.plans.extract.payments import (
    summarize_first_payments,
    with_payment_summary,
)
from creditloom.sources.warehouse import Tables, read_tables

MODEL_ROW_TABLES = ("loans", "applicants", *BORROWER_TABLES, "loan_payments")
BUREAU_SCORE_TABLES = (*MODEL_ROW_TABLES, "leads", "bureau_responses")
BUREAU_SCORES = ("risk_score", *LEAD_SCORES)


class FeatureLookups(NamedTuple):
    """Borrower-level and loan-level lookup tables used to derive a loan's model features."""

    borrowers: DataFrame
    payments: DataFrame

    @classmethod
    def of(cls, tables: Tables) -> "FeatureLookups":
        borrowers = build_borrower_profiles(tables, newest_email=True)
        borrowers = borrowers.withColumn("email_domain", email_domain()).drop(
            "email_address"
        )
        return cls(borrowers, summarize_first_payments(tables["loan_payments"]))

    def add_to(self, loans: DataFrame, measure: DataFrame) -> DataFrame:
        """Add the eleven raw features, ``flag_company_name`` and the first-payment summary."""
        df = with_payment_summary(loans, self.payments)
        df = lookup_join(df, self.borrowers, ["customer_id"], measure=measure)
        df = with_borrower_features(df).withColumn(
            "pti", payment_to_income("base_payment")
        )
        return df.withColumns(
            {name: col(name).cast("double") for name in NUMERIC_FEATURES}
        )


def build_model_rows(tables: Tables, loans: DataFrame | None = None) -> DataFrame:
    """Add model features to ``loans``, which defaults to the distinct new loans."""
    loans = get_distinct_new_loans(tables) if loans is None else loans
    return FeatureLookups.of(tables).add_to(loans, measure=tables["loans"])


def build_model_rows_with_bureau_scores(tables: Tables) -> DataFrame:
    """Build the model rows with the latest risk score and both lead scores as of funding."""
    applicants = tables["applicants"].select("applicant_id")
    loans = join_new_loans_to_applicants(
        tables, with_risk_score(applicants, tables["bureau_responses"])
    )
    lead_scores = get_leads_at_funding(
        tables["loans"].filter(is_new_loan()), tables["leads"]
    )
    return build_model_rows(tables, loans.join(lead_scores, "loan_id", "left"))


def loan_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per new loan, using the latest borrower records and the base first payment.

    In the extract, a loan with many matches has many rows, which would overweight it in training.
    """
    return build_model_rows(read_tables(spark, data_dir, *MODEL_ROW_TABLES)).select(
        "loan_id", "funding_date", "is_fpd", "is_zpd", *FEATURES, "flag_company_name"
    )
