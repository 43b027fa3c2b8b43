"""Streaming job that scores newly funded loans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.lending import is_new_loan
from creditloom.model.release import Release
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.loans import get_distinct_new_loans
from creditloom.plans.extract.model_rows import MODEL_ROW_TABLES, FeatureLookups
from creditloom.session import run_concurrently
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table, read_tables
from creditloom.streaming.micro_batches import (
    MicroBatch,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_LOAN_COLUMNS = (
    "loan_id",
    "customer_id",
    "applicant_id",
    "funded_amount",
    "funding_date",
    "loan_type",
    "affiliate",
    "loan_status",
)


class LoanScorer:
    """Scores incoming loans against a warehouse snapshot taken when the scorer is created.

    The borrower profile and first payment lookups are materialized once for all micro-batches.
    """

    def __init__(self, spark: SparkSession, data_dir: str, release: Release):
        self._spark = spark
        self._release = release
        static_table_names = [name for name in MODEL_ROW_TABLES if name != "loans"]
        self._tables = read_tables(spark, data_dir, *static_table_names)
        lookups = run_concurrently(spark, materialize, FeatureLookups.of(self._tables))
        self._lookups = FeatureLookups(*lookups)

    def start(
        self,
        loan_dir: str,
        output_dir: str,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        loans = read_table_stream(self._spark, loan_dir, "loans", _LOAN_COLUMNS).filter(
            is_new_loan()
        )
        return start_micro_batch_stream(
            loans, self._store, output_dir, checkpoint_dir, interval
        )

    def _store(self, batch: MicroBatch) -> None:
        join_keys = ["applicant_id", "customer_id", "loan_id"]
        filter_by_applicant, filter_by_customer, filter_by_loan = run_concurrently(
            self._spark, batch.narrowing, join_keys
        )
        applicants = filter_by_applicant(
            self._tables["applicants"].select("applicant_id")
        )
        borrowers, payments = self._lookups
        lookups = FeatureLookups(
            filter_by_customer(borrowers), filter_by_loan(payments)
        )
        matched_loans = get_distinct_new_loans(
            {"applicants": applicants, "loans": batch.rows}
        )
        scores = self._release.score(
            lookups.add_to(matched_loans, measure=batch.rows)
        ).select(
            "loan_id", "funding_date", self._release.code_column(), "score", "predicted"
        )
        unmatched_loans = lookup_join(
            batch.rows, applicants, ["applicant_id"], "left_anti"
        )
        outputs = {
            "new_loan_scores": scores,
            "loans_without_applicant": unmatched_loans,
        }
        run_concurrently(
            self._spark, lambda name: batch.append(name, outputs[name]), outputs
        )


def start_loan_scoring(
    spark: SparkSession,
    data_dir: str,
    release: Release,
    loan_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores newly funded loans using borrower data from the warehouse.

    Appends scores to ``new_loan_scores`` and unmatched loans to ``loans_without_applicant``.
    """
    scorer = LoanScorer(spark, data_dir, release)
    return scorer.start(loan_dir, output_dir, checkpoint_dir, interval)


def stream_new_loan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the loans through the loan scorer, and return the score of every new loan."""
    loans = read_table(spark, data_dir, "loans").select(*_LOAN_COLUMNS)
    scorer = LoanScorer(spark, data_dir, resolve_release(spark, data_dir))
    return StoredTable(
        spark, f"{replay(scorer.start, loan_dir=loans)}/new_loan_scores"
    ).read()
