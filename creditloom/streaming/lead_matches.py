"""Streaming join of loans and leads, which may arrive in either order.

Late-arriving rows must still match, so the full history of both sides is retained. A stream-stream
join would keep it all in the state store. It is stored as Parquet instead, and each micro-batch
is joined only with the history for its own funding blocks and applicants.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators.shaping import union_by_name
from creditloom.operators.skew import lookup_join
from creditloom.plans.extract.leads import (
    LEAD_SCORES,
    LEAD_JOIN_KEYS,
    days_before_funding,
    is_in_lead_window,
    explode_leads_by_funding_block,
    with_funding_block,
)
from creditloom.sources.schemas import SCHEMAS
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_tables
from creditloom.streaming.micro_batches import (
    MicroBatch,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_LOAN_COLUMNS = ("loan_id", "applicant_id", "funding_date")


def _matches(loan_arrivals: DataFrame, lead_arrivals: DataFrame) -> DataFrame:
    is_loan = col("loan_id").isNotNull()
    loans = loan_arrivals.filter(is_loan).select(
        *LEAD_JOIN_KEYS, "loan_id", "funding_date"
    )
    leads = lead_arrivals.filter(~is_loan).drop("loan_id", "funding_date")
    return (
        lookup_join(leads, loans, LEAD_JOIN_KEYS, "inner")
        .filter(is_in_lead_window())
        .select(
            "loan_id",
            "lead_date",
            days_before_funding().alias("days_before"),
            *LEAD_SCORES,
        )
    )


def _store(batch: MicroBatch) -> None:
    """Append the loan-lead pairs completed by this batch, then add its rows to ``arrivals``."""
    batch_df = batch.rows
    arrivals = batch.table("arrivals")
    if arrivals.exists:
        # Safe to collect to the driver: there are fewer than six funding blocks per year.
        funding_blocks = batch_df.agg(collect_set("funding_block")).first()[0]
        history = arrivals.read(batch.narrowing("applicant_id"))
        history = history.filter(col("funding_block").isin(funding_blocks))
        matches = union_by_name(
            _matches(union_by_name(history, batch_df), batch_df),
            _matches(batch_df, history),
        )
    else:
        matches = _matches(batch_df, batch_df)
    # Write matches first, so a retried batch with uncommitted matches never finds its own rows
    # in arrivals.
    batch.append("lead_matches", matches)
    batch.append(
        "arrivals", batch_df.sortWithinPartitions("funding_block", "applicant_id")
    )


def start_lead_matching(
    spark: SparkSession,
    loan_dir: str,
    lead_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins loans to leads within the lead window, in either arrival order.

    Appends matches to ``lead_matches`` and the input rows from both sides to ``arrivals``.
    """
    loans = with_funding_block(
        read_table_stream(spark, loan_dir, "loans", _LOAN_COLUMNS)
    )
    leads = explode_leads_by_funding_block(
        read_table_stream(spark, lead_dir, "leads", SCHEMAS["leads"])
    )
    arrivals = union_by_name(loans, leads).dropna(subset=LEAD_JOIN_KEYS)
    return start_micro_batch_stream(
        arrivals, _store, output_dir, checkpoint_dir, interval
    )


def stream_loan_lead_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay loans and leads as concurrent streams and return all matches."""
    tables = read_tables(spark, data_dir, "loans", "leads")
    output_dir = replay(
        partial(start_lead_matching, spark),
        loan_dir=tables["loans"].select(*_LOAN_COLUMNS),
        lead_dir=tables["leads"],
    )
    return StoredTable(spark, f"{output_dir}/lead_matches").read()
