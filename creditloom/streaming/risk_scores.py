"""Track each applicant's latest bureau risk score from responses that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.plans.extract.bureau import get_latest_responses
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table
from creditloom.streaming.micro_batches import (
    MicroBatch,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_RESPONSE_COLUMNS = ("response_id", "entity_id", "store_id", "risk_score")


def start_latest_risk_scores(
    spark: SparkSession,
    response_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each applicant's latest score into ``latest_risk_scores``."""

    def upsert_batch(batch: MicroBatch) -> None:
        batch.upsert("latest_risk_scores", batch.rows, ["entity_id"])

    responses = read_table_stream(
        spark, response_dir, "bureau_responses", _RESPONSE_COLUMNS
    )
    return start_micro_batch_stream(
        get_latest_responses(responses),
        upsert_batch,
        output_dir,
        checkpoint_dir,
        interval,
    )


def stream_latest_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bureau responses, and return each applicant's latest risk score."""
    responses = read_table(spark, data_dir, "bureau_responses").select(
        *_RESPONSE_COLUMNS
    )
    output_dir = replay(
        partial(start_latest_risk_scores, spark), response_dir=responses
    )
    return StoredTable(spark, f"{output_dir}/latest_risk_scores").read()
