"""Streaming scoring service for incoming request files, and its daily metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    from_json,
    get_json_object,
    lit,
    posexplode,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.dates import day_of
from creditloom.model.release import Release, predicts_default
from creditloom.operators.shaping import union_by_name
from creditloom.plans.scoring.request_bodies import ACCEPTED
from creditloom.plans.scoring.requests import (
    build_response_tables,
    filter_scoring_requests,
    build_request_outcomes,
)
from creditloom.session import run_concurrently
from creditloom.sources.registry import resolve_release
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table
from creditloom.streaming.micro_batches import (
    MicroBatch,
    create_file_stream_reader,
    read_table_stream,
    start_micro_batch_stream,
)
from creditloom.streaming.replay import replay

_LOG_COLUMNS = ("inquiry_id", "service_id", "date_requested", "xml_in")


def _read_deduplicated_requests(spark: SparkSession, request_dir: str) -> DataFrame:
    """Stream scoring requests, deduplicated by ``inquiry_id``.

    The state holds only IDs and never expires, because a duplicate may arrive at any time.
    """
    service_log = read_table_stream(
        spark, request_dir, "service_inquiries", _LOG_COLUMNS
    )
    return filter_scoring_requests(service_log).dropDuplicates(["inquiry_id"])


def _write_responses(batch: MicroBatch) -> None:
    response_tables = build_response_tables(batch.rows)
    spark = batch.rows.sparkSession
    run_concurrently(
        spark, lambda name: batch.append(name, response_tables[name]), response_tables
    )


def start_scoring_service(
    spark: SparkSession,
    release: Release,
    request_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process each incoming scoring request exactly once, across restarts.

    Appends to ``request_scores``, ``replies`` and ``rejected_requests``.
    """
    outcomes = build_request_outcomes(
        _read_deduplicated_requests(spark, request_dir), release
    )
    return start_micro_batch_stream(
        outcomes, _write_responses, output_dir, checkpoint_dir, interval
    )


def start_request_file_service(
    spark: SparkSession,
    release: Release,
    request_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process requests from JSON Lines files exactly once, across restarts and releases.

    A file has one request per line: ``{"inquiry_id": 7, "body": ...}``, where the body is JSON or
    a JSON-encoded string. To deploy a release, restart the service with the new one; existing
    replies are unchanged. Appends to the same tables as ``start_scoring_service``.
    If a line has no parsable ID, the entire line is rejected with the reason 'no_inquiry_id'.
    """
    envelope = from_json("value", "inquiry_id bigint, body string")
    has_id = col("inquiry_id").isNotNull()
    requests = (
        create_file_stream_reader(spark)
        .text(request_dir)
        .filter(trim("value") != "")
        .select(
            "value",
            envelope["inquiry_id"].alias("inquiry_id"),
            envelope["body"].alias("body"),
        )
        .select(
            "inquiry_id",
            lit(None).cast("timestamp_ntz").alias("date_requested"),
            when(has_id, col("body")).otherwise(col("value")).alias("xml_in"),
            when(~has_id, xxhash64("value")).alias("line_hash"),
        )
        .dropDuplicates(["inquiry_id", "line_hash"])
    )
    outcomes = build_request_outcomes(
        requests, release, refusal=when(~has_id, "no_inquiry_id")
    )
    return start_micro_batch_stream(
        outcomes, _write_responses, output_dir, checkpoint_dir, interval
    )


def read_served_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read a service's output as one row per returned score and one per rejected request."""
    replies, request_scores, rejected_requests = (
        StoredTable(spark, f"{output_dir}/{name}").read()
        for name in ("replies", "request_scores", "rejected_requests")
    )
    release_codes = request_scores.filter("record_pos = 0").select(
        "inquiry_id", "release_code"
    )
    replies = replies.join(release_codes, "inquiry_id")
    scores = from_json(get_json_object("reply", "$[1]"), "array<double>")
    accepted_records = replies.select(
        "*", posexplode(scores).alias("record_pos", "score")
    )
    return union_by_name(
        accepted_records.withColumn("verdict", lit(ACCEPTED)),
        rejected_requests.withColumns({"verdict": col("reason"), "record_pos": lit(0)}),
    ).select("inquiry_id", "record_pos", "release_code", "verdict", "score")


def start_score_monitor(
    spark: SparkSession,
    release: Release,
    request_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates the scoring service's daily traffic, rejections and scores.

    Upserts ``daily_requests``. Late requests count toward their request date, with no cutoff.
    """
    dated_requests = _read_deduplicated_requests(spark, request_dir).filter(
        col("date_requested").isNotNull()
    )
    is_record = col("record_pos").isNotNull()
    daily_metrics = (
        build_request_outcomes(dated_requests, release)
        .groupBy(day_of("date_requested").alias("request_day"))
        .agg(
            count_if(~is_record | (col("record_pos") == 0)).alias("n_requests"),
            count_if(~is_record).alias("n_rejected"),
            count_if(is_record).alias("n_records"),
            count_if(is_record & (predicts_default(col("prob_default")) == 1)).alias(
                "n_predicted"
            ),
            avg(when(is_record, col("score"))).alias("mean_score"),
        )
    )

    def upsert_batch(batch: MicroBatch) -> None:
        batch.upsert("daily_requests", batch.rows, ["request_day"])

    return start_micro_batch_stream(
        daily_metrics, upsert_batch, output_dir, checkpoint_dir, interval
    )


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the service log through the scoring service, and return every record's score."""
    service_log = read_table(spark, data_dir, "service_inquiries").select(*_LOG_COLUMNS)
    start_query = partial(
        start_scoring_service, spark, resolve_release(spark, data_dir)
    )
    return StoredTable(
        spark, f"{replay(start_query, request_dir=service_log)}/request_scores"
    ).read()


def stream_score_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the service log through the monitor, and return the daily metrics."""
    service_log = read_table(spark, data_dir, "service_inquiries").select(*_LOG_COLUMNS)
    start_query = partial(start_score_monitor, spark, resolve_release(spark, data_dir))
    return StoredTable(
        spark, f"{replay(start_query, request_dir=service_log)}/daily_requests"
    ).read()
