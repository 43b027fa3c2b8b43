"""Validation and scoring of logged scoring service requests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    format_string,
    nvl,
    posexplode_outer,
    sort_array,
    struct,
    to_json,
    when,
)

from creditloom.model.release import Release
from creditloom.plans.scoring.request_bodies import ACCEPTED, decode_requests
from creditloom.session import run_concurrently
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table

SCORING_SERVICE = 52


def filter_scoring_requests(request_log: DataFrame) -> DataFrame:
    """Filter the log to scoring service requests. The result may contain duplicates."""
    requests = request_log.filter(col("service_id") == SCORING_SERVICE)
    return requests.select("inquiry_id", "date_requested", "xml_in")


def build_request_outcomes(
    requests: DataFrame, release: Release, refusal: Column | None = None
) -> DataFrame:
    """Return one scored row per record of an accepted request, and one row per rejected request.

    A rejected request has no ``record_pos`` and no meaningful score, and retains its ``body``.
    A non-null ``refusal`` overrides the verdict, regardless of the body.
    Requires no shuffle and supports both batch and streaming DataFrames.
    """
    decoded = decode_requests(requests)
    if refusal is not None:
        records = when(refusal.isNull(), col("records"))
        decoded = decoded.withColumns(
            {"verdict": nvl(refusal, "verdict"), "records": records}
        )
    records = decoded.select(
        "inquiry_id",
        "date_requested",
        "verdict",
        when(col("verdict") != ACCEPTED, col("xml_in")).alias("body"),
        "records",
    )
    passthrough_columns = [*records.columns[:-1], "record_pos"]
    records = records.select(
        "*", posexplode_outer("records").alias("record_pos", "record")
    )
    return release.score(records.select(*passthrough_columns, "record.*")).select(
        *passthrough_columns,
        release.code_column(),
        (1 - col("prob_default")).alias("prob_good"),
        "prob_default",
        "score",
    )


def build_response_tables(outcomes: DataFrame) -> dict[str, DataFrame]:
    """Build the service's output tables, keyed by table name.

    A reply is the JSON ``[[[prob_good, prob_default], ...], [score, ...]]`` in record order. Its
    size is bounded by the size of the corresponding request.
    """
    is_accepted = col("verdict") == ACCEPTED
    scores = outcomes.filter(is_accepted).select(
        "inquiry_id",
        "record_pos",
        "date_requested",
        "release_code",
        "prob_good",
        "prob_default",
        "score",
    )
    record = struct(
        "record_pos", array("prob_good", "prob_default").alias("pair"), "score"
    )
    sorted_records = sort_array(collect_list(record))
    reply = format_string(
        "[%s,%s]", to_json(sorted_records["pair"]), to_json(sorted_records["score"])
    )
    return {
        "request_scores": scores,
        "replies": scores.groupBy("inquiry_id").agg(reply.alias("reply")),
        "rejected_requests": outcomes.filter(~is_accepted).select(
            "inquiry_id",
            "date_requested",
            "release_code",
            col("verdict").alias("reason"),
            "body",
        ),
    }


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation verdict for each scoring request: 'ok' or the rejection reason."""
    requests = decode_requests(
        filter_scoring_requests(read_table(spark, data_dir, "service_inquiries"))
    )
    n_records = array_size("records").alias("n_records")
    return requests.select("inquiry_id", "verdict", n_records).distinct()


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Deduplicate and score all logged scoring requests, returning one score per record.

    Writes ``request_scores``, the JSON ``replies``, and ``rejected_requests`` with body and reason.
    """
    requests = filter_scoring_requests(read_table(spark, data_dir, "service_inquiries"))
    model_release = resolve_release(spark, data_dir, release)
    output_dir = resolve_output_folder(spark, output_dir)
    outcomes = materialize(
        build_request_outcomes(requests.dropDuplicates(["inquiry_id"]), model_release)
    )
    response_tables = build_response_tables(outcomes)

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{name}").replace(response_tables[name])

    written_tables = dict(
        zip(response_tables, run_concurrently(spark, write_table, response_tables))
    )
    return written_tables["request_scores"].drop("date_requested", "release_code")
