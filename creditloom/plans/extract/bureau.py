"""Risk scores and logged inquiries from the credit bureaus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, regexp_replace, rtrim, when

from creditloom.functions.lending import social_number
from creditloom.functions.strict_json import is_json, extract_json_scalar
from creditloom.functions.text import normalize_text
from creditloom.operators.shaping import evaluate_once
from creditloom.operators.skew import fan_out_join, lookup_join
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import read_tables

MAIN_STORE = "0001"
BUREAU_SERVICE = 30

# Template placeholder that the bureau leaves unfilled in its responses.
_ADDRESS_PLACEHOLDER = r"(?i)\{ADDRESS\}"


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the main store's latest response and response count for each ``entity_id``.

    Supports both batch and streaming DataFrames.
    """
    return (
        responses.filter(
            (rtrim("store_id") == MAIN_STORE) & col("entity_id").isNotNull()
        )
        .groupBy("entity_id")
        .agg(
            F.max("response_id").alias("response_id"),
            max_by("risk_score", "response_id").alias("risk_score"),
            count("*").alias("n_responses"),
        )
    )


def with_risk_score(applicants: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``response_id`` and ``risk_score`` to a DataFrame with one row per applicant."""
    latest = get_latest_responses(responses).withColumnRenamed(
        "entity_id", "applicant_id"
    )
    return applicants.join(latest.drop("n_responses"), "applicant_id", "left")


def bureau_inquiries(service_log: DataFrame) -> DataFrame:
    """Filter the service log to bureau inquiries and parse their request JSON.

    ``ssn_key`` is the normalized SSN used as a join key, or null if the request has none.
    ``is_invalid`` flags requests that are missing or not valid JSON.
    """
    request_body = col("xml_in")
    ssn_key = normalize_text(
        extract_json_scalar(request_body, "DynamicRequestObject", "ssn")
    )
    parsed = evaluate_once(
        service_log.filter(col("service_id") == BUREAU_SERVICE), "ssn_key", ssn_key
    )
    return parsed.select(
        "inquiry_id",
        "date_requested",
        "ssn_key",
        _clean_reply(),
        when(col("ssn_key").isNull(), ~is_json(request_body))
        .otherwise(False)
        .alias("is_invalid"),
    )


def _clean_reply() -> Column:
    response = regexp_replace("service_response_detail", _ADDRESS_PLACEHOLDER, "")
    return response.alias("service_response_detail")


def with_replies(matches: DataFrame, service_log: DataFrame) -> DataFrame:
    """Join response text to materialized rows on ``inquiry_id``, cleaning only matched responses."""
    responses = (
        service_log.filter(col("service_id") == BUREAU_SERVICE)
        .join(matches.select("inquiry_id").distinct(), "inquiry_id", "left_semi")
        .select("inquiry_id", _clean_reply())
        .distinct()
    )
    return lookup_join(matches, responses, ["inquiry_id"])


def get_applicant_ssn_keys(applicants: DataFrame) -> DataFrame:
    """Return each applicant with ``ssn_key``, the join key for bureau inquiries."""
    return applicants.withColumn("ssn_key", normalize_text(social_number())).drop(
        "social", "status_id"
    )


def with_inquiries(
    loans: DataFrame, applicants: DataFrame, inquiries: DataFrame
) -> DataFrame:
    """Left join loans to bureau inquiries on the applicant's SSN.

    The join reads ``inquiries`` more than once, so materialize it first.
    """
    loans_with_ssn = lookup_join(
        loans, get_applicant_ssn_keys(applicants), ["applicant_id"]
    )
    return fan_out_join(loans_with_ssn, inquiries, ["ssn_key"])


def latest_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest bureau risk score for the main store."""
    tables = read_tables(spark, data_dir, "applicants", "bureau_responses")
    return with_risk_score(
        tables["applicants"].select("applicant_id"), tables["bureau_responses"]
    )


def loan_bureau_inquiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan with the bureau inquiries logged for its applicant's SSN."""
    tables = read_tables(spark, data_dir, "loans", "applicants", "service_inquiries")
    inquiries = materialize(
        bureau_inquiries(tables["service_inquiries"]).drop("is_invalid")
    )
    return with_inquiries(tables["loans"], tables["applicants"], inquiries).select(
        "loan_id", "inquiry_id", "date_requested", "service_response_detail"
    )
