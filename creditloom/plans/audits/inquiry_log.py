"""Audit the bureau inquiries that the extract's SSN join fails to match."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, translate, when

from creditloom.functions.dates import month_of
from creditloom.plans.extract.bureau import get_applicant_ssn_keys, bureau_inquiries
from creditloom.sources.warehouse import read_tables


def _ssn_without_separators() -> Column:
    return translate("ssn_key", "- ", "").alias("bare")


def inquiry_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged bureau inquiries by month and applicant match outcome.

    The ``outcome`` is 'invalid_json', 'no_number', 'matched', 'unknown_number', or
    'other_punctuation' if the SSN matches an applicant only after removing dashes and spaces. The
    extract removes dashes only on the applicant side, so it drops those inquiries.
    """
    tables = read_tables(spark, data_dir, "applicants", "service_inquiries")
    ssn_keys = get_applicant_ssn_keys(tables["applicants"])
    exact_ssns = ssn_keys.select("ssn_key", lit(True).alias("is_exact")).distinct()
    normalized_ssns = ssn_keys.select(
        _ssn_without_separators(), lit(True).alias("is_known")
    ).distinct()
    outcome = (
        when(col("is_invalid"), "invalid_json")
        .when(col("ssn_key").isNull(), "no_number")
        .when(col("is_exact"), "matched")
        .when(col("is_known"), "other_punctuation")
        .otherwise("unknown_number")
    )
    return (
        bureau_inquiries(tables["service_inquiries"])
        .groupBy(
            month_of("date_requested").alias("request_month"), "ssn_key", "is_invalid"
        )
        .count()
        .select("*", _ssn_without_separators())
        .join(exact_ssns, "ssn_key", "left")
        .join(normalized_ssns, "bare", "left")
        .groupBy("request_month", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_rows"), count("ssn_key").alias("n_numbers"))
    )
