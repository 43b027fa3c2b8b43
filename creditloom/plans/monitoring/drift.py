"""Drift of served features and scores relative to the model's training population."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    inline_outer,
    lit,
    ln,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    try_divide,
)

from creditloom.defaults import QA_START
from creditloom.functions.dates import day_of, month_of
from creditloom.functions.literals import literal_map
from creditloom.model.release import score_band
from creditloom.operators.quantiles import medians
from creditloom.plans.monitoring.feature_profiles import FeatureBins
from creditloom.plans.scoring.request_bodies import ACCEPTED, decode_requests
from creditloom.plans.scoring.requests import filter_scoring_requests
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import read_table

_MIN_BIN_SHARE = 0.0001


def population_stability_index(observed: Column, baseline: Column) -> Column:
    """Compute the population stability index (PSI) between two maps of bin to row count."""

    def bin_share(count: Column, histogram: Column) -> Column:
        total = aggregate(map_values(histogram), lit(0.0), lambda acc, x: acc + x)
        return greatest(try_divide(count, total), lit(_MIN_BIN_SHARE))

    def psi_term(_, observed_count: Column, baseline_count: Column) -> Column:
        actual = bin_share(observed_count, observed)
        expected = bin_share(baseline_count, baseline)
        return (actual - expected) * ln(actual / expected)

    terms = map_values(map_zip_with(observed, baseline, psi_term))
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _histogram() -> Column:
    """Aggregate a group's ``(bin, count)`` rows into a map. Assumes few bins per group."""
    return map_from_entries(collect_list(struct("bin", "count")))


def request_feature_drift(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Compute each feature's monthly PSI between served requests and the training applications."""
    applications = read_table(spark, data_dir, "model_inputs")
    bins = FeatureBins(
        applications, resolve_release(spark, data_dir, release).preparation
    )
    baseline = (
        bins.assign(applications)
        .groupBy("feature", "bin")
        .count()
        .groupBy("feature")
        .agg(_histogram().alias("baseline"))
    )
    requests = filter_scoring_requests(read_table(spark, data_dir, "service_inquiries"))
    requests = requests.filter(col("date_requested").isNotNull()).dropDuplicates(
        ["inquiry_id"]
    )
    accepted = decode_requests(requests).filter(col("verdict") == ACCEPTED)
    request_month = month_of("date_requested").alias("request_month")
    records = accepted.select(request_month, inline_outer("records"))
    served = (
        bins.assign(records, "request_month")
        .groupBy("request_month", "feature", "bin")
        .count()
        .groupBy("request_month", "feature")
        .agg(F.sum("count").alias("n_records"), _histogram().alias("served"))
    )
    psi = population_stability_index(
        col("served"), coalesce("baseline", literal_map({}, "bigint"))
    )
    return served.join(baseline, "feature", "left").select(
        "request_month", "feature", "n_records", psi.alias("psi")
    )


def score_drift_by_month(
    spark: SparkSession,
    data_dir: str,
    release: str | None = None,
    split_date: date = QA_START,
) -> DataFrame:
    """Compare each month's score distribution with that of applications before ``split_date``."""
    applications = read_table(spark, data_dir, "model_inputs")
    dated_applications = applications.filter(col("received_at").isNotNull())
    counts = materialize(
        resolve_release(spark, data_dir, release)
        .score(dated_applications)
        .groupBy(month_of("received_at").alias("received_month"), "score", "predicted")
        .agg(
            F.count("*").alias("n"),
            count_if(day_of("received_at") < split_date).alias("n_baseline"),
        )
    ).withColumn("bin", score_band().cast("string"))
    baseline = dict(
        counts.filter("n_baseline > 0").groupBy("bin").sum("n_baseline").collect()
    )
    psi = population_stability_index(col("bands"), literal_map(baseline, "bigint"))
    monthly_stats = (
        counts.groupBy("received_month", "bin")
        .agg(
            expr("sum(n) AS count"),
            expr("sum(n * score) AS score_total"),
            expr("sum(n * predicted) AS n_predicted"),
        )
        .groupBy("received_month")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(score_total) / sum(count) AS mean_score"),
            expr("sum(n_predicted) / sum(count) AS predicted_rate"),
            _histogram().alias("bands"),
        )
    )
    return monthly_stats.join(
        medians(counts, "received_month", "score"), "received_month"
    ).select(
        "received_month",
        "n_rows",
        "mean_score",
        col("median").alias("median_score"),
        "predicted_rate",
        (psi if baseline else lit(None).cast("double")).alias("psi"),
    )
