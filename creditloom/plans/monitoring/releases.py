"""Compare the model releases in the registry."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    lit,
    struct,
    try_divide,
)

from creditloom.functions.literals import literal_rows
from creditloom.model.features import FEATURES, TEXT_FEATURES, is_labelled, known_value
from creditloom.model.preparation import clean_text
from creditloom.model.release import Release, score_band
from creditloom.operators.ranking import roc_auc
from creditloom.operators.shaping import union_by_name
from creditloom.sources.registry import read_release_registry
from creditloom.sources.scratch import materialize
from creditloom.sources.warehouse import read_table

_BINS_PER_POINT = 20
_MAX_AUC_ERROR = 0.004


def release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed, rare and unencodable values for each release and feature."""

    def build_coverage_struct(release: Release, feature: str) -> Column:
        is_rare = is_unencodable = lit(False)
        if feature in TEXT_FEATURES:
            is_rare = release.preparation.is_rare(feature)
            is_unencodable = release.preparation.prepared(feature).isNull()
        return struct(
            release.code_column(),
            lit(feature).alias("feature"),
            count("*").alias("n_rows"),
            count_if(known_value(feature).isNull()).alias("n_filled"),
            count_if(is_rare).alias("n_rare"),
            count_if(is_unencodable).alias("n_uncoded"),
        )

    releases = read_release_registry(spark, data_dir).all()
    coverage = array(
        *(
            build_coverage_struct(release, feature)
            for release in releases
            for feature in FEATURES
        )
    )
    applications = clean_text(read_table(spark, data_dir, "model_inputs"))
    return applications.agg(coverage.alias("rows")).select(inline("rows"))


def release_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize score band migration from the previous release to the latest."""
    registry = read_release_registry(spark, data_dir)
    scored = registry.previous().score(
        read_table(spark, data_dir, "model_inputs"), "previous_"
    )
    return (
        registry.latest()
        .score(scored, "latest_")
        .groupBy(
            score_band("previous_score").alias("previous_band"),
            score_band("latest_score").alias("latest_band"),
        )
        .agg(
            count("*").alias("n_rows"),
            count_if(is_labelled()).alias("n_labelled"),
            count_if(col("is_fpd") == 1).alias("n_defaults"),
            count_if(col("previous_predicted") != col("latest_predicted")).alias(
                "n_flipped"
            ),
            avg("previous_score").alias("previous_mean"),
            avg("latest_score").alias("latest_mean"),
        )
    )


def estimate_metrics_from_histogram(scored: DataFrame, group_col: str) -> DataFrame:
    """Estimate ROC AUC, its error bound and KS per group from a fixed-width score histogram.

    Pairs in the same bin count as ties. This introduces error only in bins that contain
    different scores, and at most 0.5 per pair.
    """
    histogram = scored.groupBy(
        group_col, floor(col("score") * _BINS_PER_POINT).alias("bin")
    ).agg(
        F.sum("is_fpd").alias("bad"),
        F.sum(1 - col("is_fpd")).alias("good"),
        (F.min("score") < F.max("score")).cast("int").alias("is_mixed"),
    )
    group_window = Window.partitionBy(group_col)
    shares = histogram.withColumns(
        {
            f"{name}_share": try_divide(name, F.sum(name).over(group_window))
            for name in ("bad", "good")
        }
    )
    shares = shares.withColumns(
        {
            f"{name}_so_far": F.sum(f"{name}_share").over(group_window.orderBy("bin"))
            for name in ("bad", "good")
        }
    )
    # Round so that floating-point error cannot push the summed shares above 1.
    return shares.groupBy(group_col).agg(
        expr("sum(bad + good) AS n_labelled"),
        expr("sum(bad) AS n_defaults"),
        expr("round(sum(good_share * (bad_so_far - bad_share / 2)), 9) AS roc_auc"),
        expr("round(max(abs(bad_so_far - good_so_far)), 9) AS ks"),
        expr("sum(is_mixed * good_share * bad_share / 2) AS error_bound"),
    )


def estimate_metrics_with_exact_fallback(
    scored: DataFrame, group_col: str
) -> DataFrame:
    """Estimate metrics from a histogram, using exact AUC if any error bound exceeds the limit."""
    estimates = materialize(estimate_metrics_from_histogram(scored, group_col))
    if not estimates.filter(col("error_bound") > _MAX_AUC_ERROR).isEmpty():
        estimates = estimates.drop("roc_auc").join(
            roc_auc(scored, [group_col]), group_col
        )
    return estimates.select(group_col, "n_labelled", "n_defaults", "roc_auc", "ks")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each release's ROC AUC (within 0.004) and KS statistic from a score histogram."""
    registry = read_release_registry(spark, data_dir)
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    scored = union_by_name(
        *(
            release.score(labelled).select(release.code_column(), "is_fpd", "score")
            for release in registry.all()
        )
    )
    release_codes = literal_rows(spark, zip(registry.codes), "release_code bigint")
    estimates = release_codes.join(
        estimate_metrics_with_exact_fallback(scored, "release_code"),
        "release_code",
        "left",
    )
    return estimates.fillna(0, ["n_labelled", "n_defaults"])
