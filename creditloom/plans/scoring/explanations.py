"""Feature attributions for predicted defaults."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, when

from creditloom.model.features import FEATURES
from creditloom.model.shapley import shapley_values
from creditloom.sources.registry import resolve_release
from creditloom.sources.warehouse import read_table

_ROUNDING_TOLERANCE = 1e-12


def decline_reasons(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Compute the exact contributions of the eleven features to each predicted default.

    A contribution is the feature's Shapley value in log-odds, relative to a baseline application
    with all features missing. Positive values indicate higher risk.
    """
    applications = read_table(spark, data_dir, "model_inputs")
    model_release = resolve_release(spark, data_dir, release)
    declined = model_release.score_prepared(
        model_release.preparation.apply(applications)
    ).filter("predicted = 1")
    baseline = {
        name: model_release.preparation.prepared_when_missing(name) for name in FEATURES
    }
    contributions = declined.select(
        "input_id", shapley_values(model_release.model, baseline).alias("shares")
    )
    # A non-outer explode would compute the Shapley values twice, once for Spark's non-empty check.
    contributions = contributions.select(
        "input_id", posexplode_outer("shares").alias("position", "share")
    )
    contribution = col("share")
    return contributions.select(
        "input_id",
        lit(list(FEATURES))[col("position")].alias("feature"),
        when(F.abs(contribution) > _ROUNDING_TOLERANCE, contribution)
        .otherwise(0.0)
        .alias("contribution"),
    )
