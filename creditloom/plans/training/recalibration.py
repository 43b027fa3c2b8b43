"""Recalibrating a model's default probabilities to correct for drift without retraining."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from creditloom.model.features import is_labelled
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import materialize, resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table


def with_calibrated_rate(score_counts: DataFrame) -> DataFrame:
    """Add an isotonic fit of default rate, non-increasing in ``score_point`` and row-weighted."""
    if score_counts.isEmpty():
        return score_counts.withColumn("calibrated_rate", lit(None).cast("double"))
    observed_rates = score_counts.withColumns(
        {
            "features": col("score_point").cast("double"),
            "label": col("n_defaults") / col("n_rows"),
        }
    )
    estimator = IsotonicRegression(isotonic=False, weightCol="n_rows")
    model = estimator.setPredictionCol("calibrated_rate").fit(observed_rates)
    return model.transform(observed_rates).drop("features", "label")


def score_recalibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
) -> DataFrame:
    """Map integer scores to calibrated default rates that are non-increasing in the score.

    Writes ``score_calibration``, tagged with the code of the calibrated release.
    """
    model_release = resolve_release(spark, data_dir, release)
    scored = model_release.score(
        read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    )
    score_counts = scored.groupBy(floor("score").cast("int").alias("score_point")).agg(
        count("*").alias("n_rows"), F.sum("is_fpd").alias("n_defaults")
    )
    calibration = with_calibrated_rate(materialize(score_counts)).select(
        model_release.code_column(), "*"
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/score_calibration"
    )
    return table.replace(calibration).drop("release_code")
