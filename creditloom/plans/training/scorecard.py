"""Logistic regression scorecard, used as a baseline for the boosted tree model."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, struct, when

from creditloom.functions.literals import literal_rows
from creditloom.model.boosting import count_outcomes
from creditloom.model.features import FEATURES, is_labelled
from creditloom.model.release import probability_of_default, probability_to_score
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import read_table


def _standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
    if not stddev:
        return lit(0.0)
    return coalesce((col(feature) - mean) / stddev, lit(0.0))


def logistic_baseline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    penalty: float = 0.005,
) -> DataFrame:
    """Fit L2-regularised logistic regression on preprocessed features and score all applications.

    Minimises the mean logistic loss plus ``penalty`` times the sum of squared weights, over
    standardised features. Writes ``scorecard`` with each feature's mean, standard deviation and
    weight, plus the intercept.
    """
    model_release = resolve_release(spark, data_dir, release)
    prepared = model_release.preparation.apply(
        read_table(spark, data_dir, "model_inputs")
    )
    prepared = prepared.withColumns(
        {name: when(F.abs(name) < float("inf"), col(name)) for name in FEATURES}
    )
    labelled = prepared.filter(is_labelled())
    count_outcomes(labelled, "is_fpd")
    feature_stats = labelled.agg(
        *(struct(avg(name), F.stddev(name)) for name in FEATURES)
    ).first()
    scaled_features = [
        _standardize(name, *stats) for name, stats in zip(FEATURES, feature_stats)
    ]

    # Double the penalty because Spark ML scales the L2 term by 1/2.
    estimator = LogisticRegression(
        labelCol="is_fpd",
        regParam=2 * penalty,
        standardization=False,
        tol=1e-12,
        maxIter=200,
    )
    model = estimator.fit(
        labelled.withColumn("features", array_to_vector(array(*scaled_features)))
    )
    weights = model.coefficients.toArray().tolist()

    terms = [
        (name, *stats, weight)
        for name, stats, weight in zip(FEATURES, feature_stats, weights)
    ]
    scorecard = literal_rows(
        spark,
        [*terms, ("intercept", None, None, model.intercept)],
        "term string, mean double, deviation double, weight double",
    )
    table = StoredTable(spark, f"{resolve_output_folder(spark, output_dir)}/scorecard")
    table.replace(scorecard, release_code=model_release.code)
    margin = sum(
        (value * weight for value, weight in zip(scaled_features, weights)),
        model.intercept,
    )
    return prepared.select(
        "input_id",
        "is_fpd",
        probability_to_score(probability_of_default(margin)).alias("score"),
    )
