"""Feature preparation and batch scoring for applications."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditloom.defaults import QA_START
from creditloom.functions.dates import day_of
from creditloom.functions.lending import flag
from creditloom.model.features import FEATURES, TEXT_FEATURES
from creditloom.model.preparation import clean_text
from creditloom.model.release import (
    Release,
    probability_of_default,
    predicts_default,
    probability_to_score,
)
from creditloom.sources.registry import resolve_release, read_release_registry
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import SchemaError, read_source, read_table


def prepare_features(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Build numeric features: clean text, impute missing values, group rare values and encode."""
    applications = read_table(spark, data_dir, "model_inputs")
    preparation = resolve_release(spark, data_dir, release).preparation
    return preparation.apply(applications).select("input_id", *FEATURES)


def rare_to_mode(
    spark: SparkSession, data_dir: str, release: str | None = None
) -> DataFrame:
    """Replace rare values in each text feature with that feature's mode."""
    applications = read_table(spark, data_dir, "model_inputs")
    preparation = resolve_release(spark, data_dir, release).preparation
    return clean_text(applications).select(
        "input_id",
        *(
            preparation.category(name, mode).alias(name)
            for name, mode in preparation.modes.items()
        ),
        sum(flag(preparation.is_rare(name)) for name in TEXT_FEATURES).alias(
            "n_replaced"
        ),
    )


def read_applicants(
    spark: SparkSession, source: str, results: Collection[str]
) -> DataFrame:
    """Read a Parquet path or catalog table, requiring the eleven features but no id or label.

    Columns whose names collide with the output columns in ``results`` are prefixed with ``input_``.
    """
    df = read_source(spark, source)
    if missing_features := [name for name in FEATURES if name not in df.columns]:
        raise SchemaError(
            f"table {source} lacks the features {', '.join(missing_features)}"
        )
    conflicting_cols = [name for name in df.columns if name.lower() in results]
    return df.withColumnsRenamed({name: f"input_{name}" for name in conflicting_cols})


def score_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    release: str | None = None,
    applicants: str | None = None,
) -> DataFrame:
    """Score all applications, returning prepared features, a 0-1000 score and predicted default.

    ``applicants`` is a Parquet path or table name to score instead of ``model_inputs``; its other
    columns pass through. Writes ``scored_applications``.
    """
    if applicants is None:
        applications = read_table(spark, data_dir, "model_inputs")
    else:
        applications = read_applicants(
            spark, applicants, results=("score", "predicted")
        )
    model_release = resolve_release(spark, data_dir, release)
    prob_default = probability_of_default(model_release.model.margin())
    scored = model_release.preparation.apply(applications).withColumns(
        {
            "score": probability_to_score(prob_default),
            "predicted": predicts_default(prob_default),
        }
    )
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/scored_applications"
    )
    return table.replace(scored, release_code=model_release.code)


def upsert_scores(
    table: StoredTable, applications: DataFrame, release: Release
) -> None:
    """Upsert application scores, retaining each overwritten score as ``previous_score``.

    Only a newer release overwrites a score, so the upsert is idempotent.
    """
    scores = release.score(applications).select(
        "input_id", release.code_column(), "score", "predicted"
    )
    if not table.exists:
        table.replace(scores.withColumn("previous_score", lit(None).cast("double")))
        return
    existing_scores = table.read().select(
        "input_id",
        col("release_code").alias("previous_code"),
        col("score").alias("previous_score"),
    )
    needs_upsert = col("previous_code").isNull() | (col("previous_code") < release.code)
    updates = (
        scores.join(existing_scores, "input_id", "left")
        .filter(needs_upsert)
        .drop("previous_code")
    )
    table.upsert(updates, ["input_id"])


def score_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    switch_date: date = date(2021, 11, 1),
    rescore_from: date = QA_START,
) -> DataFrame:
    """Migrate the score table from the previous release to the latest.

    Maintains ``application_scores``. The previous release scores applications received before
    ``switch_date``. The latest then scores those received on or after ``rescore_from``, and those
    with no received date.
    """
    applications = read_table(spark, data_dir, "model_inputs")
    registry = read_release_registry(spark, data_dir)
    previous_release = registry.previous()
    latest_release = registry.latest()
    table = StoredTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/application_scores"
    )
    received_date = day_of("received_at")
    upsert_scores(
        table, applications.filter(received_date < switch_date), previous_release
    )
    upsert_scores(
        table,
        applications.filter(received_date.isNull() | (received_date >= rescore_from)),
        latest_release,
    )
    return table.read()
