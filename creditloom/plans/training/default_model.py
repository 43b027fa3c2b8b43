"""Training a new release of the first-payment default model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from creditloom.defaults import QA_END, QA_START
from creditloom.functions.dates import day_of
from creditloom.functions.text import normalize_text
from creditloom.model.boosting import TreeSettings, train_release
from creditloom.model.features import FEATURES, is_labelled
from creditloom.model.metrics import compare_with_stored
from creditloom.plans.extract.model_rows import MODEL_ROW_TABLES, build_model_rows
from creditloom.sources.registry import (
    ReleaseRegistry,
    save_release,
    read_release_registry,
)
from creditloom.sources.scratch import (
    briefly_materialized,
    materialize,
    resolve_output_folder,
)
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import (
    compute_input_fingerprint,
    read_table,
    read_tables,
)


def filter_labelled_before(applications: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the labelled applications received before ``cutoff_date``."""
    return applications.filter(is_labelled() & (day_of("received_at") < cutoff_date))


def train_and_evaluate(
    training: DataFrame,
    held_out: DataFrame,
    row_id: str,
    stored: ReleaseRegistry,
    output_dir: str,
    seed: int,
) -> DataFrame:
    """Train and save a release, then score the holdout set with the saved release.

    Writes ``releases``, ``qa_scores``, and ``qa_metrics`` with the confusion matrix and ROC AUC of
    both the new release and the latest stored one. Returns the scores.
    """
    spark = training.sparkSession
    current_release = stored.latest()
    trained_release = train_release(training, row_id, settings=TreeSettings(seed=seed))
    saved_release = save_release(
        spark, f"{output_dir}/releases", trained_release, after=current_release.code
    )
    scores = current_release.score(
        saved_release.score(held_out), prefix="stored_"
    ).select(row_id, "is_fpd", "score", "predicted", "stored_score", "stored_predicted")
    scores = StoredTable(spark, f"{output_dir}/qa_scores").replace(
        scores, release_code=saved_release.code
    )
    metrics = StoredTable(spark, f"{output_dir}/qa_metrics")
    metrics.replace(
        compare_with_stored(scores),
        release_code=saved_release.code,
        stored_code=current_release.code,
    )
    return scores.drop("stored_predicted")


def train_default_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = QA_START,
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Train a release on applications before ``split_date``, and score those on or after it.

    Writes ``releases``, ``qa_scores`` and ``qa_metrics``.
    """
    applications = read_table(spark, data_dir, "model_inputs")
    return train_and_evaluate(
        training=filter_labelled_before(applications, split_date),
        held_out=applications.filter(day_of("received_at") >= split_date),
        row_id="input_id",
        stored=read_release_registry(spark, data_dir),
        output_dir=resolve_output_folder(spark, output_dir),
        seed=seed,
    ).drop("stored_score")


def train_from_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = QA_START,
    end: date = QA_END,
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Train a release on loans funded before ``start``, and score those from ``start`` to ``end``.

    Writes ``training_set`` and ``qa_set``, then ``releases``, ``qa_scores`` and ``qa_metrics``. The
    two datasets contain no personal identifiers and are reused for the same input files and dates.
    """
    tables = read_tables(spark, data_dir, *MODEL_ROW_TABLES)
    output_dir = resolve_output_folder(spark, output_dir)
    fingerprint = compute_input_fingerprint(spark, data_dir, tables, start, end)
    training_table = StoredTable(spark, f"{output_dir}/training_set")
    holdout_table = StoredTable(spark, f"{output_dir}/qa_set")
    if (
        training_table.facts.get("stamp") != fingerprint
        or holdout_table.facts.get("stamp") != fingerprint
    ):
        funding_date = day_of("funding_date")
        loans = build_model_rows(tables).select(
            "loan_id", "funding_date", "is_fpd", *FEATURES
        )
        with briefly_materialized(loans) as df:
            holdout_table.replace(
                df.filter(funding_date.between(start, end)), stamp=fingerprint
            )
            training_table.replace(
                df.filter(is_labelled() & (funding_date < start)), stamp=fingerprint
            )
    registry = ReleaseRegistry(tables["registry"])
    return train_and_evaluate(
        training_table.read(),
        holdout_table.read(),
        "loan_id",
        registry,
        output_dir,
        seed,
    )


def reject_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = QA_START,
    odds_uplift: float = 1.5,
    seed: int = TreeSettings.seed,
    declined_only: bool = False,
) -> DataFrame:
    """Include declined applications in training, since the model scores all applicants.

    Uses fuzzy augmentation. Each unlabelled application from before ``split_date`` counts as both
    a default and a non-default, weighted by its ``inferred_default``. That probability comes from
    the stored release, with the odds multiplied by ``odds_uplift`` because declines also depend on
    information the features do not capture. Later applications are held out, as their outcomes may
    not have matured yet. With ``declined_only``, outcomes are inferred only where
    ``application_decisions`` records a decline, and the other unlabelled rows are 'unused'.

    Returns every application with its ``role`` and the new and stored scores. Writes
    ``releases``, ``augmented_scores``, and ``qa_metrics`` for the holdout set.
    """
    current_release = read_release_registry(spark, data_dir).latest()
    output_dir = resolve_output_folder(spark, output_dir)
    is_before_split = day_of("received_at") < split_date
    inputs = read_table(spark, data_dir, "model_inputs")
    is_declined = lit(True)
    if declined_only:
        decisions = read_table(spark, data_dir, "application_decisions")
        inputs = inputs.join(decisions, "input_id", "left")
        is_declined = normalize_text("decision") == "DECLINED"
    role = (
        when(is_before_split & is_labelled(), "observed")
        .when(is_before_split & is_declined, "inferred")
        .when(is_before_split, "unused")
    )
    prob_default = col("stored_prob_default")
    adjusted_prob = (
        odds_uplift * prob_default / (odds_uplift * prob_default + 1 - prob_default)
    )
    applications = materialize(
        current_release.score(inputs, prefix="stored_")
        .withColumn("role", role.otherwise("held_out"))
        .withColumn("inferred_default", when(col("role") == "inferred", adjusted_prob))
    )
    is_held_out = col("role") == "held_out"
    training = applications.filter(col("role").isin("observed", "inferred"))
    training = training.withColumn("outcome", coalesce("inferred_default", "is_fpd"))
    trained_release = train_release(
        training, "input_id", "outcome", TreeSettings(seed=seed)
    )
    saved_release = save_release(
        spark, f"{output_dir}/releases", trained_release, after=current_release.code
    )

    scores = saved_release.score(applications).select(
        "input_id",
        "is_fpd",
        "role",
        "inferred_default",
        "score",
        "predicted",
        "stored_score",
        "stored_predicted",
    )
    scores = StoredTable(spark, f"{output_dir}/augmented_scores").replace(scores)
    StoredTable(spark, f"{output_dir}/qa_metrics").replace(
        compare_with_stored(scores.filter(is_held_out))
    )
    return scores
