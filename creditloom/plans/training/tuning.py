"""Grid search over tree depth and tree count with out-of-time validation."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode, lit

from creditloom.defaults import QA_START
from creditloom.functions.dates import day_of
from creditloom.functions.literals import literal_rows
from creditloom.model.boosting import TrainingSet, TreeSettings, training_set
from creditloom.model.features import is_labelled
from creditloom.model.metrics import compare_auc_with_stored
from creditloom.model.release import Release
from creditloom.operators.shaping import union_by_name
from creditloom.plans.training.default_model import filter_labelled_before
from creditloom.session import run_concurrently
from creditloom.sources.registry import (
    ReleaseRegistry,
    build_artifact_rows,
    save_release,
)
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import compute_input_fingerprint, read_tables

_RESULT_SCHEMA = (
    "max_depth int, n_trees int, n_train bigint, n_validation bigint, roc_auc double,"
    " stored_roc_auc double, is_best boolean"
)


class TuningCandidate(NamedTuple):
    """A hyperparameter combination and its metrics. Defaults represent an empty validation set."""

    max_depth: int
    n_trees: int
    n_train: int
    n_validation: int = 0
    roc_auc: float | None = None
    stored_roc_auc: float | None = None

    def merit(self) -> tuple:
        """Return a sort key that prefers higher ROC AUC, then fewer trees, then lower depth."""
        return self.roc_auc or 0, -self.n_trees, -self.max_depth


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split_date: date = QA_START,
    depths: tuple[int, ...] = (2, 3, 5),
    tree_counts: tuple[int, ...] = (50, 100),
    learning_rate: float = 0.1,
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Tune tree depth and tree count, validating on applications from ``split_date`` onwards.

    A smaller ensemble is a prefix of a larger one, so each depth is trained only once. All depths
    share the same preprocessing and cached training set.

    Writes each depth's release and validation scores under ``candidates`` for reuse by later runs
    with the same input, and saves the best candidate to ``releases``.
    """
    tables = read_tables(spark, data_dir, "model_inputs", "registry")
    applications = tables["model_inputs"]
    current_release = ReleaseRegistry(tables["registry"]).latest()
    output_dir = resolve_output_folder(spark, output_dir)
    fingerprint = compute_input_fingerprint(
        spark, data_dir, tables, split_date, tree_counts, learning_rate, seed
    )
    training = filter_labelled_before(applications, split_date)
    validation = applications.filter(
        is_labelled() & (day_of("received_at") >= split_date)
    )
    validation = current_release.score(validation, prefix="stored_")

    def get_candidate_table(depth: int, name: str) -> StoredTable:
        return StoredTable(spark, f"{output_dir}/candidates/depth_{depth}/{name}")

    def train(prepared: TrainingSet, depth: int) -> None:
        trained_release = prepared.train(
            TreeSettings(max(tree_counts), depth, learning_rate, seed=seed)
        )
        artifacts = build_artifact_rows(
            spark, current_release.code + 1, trained_release.to_payloads()
        )
        get_candidate_table(depth, "release").replace(artifacts, stamp=fingerprint)

    def validate(depth: int) -> tuple[Release, DataFrame]:
        full_release = ReleaseRegistry(
            get_candidate_table(depth, "release").read()
        ).latest()
        scores = get_candidate_table(depth, "scores").build_once(
            fingerprint,
            lambda: _score_by_tree_count(validation, full_release, tree_counts),
        )
        return full_release, scores.withColumn("max_depth", lit(depth))

    if pending_depths := [
        d
        for d in depths
        if get_candidate_table(d, "release").facts.get("stamp") != fingerprint
    ]:
        with training_set(training, "input_id") as prepared:
            run_concurrently(spark, partial(train, prepared), pending_depths)
    releases, scores = zip(*run_concurrently(spark, validate, depths))
    metrics_by_params = {
        (row.max_depth, row.n_trees): (row.n_labelled, row.roc_auc, row.stored_roc_auc)
        for row in compare_auc_with_stored(
            union_by_name(*scores), ["max_depth", "n_trees"]
        ).collect()
    }
    n_train = training.count()
    candidates = [
        TuningCandidate(*params, n_train, *metrics_by_params.get(params, ()))
        for params in product(depths, tree_counts)
    ]
    best = max(candidates, key=TuningCandidate.merit)
    best_release = _truncate_trees(releases[depths.index(best.max_depth)], best.n_trees)
    save_release(
        spark, f"{output_dir}/releases", best_release, after=current_release.code
    )
    rows = [(*candidate, candidate is best) for candidate in candidates]
    return literal_rows(spark, rows, _RESULT_SCHEMA)


def _truncate_trees(release: Release, n_trees: int) -> Release:
    return replace(release, model=release.model.first(n_trees))


def _score_by_tree_count(
    df: DataFrame, full_release: Release, tree_counts: Sequence[int]
) -> DataFrame:
    map_entries = []
    for n_trees in tree_counts:
        df = _truncate_trees(full_release, n_trees).score(
            df, prefix=f"trees_{n_trees}_"
        )
        map_entries += [lit(n_trees), col(f"trees_{n_trees}_score")]
    exploded_scores = explode(create_map(*map_entries)).alias("n_trees", "score")
    return df.select("input_id", "is_fpd", "stored_score", exploded_scores)
