"""Model validation: k-fold cross-validation and monthly walk-forward backtesting.

Boosting runs one short Spark job per tree level, so the independent models for each fold or month
are trained concurrently to keep the executors busy.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, pmod, xxhash64

from creditloom.defaults import QA_START
from creditloom.functions.dates import month_of
from creditloom.model.boosting import OneClassError, TreeSettings, train_release
from creditloom.model.features import FEATURES, is_labelled, known_value
from creditloom.model.metrics import compare_auc_with_stored
from creditloom.operators.shaping import union_by_name
from creditloom.plans.training.default_model import filter_labelled_before
from creditloom.session import run_concurrently
from creditloom.sources.registry import resolve_release
from creditloom.sources.scratch import resolve_output_folder
from creditloom.sources.store import StoredTable
from creditloom.sources.warehouse import compute_input_fingerprint, read_table

_NUM_HASH_SLOTS = 4096


def with_folds(df: DataFrame, n_folds: int) -> DataFrame:
    """Add a ``fold`` column from a feature hash, so duplicate applications cannot leak across folds.

    Rows are hashed into slots, which are greedily assigned, largest first, to the smallest fold.
    This keeps the folds balanced even with large groups of duplicates.
    """
    slot = pmod(xxhash64(*map(known_value, FEATURES)), lit(_NUM_HASH_SLOTS))
    fold_by_slot, fold_sizes = {}, [0] * n_folds
    slot_counts = df.groupBy(slot.alias("slot")).count().select("count", "slot")
    for n_rows, slot_id in sorted(slot_counts.collect(), reverse=True):
        fold_by_slot[slot_id] = fold_sizes.index(min(fold_sizes))
        fold_sizes[fold_by_slot[slot_id]] += n_rows
    folds_json = json.dumps(
        [fold_by_slot.get(slot_id) for slot_id in range(_NUM_HASH_SLOTS)]
    )
    return df.withColumn("fold", from_json(lit(folds_json), "array<int>")[slot])


def cross_validate_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_folds: int = 5,
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Compute an out-of-fold score for every labelled application.

    Writes ``fold_scores`` and ``fold_metrics``, which compares each fold's ROC AUC with that of
    the stored release.
    """
    stored_release = resolve_release(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    labelled = with_folds(labelled, n_folds)

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        settings = TreeSettings(seed=seed)
        fold_release = train_release(
            labelled.filter(~in_fold), "input_id", settings=settings
        )
        scored = stored_release.score(
            fold_release.score(labelled.filter(in_fold)), prefix="stored_"
        )
        return scored.select("input_id", "is_fpd", "fold", "score", "stored_score")

    scores = union_by_name(*run_concurrently(spark, score_fold, range(n_folds)))
    scores = StoredTable(spark, f"{output_dir}/fold_scores").replace(scores)
    StoredTable(spark, f"{output_dir}/fold_metrics").replace(
        compare_auc_with_stored(scores, ["fold"])
    )
    return scores.drop("stored_score")


def monthly_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_month: date = QA_START.replace(day=1),
    seed: int = TreeSettings.seed,
) -> DataFrame:
    """Backtest monthly retraining against the stored release, training on earlier months only.

    Writes each month's scores under ``backtest`` for reuse by later runs with the same input.
    ``score`` is null for a month whose training data lacks one of the two classes.
    """
    labelled = read_table(spark, data_dir, "model_inputs").filter(is_labelled())
    labelled = labelled.filter(col("received_at").isNotNull())
    labelled = labelled.withColumn("test_month", month_of("received_at"))
    stored_release = resolve_release(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    fingerprint = compute_input_fingerprint(
        spark, data_dir, ["model_inputs", "registry"], seed
    )
    counts_by_month = dict(labelled.groupBy("test_month").count().collect())

    def score_month(month: date) -> DataFrame:
        test_df = stored_release.score(
            labelled.filter(col("test_month") == month), prefix="stored_"
        )
        try:
            train_df = filter_labelled_before(labelled, month)
            settings = TreeSettings(seed=seed)
            test_df = train_release(train_df, "input_id", settings=settings).score(
                test_df
            )
        except OneClassError:
            test_df = test_df.withColumn("score", lit(None).cast("double"))
        n_train = lit(
            sum(n for train_month, n in counts_by_month.items() if train_month < month)
        )
        test_df = test_df.withColumn("n_train", n_train.cast("bigint"))
        return test_df.select(
            "test_month", "n_train", "input_id", "is_fpd", "score", "stored_score"
        )

    def load_or_score_month(month: date) -> DataFrame:
        table = StoredTable(spark, f"{output_dir}/backtest/{month:%Y-%m}")
        return table.build_once(fingerprint, lambda: score_month(month))

    months = sorted(month for month in counts_by_month if month >= first_month) or [
        first_month
    ]
    scores = union_by_name(*run_concurrently(spark, load_or_score_month, months))
    metrics = compare_auc_with_stored(scores, ["test_month", "n_train"])
    return metrics.withColumnRenamed("n_labelled", "n_test")
