"""Test model performance on holdout data and check for leakage from the holdout set."""

from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from creditloom.model import boosting
from creditloom.model.boosting import OneClassError, TreeSettings, train_release
from creditloom.model.features import FEATURES, is_labelled
from creditloom.plans.scoring.applications import score_batch
from creditloom.plans.training import artifacts
from creditloom.plans.training.default_model import (
    reject_inference,
    train_default_model,
    train_from_warehouse,
)
from creditloom.plans.training.scorecard import logistic_baseline
from creditloom.plans.training.tuning import TuningCandidate, tune_boosted_trees
from creditloom.plans.training.validation import (
    cross_validate_model,
    monthly_backtest,
    with_folds,
)
from creditloom.plans.training.zero_payment import train_zero_payment_model
from creditloom.sources.registry import (
    ReleaseRegistry,
    build_artifact_rows,
    resolve_release,
)
from creditloom.sources.warehouse import read_table
from tests.support import (
    Stopped,
    assert_same_rows,
    pairwise_auc,
    sample_dir,
    read_sample_rows,
    open_stored_table,
    run_reference_sql,
    write_warehouse,
)

SPLIT_DATE = datetime(2021, 9, 20)


@pytest.fixture(scope="module")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="module")
def applications(data_dir):
    """Return applications keyed by input_id, with scores from the stored release."""
    return {
        row["input_id"]: row for row in run_reference_sql("latest_scores", data_dir)
    }


@pytest.fixture
def few_trees(monkeypatch):
    """Train only three trees in leakage and data selection tests, where model size is irrelevant."""
    original_train = boosting.TrainingSet.train

    def train_small_model(training_set, settings):
        return original_train(training_set, replace(settings, n_trees=3))

    monkeypatch.setattr(boosting.TrainingSet, "train", train_small_model)


def is_later(row: dict) -> bool:
    return row["received_at"] is not None and row["received_at"] >= SPLIT_DATE


def auc(rows, score_col: str = "score") -> float:
    return pairwise_auc((row["is_fpd"], row[score_col]) for row in rows)


def test_new_release_meets_auc_threshold_without_label_leakage(
    spark, data_dir, applications, tmp_path
):
    scores_df = train_default_model(spark, data_dir, str(tmp_path))
    rows = scores_df.collect()
    holdout = [row for row in applications.values() if is_later(row)]
    assert sorted(row.input_id for row in rows) == sorted(
        row["input_id"] for row in holdout
    )
    assert all(
        0 <= row.score <= 1000 and row.predicted == (row.score < 500) for row in rows
    )
    assert auc(rows) > auc(holdout) - 0.03
    metrics_df = (
        open_stored_table(spark, tmp_path, "qa_metrics")
        .read()
        .select("model", "roc_auc")
    )
    assert_same_rows(metrics_df, [("new", auc(rows)), ("stored", auc(holdout))])

    rescored_df = score_batch(spark, data_dir, release=str(tmp_path / "releases"))
    rescored_df = rescored_df.join(scores_df, "input_id", "left_semi")
    assert_same_rows(rescored_df.select(scores_df.columns), rows)

    relabelled = [
        row | {"is_fpd": 1} if is_later(row) else row
        for row in reversed(applications.values())
    ]
    retrained_df = train_default_model(
        spark, write_warehouse(tmp_path / "in", model_inputs=relabelled)
    )
    assert_same_rows(retrained_df.drop("is_fpd"), scores_df.drop("is_fpd"))


@pytest.mark.parametrize("job", [train_default_model, logistic_baseline])
@pytest.mark.parametrize("labels", [[], [0, 0, None], [1]])
def test_training_requires_both_classes(spark, tmp_path, job, labels):
    rows = [
        {"input_id": n, "received_at": "2021-01-01", "is_fpd": y}
        for n, y in enumerate(labels)
    ]
    with pytest.raises(OneClassError, match="both classes"):
        job(spark, write_warehouse(tmp_path / "in", model_inputs=rows), str(tmp_path))
    assert not open_stored_table(spark, tmp_path, "releases").exists


def test_warehouse_training_resumes_from_saved_training_set(
    spark, tmp_path, stop_before_commit
):
    data_dir = sample_dir("sf0.1")
    stop_before_commit("releases")
    with pytest.raises(Stopped):
        train_from_warehouse(spark, data_dir, str(tmp_path))
    training_set = open_stored_table(spark, tmp_path, "training_set")
    assert training_set.read().columns == [
        "loan_id",
        "funding_date",
        "is_fpd",
        *FEATURES,
    ]
    assert not open_stored_table(spark, tmp_path, "releases").exists

    rows = train_from_warehouse(spark, data_dir, str(tmp_path)).collect()
    assert (
        open_stored_table(spark, tmp_path, "training_set").folders
        == training_set.folders
    )
    expected = [
        (row["loan_id"], row["score"])
        for row in run_reference_sql("stream_new_loan_scores", data_dir)
        if row["funding_date"]
        and SPLIT_DATE <= row["funding_date"] < datetime(2021, 12, 3)
    ]
    assert_same_rows([(row.loan_id, row.stored_score) for row in rows], expected)
    assert auc(rows) > auc(rows, "stored_score") - 0.03


def test_zero_payment_model_outperforms_default_model_on_zpd_label(spark):
    data_dir = sample_dir("sf0.1")
    rows = train_zero_payment_model(spark, data_dir).collect()
    scores = {
        row["loan_id"]: row["score"]
        for row in run_reference_sql("stream_new_loan_scores", data_dir)
    }
    assert all(0 <= row.prob_zero_payment <= 1 for row in rows)
    zero_payment_auc = pairwise_auc(
        (row.is_zpd, -row.prob_zero_payment) for row in rows
    )
    assert zero_payment_auc > pairwise_auc(
        (row.is_zpd, scores[row.loan_id]) for row in rows
    )


def test_reject_inference_labels_only_unlabelled_training_rows(
    spark, data_dir, applications
):
    rows = reject_inference(spark, data_dir).collect()
    assert len(rows) == len(applications)
    for row in rows:
        source = applications[row.input_id]
        is_before_split = source["received_at"] is not None and not is_later(source)
        assert (row.role == "held_out") != is_before_split
        if is_before_split and row.is_fpd is None:
            odds = row.inferred_default / (1 - row.inferred_default)
            assert odds == pytest.approx(1.5 * source["p"] / (1 - source["p"]))
        else:
            assert row.inferred_default is None
    holdout = [row for row in rows if row.role == "held_out"]
    assert auc(holdout) > auc(holdout, "stored_score") - 0.03


def test_cross_validation_keeps_duplicates_in_same_fold(
    spark, data_dir, applications, tmp_path
):
    rows = cross_validate_model(spark, data_dir, str(tmp_path)).collect()
    labelled = [row for row in applications.values() if row["is_fpd"] is not None]
    assert sorted(row.input_id for row in rows) == sorted(
        row["input_id"] for row in labelled
    )
    folds = defaultdict(set)
    for row in rows:
        folds[str([applications[row.input_id][name] for name in FEATURES])].add(
            row.fold
        )
    assert len(folds) < len(rows) and all(
        len(fold_ids) == 1 for fold_ids in folds.values()
    )
    fold_sizes = Counter(row.fold for row in rows)
    assert all(0.15 < fold_sizes[fold] / len(rows) < 0.25 for fold in range(5))
    assert auc(rows) > auc(labelled) - 0.05
    metrics_df = (
        open_stored_table(spark, tmp_path, "fold_metrics")
        .read()
        .select("fold", "roc_auc")
    )
    assert_same_rows(
        metrics_df, [(n, auc(row for row in rows if row.fold == n)) for n in range(5)]
    )


def test_folds_stay_balanced_with_ten_percent_identical_rows(
    spark, applications, tmp_path
):
    rows = list(applications.values())[:2000]
    duplicates = [rows[0] | {"input_id": -n} for n in range(1, 250)]
    df = read_table(
        spark, write_warehouse(tmp_path, model_inputs=rows + duplicates), "model_inputs"
    )
    folds = with_folds(df, 5).collect()
    assert len({row.fold for row in folds if row.input_id < 0}) == 1
    assert all(
        0.19 < n / len(folds) < 0.21
        for n in Counter(row.fold for row in folds).values()
    )


def test_labels_do_not_leak_into_out_of_fold_scores(spark, tmp_path, few_trees):
    before_df = cross_validate_model(spark, sample_dir("sf0.001"), n_folds=2).filter(
        "fold = 0"
    )
    holdout_ids = {row.input_id for row in before_df.collect()}
    relabelled = [
        row | {"is_fpd": 1 - row["is_fpd"]} if row["input_id"] in holdout_ids else row
        for row in read_sample_rows("sf0.001", "model_inputs")
    ]
    after_df = cross_validate_model(
        spark, write_warehouse(tmp_path, model_inputs=relabelled), n_folds=2
    )
    assert_same_rows(
        after_df.filter("fold = 0").drop("is_fpd"), before_df.drop("is_fpd")
    )


@pytest.mark.parametrize("job", [train_from_warehouse, train_zero_payment_model])
def test_holdout_loan_labels_do_not_affect_predictions(spark, tmp_path, few_trees, job):
    loans = [
        (
            row | {"is_fpd": 1, "is_zpd": 1}
            if (row["funding_date"] or SPLIT_DATE) >= SPLIT_DATE
            else row
        )
        for row in read_sample_rows("sf0.001", "loans")
    ]
    folders = sample_dir("sf0.001"), write_warehouse(
        tmp_path, like="sf0.001", loans=loans
    )
    assert_same_rows(
        *(job(spark, folder).drop("is_fpd", "is_zpd") for folder in folders)
    )


def test_model_is_independent_of_task_count(spark, monkeypatch):
    train_df = read_table(spark, sample_dir("sf0.1"), "model_inputs").filter(
        is_labelled()
    )
    assert train_df.count() > 20_000
    scores_df = train_df
    for n_tasks in (2, 5):
        monkeypatch.setattr(boosting, "_TASKS_FOR_SMALL_SETS", n_tasks)
        release = train_release(train_df, "input_id", settings=TreeSettings(n_trees=12))
        scores_df = release.score(scores_df, prefix=f"on_{n_tasks}_")
    assert scores_df.selectExpr("max(abs(on_2_score - on_5_score))").first()[0] < 1e-6


def test_reject_inference_can_be_limited_to_declined_applications(spark, few_trees):
    declined_ids = {
        row["input_id"]
        for row in read_sample_rows("sf0.001", "application_decisions")
        if (row["decision"] or "").rstrip().lower() == "declined"
    }
    rows = reject_inference(spark, sample_dir("sf0.001"), declined_only=True).collect()
    unlabelled = [row for row in rows if row.is_fpd is None and row.role != "held_out"]
    roles = {(row.input_id in declined_ids, row.role) for row in unlabelled}
    assert (True, "inferred") in roles and roles <= {
        (True, "inferred"),
        (False, "unused"),
    }


def test_grid_search_fits_preprocessing_once_and_meets_auc_threshold(
    spark, data_dir, monkeypatch
):
    fit, calls = boosting.fit_preparation, []
    monkeypatch.setattr(
        boosting, "fit_preparation", lambda *args: calls.append(args) or fit(*args)
    )
    rows = tune_boosted_trees(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (d, n) for d in (2, 3, 5) for n in (50, 100)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert best.roc_auc > best.stored_roc_auc - 0.03
    assert len(calls) == 1


def test_tuning_reuses_completed_candidates_and_saves_best_model(
    spark, data_dir, applications, tmp_path, stop_before_commit
):
    grid = {"depths": (1, 2), "tree_counts": (2, 8)}
    stop_before_commit("depth_2/release")
    with pytest.raises(Stopped):
        tune_boosted_trees(spark, data_dir, str(tmp_path), **grid)
    committed_folders = open_stored_table(
        spark, tmp_path, "candidates/depth_1/release"
    ).folders

    rows = tune_boosted_trees(spark, data_dir, str(tmp_path), **grid).collect()
    assert (
        committed_folders
        and open_stored_table(spark, tmp_path, "candidates/depth_1/release").folders
        == committed_folders
    )
    assert sorted(row[:2] for row in rows) == [(1, 2), (1, 8), (2, 2), (2, 8)]
    (best,) = [row for row in rows if row.is_best]
    assert best.roc_auc == max(row.roc_auc for row in rows)
    holdout = [
        row
        for row in applications.values()
        if is_later(row) and row["is_fpd"] is not None
    ]
    assert (best.n_validation, best.stored_roc_auc) == (
        len(holdout),
        pytest.approx(auc(holdout)),
    )
    folder = str(tmp_path / "releases")
    assert len(resolve_release(spark, data_dir, folder).model.trees) == best.n_trees
    rescored = score_batch(spark, data_dir, release=folder).collect()
    assert auc(filter(is_later, rescored)) == pytest.approx(best.roc_auc)


def test_tuning_breaks_ties_by_fewer_trees_then_lower_depth():
    results = [(2, 100, 0.7), (5, 50, 0.7), (3, 50, 0.7), (2, 50, 0.6)]
    candidates = [
        TuningCandidate(depth, trees, 9, 9, roc_auc)
        for depth, trees, roc_auc in results
    ]
    assert max(candidates, key=TuningCandidate.merit)[:2] == (3, 50)


def test_backtest_trains_only_on_prior_months_and_resumes(
    spark, tmp_path, stop_before_commit
):
    """High-PTI rows default in September and low-PTI rows in October; August has no defaults."""
    label_rules = {8: lambda n: 0, 9: lambda n: int(n >= 20), 10: lambda n: int(n < 20)}
    rows = [
        {
            "input_id": 100 * month + n,
            "received_at": f"2021-{month:02}-15",
            "pti": n / 100,
            "salary": [float("inf"), float("nan"), -1.0][n % 3],
            "bank_name": f"bank of month {month}",
            "is_fpd": rule(n),
        }
        for month, rule in label_rules.items()
        for n in range(40)
    ]
    data_dir = write_warehouse(tmp_path / "in", model_inputs=rows)
    stop_before_commit("2021-09")
    with pytest.raises(Stopped):
        monthly_backtest(spark, data_dir, str(tmp_path))
    committed_folders = open_stored_table(spark, tmp_path, "backtest/2021-10").folders

    result_df = monthly_backtest(spark, data_dir, str(tmp_path)).drop("stored_roc_auc")
    assert (
        committed_folders
        and open_stored_table(spark, tmp_path, "backtest/2021-10").folders
        == committed_folders
    )
    september, october = sorted(result_df.collect())
    assert september == (date(2021, 9, 1), 40, 40, 20, None)
    assert october[:4] == (date(2021, 10, 1), 80, 40, 20) and october.roc_auc <= 0.5


def test_scorecard_matches_newton_raphson_solution(spark, tmp_path):
    rows = [
        row | {"acc_len": 0.1} for row in read_sample_rows("sf0.001", "model_inputs")
    ]
    rows[0]["salary"], rows[1]["pti"] = float("inf"), float("-inf")
    data_dir = write_warehouse(tmp_path / "in", model_inputs=rows)
    preprocessed = run_reference_sql("score_batch", data_dir)
    features = np.array(
        [[row[name] for name in FEATURES] for row in preprocessed], float
    )
    features[np.isinf(features)] = np.nan
    labels = np.array([row["is_fpd"] for row in preprocessed], float)
    has_label = ~np.isnan(labels)
    stddevs = np.nanstd(features[has_label], axis=0, ddof=1)
    stddevs[stddevs < 1e-12] = np.inf
    standardized = np.nan_to_num(
        (features - np.nanmean(features[has_label], axis=0)) / stddevs
    )
    design_matrix = np.c_[np.ones(len(features)), standardized]
    x, y = design_matrix[has_label], labels[has_label]
    weights = np.zeros(12)
    penalty = np.diag([0] + [0.01] * 11)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + penalty
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + penalty @ weights)

    result_df = logistic_baseline(spark, data_dir, str(tmp_path))
    scores = dict(result_df.select("input_id", "score").collect())
    expected = 1000 / (1 + np.exp(design_matrix @ weights))
    assert [scores[row["input_id"]] for row in preprocessed] == pytest.approx(
        expected, abs=1e-4
    )
    saved_weights = dict(
        open_stored_table(spark, tmp_path, "scorecard")
        .read()
        .select("term", "weight")
        .collect()
    )
    assert saved_weights == pytest.approx(
        dict(zip(("intercept", *FEATURES), weights)), abs=1e-6
    )


def test_separately_fitted_artifacts_load_as_a_release(
    spark, odd_warehouse, tmp_path, release
):
    fill_values_df = artifacts.fit_missing_values(
        spark, odd_warehouse, str(tmp_path), code=5
    )
    categories_df = artifacts.fit_rare_categories(
        spark, odd_warehouse, str(tmp_path), code=5
    )
    encodings_df = artifacts.fit_target_encoder(
        spark, odd_warehouse, str(tmp_path), code=5
    )
    model_df = build_artifact_rows(spark, 5, {"model": release.to_payloads()["model"]})
    loaded = (
        ReleaseRegistry(
            open_stored_table(spark, tmp_path, "artifacts").read().union(model_df)
        )
        .latest()
        .preparation
    )
    for row in fill_values_df.collect():
        assert loaded.fill_values[row.feature] == (row.str_value or row.num_value)
    for row in categories_df.collect():
        assert (row.category in loaded.frequent[row.feature]) == row.is_frequent
        assert (row.category == loaded.modes[row.feature]) == row.is_mode
    for row in encodings_df.collect():
        assert loaded.codes[row.feature][row.category] == row.encoding
