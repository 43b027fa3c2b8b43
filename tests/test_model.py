"""Tests for tree scoring, Shapley values and serialization, using pure-Python references."""

import json
import math
import random
from itertools import combinations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array, col, expr, floor

from creditloom.functions.literals import literal_rows
from creditloom.model.boosting import export_trees
from creditloom.model.features import FEATURES
from creditloom.model.release import Release, ReleaseError, probability_of_default
from creditloom.model.shapley import shapley_values
from creditloom.model.trees import BoostedTrees
from creditloom.plans.scoring.applications import prepare_features
from creditloom.plans.scoring.explanations import decline_reasons
from tests.support import assert_same_rows, write_warehouse

FEATURE_NAMES = ("a", "b", "c", "d")
SCHEMA = ", ".join(f"{name} double" for name in FEATURE_NAMES)
FEATURE_VALUES = (None, -math.inf, -1.0, 0.0, 0.5, 1.0, 2.0, math.inf)


def make_random_model(seed: int) -> BoostedTrees:
    """Build random trees with repeated splits on a feature and occasional null-only branches."""
    rng = random.Random(seed)

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node = {"node": len(nodes)}
        nodes.append(node)
        if depth == 0 or rng.random() < 0.15:
            node["leaf"] = rng.uniform(-1, 1)
        else:
            node |= {
                "feature": rng.choice(FEATURE_NAMES),
                "threshold": rng.choice([0.0, 0.5, 1, 2]),
            }
            node |= {
                "yes": build_subtree(nodes, depth - 1),
                "no": build_subtree(nodes, depth - 1),
            }
            node["missing"] = rng.choice(
                [node["yes"], node["no"], build_subtree(nodes, 0)]
            )
        return node["node"]

    trees = [[] for _ in range(12)]
    for nodes in trees:
        build_subtree(nodes, 5)
        rng.shuffle(nodes)
    return BoostedTrees(-0.5, trees)


def compute_reference_margin(model: BoostedTrees, row: dict) -> float:
    margin = model.base_margin
    for tree in model.trees:
        nodes = {node["node"]: node for node in tree}
        node = nodes[0]
        while "leaf" not in node:
            value = row[node["feature"]]
            branch = (
                "missing"
                if value is None
                else "yes" if value < node["threshold"] else "no"
            )
            node = nodes[node[branch]]
        margin += node["leaf"]
    return margin


def brute_force_shapley(model: BoostedTrees, row: dict, baseline: dict) -> list[float]:
    n = len(baseline)
    subset_margins = {
        frozenset(subset): compute_reference_margin(
            model, baseline | {name: row[name] for name in subset}
        )
        for size in range(n + 1)
        for subset in combinations(baseline, size)
    }
    return [
        sum(
            (subset_margins[subset | {name}] - margin)
            / (n * math.comb(n - 1, len(subset)))
            for subset, margin in subset_margins.items()
            if name not in subset
        )
        for name in baseline
    ]


def make_random_df(spark, n_rows: int):
    rng = random.Random(2)
    return literal_rows(
        spark, [rng.choices(FEATURE_VALUES, k=4) for _ in range(n_rows)], SCHEMA
    )


@pytest.mark.parametrize("seed", range(3))
def test_margin_matches_reference_tree_traversal(spark, seed):
    model = make_random_model(seed)
    for row in (
        make_random_df(spark, 500).withColumn("margin", model.margin()).collect()
    ):
        assert row.margin == pytest.approx(
            compute_reference_margin(model, row), abs=1e-12
        )


def test_model_without_splits_has_constant_margin(spark):
    model = BoostedTrees(-1.0, [[{"node": 0, "leaf": 0.25}]])
    assert make_random_df(spark, 1).select(model.margin()).first()[0] == -0.75


@pytest.mark.parametrize("seed", range(2))
def test_shapley_values_match_brute_force(spark, seed):
    model = make_random_model(seed)
    baseline = {"a": 0.5, "b": None, "c": 2.0, "d": -1.0}
    df = make_random_df(spark, 60).withColumn("shares", shapley_values(model, baseline))
    for row in df.collect():
        assert row.shares == pytest.approx(
            brute_force_shapley(model, row, baseline), abs=1e-12
        )


def test_decline_reasons_match_shapley_values_for_predicted_defaults_only(
    spark, tmp_path, release
):
    high_risk = {
        "pti": 0.6,
        "acc_len": 1.0,
        "age_of_customer": 20.0,
        "affiliate": "Fundwhistle",
    }
    applications = [
        {"input_id": 0},
        {"input_id": 1, **high_risk, "salary": math.nan, "pay_frequency": "Irregular"},
        {
            "input_id": 2,
            **high_risk,
            "bank_name": "zippervault prepaid",
            "months_on_job": 1.0,
        },
        {"input_id": 3, "pti": 0.01, "acc_len": 90.0},
    ]
    data_dir = write_warehouse(tmp_path, model_inputs=applications)
    baseline_row, *rows = sorted(prepare_features(spark, data_dir).collect())
    baseline = {name: baseline_row[name] for name in FEATURES}
    expected = [
        (row.input_id, name, contribution)
        for row in rows
        if compute_reference_margin(release.model, row) > 0
        for name, contribution in zip(
            FEATURES, brute_force_shapley(release.model, row, baseline)
        )
    ]
    reasons = decline_reasons(spark, data_dir).collect()
    assert len(reasons) == 22 and (1, "salary", 0.0) in reasons
    assert_same_rows(reasons, expected)


def test_exported_trees_match_spark_ml_probabilities(spark):
    rng = random.Random(4)
    rows = [[float(rng.randrange(0, 8, 2)) for _ in FEATURE_NAMES] for _ in range(300)]
    bin_edges = dict.fromkeys(FEATURE_NAMES, [1.0, 3.0, 5.0])
    vector = array_to_vector(
        array(*(floor((col(name) + 1) / 2) for name in FEATURE_NAMES))
    )
    train_df = literal_rows(spark, rows, SCHEMA).withColumns(
        {"features": vector, "label": expr("cast(a + b * c > 9 + d as int)")}
    )
    gbt_model = GBTClassifier(maxIter=4, maxDepth=3).fit(train_df.coalesce(1))
    # Odd values lie exactly on the split thresholds.
    boundary_df = train_df.withColumns({"a": col("a") + 1, "c": col("c") - 1})
    predictions_df = gbt_model.transform(
        boundary_df.withColumn("features", vector)
    ).select(
        vector_to_array("probability")[1],
        probability_of_default(export_trees(spark, gbt_model, bin_edges, 0).margin()),
    )
    for expected, actual in predictions_df.collect():
        assert actual == pytest.approx(expected, abs=1e-12)


def test_release_serialization_round_trip(release):
    assert Release.from_payloads(release.code, release.to_payloads()) == release


def split(**overrides) -> str:
    node = {
        "node": 0,
        "feature": "pti",
        "threshold": 1,
        "yes": 1,
        "no": 1,
        "missing": 1,
    }
    return json.dumps(
        {"base_margin": 0, "trees": [[node | overrides, {"node": 1, "leaf": 0.1}]]}
    )


@pytest.mark.parametrize(
    ("kind", "payload"),
    [
        ("missing_imputer", None),
        ("missing_imputer", '{"pti": 0.1}'),
        ("rare_imputer", "[]"),
        ("target_encoder", '{"bank_name": {"CHASE": "high"}}'),
        ("model", '{"base_margin": 0, "trees": ['),
        ("model", split(no=5)),
        ("model", split(no=0)),
        ("model", split(feature="shoe_size")),
        ("model", split(threshold="1")),
    ],
)
def test_release_error_identifies_invalid_artifact(release, kind, payload):
    payloads = release.to_payloads() | {kind: payload}
    payloads = {name: text for name, text in payloads.items() if text}
    with pytest.raises(ReleaseError, match=f"release 2 .*{kind}"):
        Release.from_payloads(2, payloads)
