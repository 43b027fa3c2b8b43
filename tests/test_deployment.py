"""Tests for scoring custom tables, catalog publishing and release promotion. All rows are synthetic."""

import math
import random
from dataclasses import replace
from statistics import mean, variance

import pytest
from pyspark.sql.functions import create_map, lit

from creditloom.functions.literals import literal_rows
from creditloom.model.features import FEATURES
from creditloom.model.trees import BoostedTrees
from creditloom.plans.extract.feature_table import EXTRACT_COLUMNS, EXTRACT_TABLES
from creditloom.plans.extract.publishing import publish_feature_table
from creditloom.plans.scoring.applications import score_batch
from creditloom.plans.scoring.offers import score_applicants_with_offers, with_offers
from creditloom.plans.training.promotion import (
    AucComparison,
    compare_scores,
    release_promotion_gate,
)
from creditloom.sources.registry import resolve_release
from creditloom.sources.warehouse import SchemaError, read_table
from tests.odd_rows import loan
from tests.support import (
    Stopped,
    assert_same_rows,
    read_raw_parquet_column,
    sample_dir,
    write_warehouse,
)


@pytest.fixture
def applicants(spark):
    return read_table(spark, sample_dir("sf0.001"), "model_inputs").select(*FEATURES)


def test_scoring_custom_table_preserves_columns_and_requires_features(
    spark, applicants, tmp_path
):
    data_dir = sample_dir("sf0.001")
    extra_columns = {"a.b": create_map(lit(1), lit(2))}
    input_df = applicants.withColumns(
        {**extra_columns, "Score": lit("theirs"), "given": lit(7)}
    )
    input_df.createOrReplaceTempView("new_applicants")
    for job in (score_batch, score_batch, score_applicants_with_offers):
        row = job(spark, data_dir, str(tmp_path), applicants="new_applicants").first()
        assert (row["a.b"], row.input_Score, row.given) == ({1: 2}, "theirs", 7)
    expected = sorted(row.score for row in score_batch(spark, data_dir).collect())
    for table in ("scored_applications", "applicant_offers"):
        assert read_raw_parquet_column(tmp_path / table, "score") == expected

    applicants.drop("pti").write.parquet(f"{tmp_path}/short")
    with pytest.raises(SchemaError, match="lacks the features pti"):
        score_batch(spark, data_dir, applicants=f"{tmp_path}/short")


def test_offer_is_largest_approved_amount(applicants, release):
    def make_stump(
        feature: str, threshold: float, yes_leaf: float, no_leaf: float
    ) -> list[dict]:
        split = {
            "feature": feature,
            "threshold": threshold,
            "yes": 1,
            "no": 2,
            "missing": 1,
        }
        return [
            {"node": 0, **split},
            {"node": 1, "leaf": yes_leaf},
            {"node": 2, "leaf": no_leaf},
        ]

    # The model only approves amounts in [200, 500) with a payment-to-income ratio below 1.
    trees = [
        make_stump("funded_amount", 200, 2, 0),
        make_stump("funded_amount", 500, 0, 2),
    ]
    model = BoostedTrees(-1.0, [*trees, make_stump("pti", 1, 0, 2)])
    cases = [(1000, 0.1, 45), (1000, 3, 30), (1000, math.nan, 45), (1000, 9, None)]
    cases += [
        (300, 0.1, None),
        (100, 0.1, None),
        (math.inf, 0.1, None),
        (-5, 0.1, None),
    ]
    cases_df = literal_rows(
        applicants.sparkSession, cases, "funded_amount double, pti double, due int"
    )
    cases_df = cases_df.join(applicants.drop("funded_amount", "pti").limit(1))
    for row in with_offers(cases_df, replace(release, model=model)).collect():
        assert (row.offer_percent, row.offer_amount) == (
            row.due,
            row.due and 10 * row.due,
        )


def test_auc_standard_error_matches_pairwise_definition(spark):
    rng = random.Random(1)
    rows = [(n % 3 // 2, rng.randrange(9) - n % 3, rng.randrange(9)) for n in range(60)]

    def compute_placement(row: tuple, score_idx: int) -> float:
        score_diffs = [
            (r[score_idx] - row[score_idx]) * (2 * row[0] - 1)
            for r in rows
            if r[0] != row[0]
        ]
        return mean((diff > 0) + (diff == 0) / 2 for diff in score_diffs)

    placement_diffs = [
        [
            compute_placement(r, 1) - compute_placement(r, 2)
            for r in rows
            if r[0] == label
        ]
        for label in (0, 1)
    ]
    aucs = [
        mean(compute_placement(row, score_idx) for row in rows if row[0])
        for score_idx in (1, 2)
    ]
    standard_error = math.sqrt(
        sum(variance(class_diffs) / len(class_diffs) for class_diffs in placement_diffs)
    )
    scores_df = literal_rows(
        spark, rows, "is_fpd int, latest_score double, previous_score double"
    )
    assert_same_rows([compare_scores(scores_df)], [(60, 20, *aucs, standard_error)])
    assert AucComparison(9, 3, 0.8, 0.7, 0.05).favours_latest()
    assert not AucComparison(9, 3, 0.8, 0.7, 0.06).favours_latest()
    assert not AucComparison(9, 1, 0.8, 0.7).favours_latest()


def test_interrupted_promotion_leaves_live_release_intact(
    spark, tmp_path, stop_before_commit
):
    data_dir = sample_dir("sf0.001")
    assert (
        release_promotion_gate(spark, data_dir, str(tmp_path), "1", "1")
        .first()
        .live_code
        == 1
    )
    stop_before_commit("live_release")
    with pytest.raises(Stopped):
        release_promotion_gate(spark, data_dir, str(tmp_path), "2", "2")
    live_release = resolve_release(spark, data_dir, f"{tmp_path}/live_release")
    assert live_release == resolve_release(spark, data_dir, 1)


def test_publishes_feature_table_from_multiple_databases(spark, tmp_path):
    loans = [
        loan(1),
        loan(2),
        loan(3, loan_type=None, loan_status=None, funding_date=None),
    ]
    loans += [
        loan(4, loan_status=None),
        loan(6, loan_status="CANCELLED ", funded_amount=None),
    ]
    applicant_rows = [{"applicant_id": 1, "migration_types": ["A", "B"]}]
    data_dir = write_warehouse(tmp_path / "in", loans=loans, applicants=applicant_rows)
    sources = [f"{name}=db{n % 2}.{name}" for n, name in enumerate(EXTRACT_TABLES)]
    for n, name in enumerate(EXTRACT_TABLES):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS db{n % 2} LOCATION '{tmp_path}/db{n % 2}'"
        )
        spark.catalog.createTable(f"db{n % 2}.{name}", f"{data_dir}/{name}.parquet")
    with pytest.raises(SchemaError, match="table loans is missing"):
        publish_feature_table(spark, "db1.features", str(tmp_path), sources[1:])

    for _ in range(2):
        waterfall = publish_feature_table(
            spark, "db1.features", str(tmp_path), sources
        ).collect()
    assert sorted(waterfall) == [
        ("2021-10", "cancelled", 1, 0, 0, 0),
        ("2021-10", "extracted", 1, 1, 500, 2),
        ("2021-10", "no_applicant", 1, 0, 500, 0),
        ("2021-10", "no_status", 1, 0, 500, 0),
        ("unknown", "not_new", 1, 1, 500, 0),
    ]
    assert tuple(spark.table("db1.features").columns) == EXTRACT_COLUMNS
