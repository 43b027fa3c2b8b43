"""Tests that sketch estimates stay within their documented error bounds. All SSNs are synthetic."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest

from creditloom.functions.literals import literal_rows
from creditloom.plans.audits.join_keys import approx_hot_join_keys
from creditloom.plans.monitoring.feature_profiles import approx_feature_quantiles
from creditloom.plans.monitoring.releases import (
    approx_roc_auc,
    estimate_metrics_with_exact_fallback,
)
from creditloom.plans.portfolio.inquiries import approx_distinct_inquirers
from tests.odd_rows import make_bureau_inquiry
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    sample_dir,
    read_sample_rows,
    open_stored_table,
    run_reference_sql,
    write_warehouse,
)


def test_approx_quantiles_are_within_rank_error(spark, tmp_path):
    applications = [
        row | {"acc_len": math.nan} for row in read_sample_rows("sf0.1", "model_inputs")
    ]
    quantiles_df = approx_feature_quantiles(
        spark, write_warehouse(tmp_path, model_inputs=applications)
    )
    assert quantiles_df.count() == 42
    for feature, percent, n_values, estimate in quantiles_df.collect():
        non_null_values = (
            row[feature] for row in applications if row[feature] is not None
        )
        values = sorted(value for value in non_null_values if not math.isnan(value))
        assert n_values == len(values)
        if not values:
            assert estimate is None
            continue
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * n_values + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percent * n_values / 100 <= max_rank + tolerance
        )


def test_approx_distinct_inquirers_are_within_tolerance(spark):
    data_dir = sample_dir("sf0.1")
    month_ssn_pairs = [
        (row["date_requested"].date().replace(day=1), row["ssn_key"])
        for row in run_reference_sql("bureau_inquiries", data_dir)
        if row["date_requested"] and row["ssn_key"]
    ]
    rows = approx_distinct_inquirers(spark, data_dir).collect()
    assert {row.request_month: row.n_rows for row in rows} == Counter(
        month for month, _ in month_ssn_pairs
    )
    for month, _, monthly_count, cumulative_count in rows:
        assert monthly_count == pytest.approx(
            len({ssn for m, ssn in month_ssn_pairs if m == month}), rel=0.02
        )
        assert cumulative_count == pytest.approx(
            len({ssn for m, ssn in month_ssn_pairs if m <= month}), rel=0.02
        )


def test_incremental_load_adds_new_month_to_stored_sketches(spark, tmp_path):
    for month, ssns in {
        1: ["900000001", "900000002"],
        2: ["900000002 ", "900000003"],
    }.items():
        inquiries = [
            make_bureau_inquiry(n, ssn, f"2021-0{month}-09")
            for n, ssn in enumerate(ssns)
        ]
        data_dir = write_warehouse(
            tmp_path / f"month{month}", service_inquiries=inquiries
        )
        result_df = approx_distinct_inquirers(spark, data_dir, str(tmp_path))
    assert_same_rows(
        result_df, [(date(2021, 1, 1), 2, 2, 2), (date(2021, 2, 1), 2, 2, 3)]
    )
    sketches = open_stored_table(spark, tmp_path, "inquirer_sketches").read().collect()
    assert not any(b"90000000" in row.sketch for row in sketches)


def test_overlapping_incremental_loads_match_full_load(spark, tmp_path):
    inquiries = [
        make_bureau_inquiry(n, f"9{n % 25}", f"2021-0{1 + n // 20}-09")
        for n in range(60)
    ]
    # Duplicate a row from the first batch in a later one, and include a late-arriving row.
    inquiries[45:45] = [inquiries[28]]
    inquiries[50] = make_bureau_inquiry(49, "977", "2021-01-02")

    def load_batch(
        rows: list[dict], name: str, output_dir: str | None = str(tmp_path)
    ) -> list:
        data_dir = write_warehouse(tmp_path / name, service_inquiries=rows)
        return approx_distinct_inquirers(spark, data_dir, output_dir).collect()

    expected = load_batch(inquiries, "whole", None)
    assert sorted(row.n_rows for row in expected) == [19, 21, 21]
    load_batch(inquiries[:30], "first")
    load_batch(inquiries[30:55], "second")
    assert_same_rows(load_batch(inquiries[40:], "overlapping"), expected)
    assert_same_rows(load_batch(inquiries[30:55], "repeated"), expected)


def test_reports_only_hot_join_keys(spark):
    data_dir = sample_dir("sf0.1")
    reported = approx_hot_join_keys(spark, data_dir).collect()
    inquiries = run_reference_sql("bureau_inquiries", data_dir)
    keys_by_column = {"service_inquiries.ssn": [row["ssn_key"] for row in inquiries]}
    for table, column in [
        ("delinquency_snapshots", "customer_id"),
        ("leads", "applicant_id"),
        ("bureau_responses", "entity_id"),
        ("loan_payments", "loan_id"),
    ]:
        keys_by_column[f"{table}.{column}"] = [
            row[column] for row in read_sample_rows("sf0.1", table)
        ]
    assert reported
    for key_column, values in keys_by_column.items():
        counts = Counter(str(value) for value in values if value is not None)
        total = counts.total()
        hot_keys = {
            row.key_text: row for row in reported if row.key_column == key_column
        }
        assert {key for key, n in counts.items() if n >= 0.01 * total} <= set(hot_keys)
        for key, row in hot_keys.items():
            assert row.n_rows == total and counts[key] >= 0.005 * total
            assert row.estimated_rows == pytest.approx(counts[key], abs=0.001 * total)


def test_approx_auc_and_ks_are_within_tolerance(spark, odd_warehouse):
    scores = run_reference_sql("scores_of_applications", odd_warehouse)
    rows = approx_roc_auc(spark, odd_warehouse).collect()
    assert sorted(row.release_code for row in rows) == [1, 2]
    for row in rows:
        pairs = [
            (s["is_fpd"], s["score"])
            for s in scores
            if s["release_code"] == row.release_code
        ]
        negatives, positives = (
            sorted(score for label, score in pairs if label == y) for y in (0, 1)
        )
        cdf_diffs = [
            bisect_left(positives, s) / len(positives)
            - bisect_left(negatives, s) / len(negatives)
            for _, s in pairs
        ]
        assert (row.n_labelled, row.n_defaults) == (
            len(negatives) + len(positives),
            len(positives),
        )
        assert row.roc_auc == pytest.approx(pairwise_auc(pairs), abs=0.004)
        assert row.ks == pytest.approx(max(map(abs, cdf_diffs)), abs=0.01)


def test_tightly_clustered_scores_fall_back_to_exact_auc(spark):
    rows = [(1, int(n < 10), 500 + n / 1e6) for n in range(30)]
    scores_df = literal_rows(spark, rows, "code int, is_fpd int, score double")
    assert estimate_metrics_with_exact_fallback(scores_df, "code").first().roc_auc == 1
