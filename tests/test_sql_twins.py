"""Test that each job with a reference SQL query returns the same columns and rows as that query."""

import pytest

from creditloom.catalog import BATCH_JOBS, REPLAYS
from creditloom.sql_twins import has_reference_sql
from tests.support import assert_matches_reference_sql, write_warehouse

JOBS = {
    job.__name__: job
    for job in (*BATCH_JOBS, *REPLAYS)
    if has_reference_sql(job.__name__)
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql_on_edge_cases(spark, odd_warehouse, name):
    assert_matches_reference_sql(JOBS[name](spark, odd_warehouse), name, odd_warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "loan_feature_extract",
        "loan_model_rows",
        "extract_fanout_audit",
        "bureau_facts_at_funding",
        "inquiry_velocity",
        "borrower_late_spells",
        "delinquency_history_merge",
        "vintage_return_curves",
        "linked_borrower_groups",
        "score_drift_by_month",
    ],
)
def test_matches_reference_sql_with_skew_handling(
    spark, odd_warehouse, as_on_a_cluster, name
):
    assert_matches_reference_sql(JOBS[name](spark, odd_warehouse), name, odd_warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "loan_feature_extract",
        "model_qa_report",
        "score_cutoff_table",
        "score_deciles",
        "score_recalibration",
        "release_coverage",
        "fit_missing_values",
        "feature_outage_impact",
        "warehouse_orphan_audit",
        "bureau_score_power",
        "default_rate_by_channel",
        "delinquency_backfill",
        "stream_latest_risk_score",
        "release_promotion_gate",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    empty_warehouse = write_warehouse(tmp_path)
    assert_matches_reference_sql(
        JOBS[name](spark, empty_warehouse), name, empty_warehouse
    )
