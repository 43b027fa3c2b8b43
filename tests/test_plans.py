"""Query plan tests that check jobs avoid unnecessary reads and shuffles."""

import pytest

from creditloom.functions.dates import day_of
from creditloom.plans.extract.bureau import latest_risk_score
from creditloom.plans.extract.delinquency import loan_prior_day_delinquency
from creditloom.plans.extract.export import training_window_export
from creditloom.plans.extract.feature_table import Extract
from creditloom.plans.extract.leads import loan_leads_window
from creditloom.plans.extract.payments import loan_first_payments
from creditloom.plans.monitoring.funded_loans import bureau_score_power
from creditloom.plans.monitoring.quality import (
    score_cutoff_table,
    segment_model_quality,
)
from creditloom.plans.scoring.explanations import decline_reasons
from creditloom.plans.scoring.request_bodies import decode_requests
from creditloom.plans.scoring.requests import validate_score_requests
from creditloom.sources.warehouse import read_table
from tests.support import assert_matches_reference_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (loan_first_payments, "EqualTo(period_number,1)", "funded_amount"),
        (latest_risk_score, "IsNotNull(entity_id)", "response:string"),
        (validate_score_requests, "EqualTo(service_id,52)", "service_response_detail"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, odd_warehouse, plan_of, job, pushed, unread
):
    plan = plan_of(job(spark, odd_warehouse))
    assert pushed in plan and unread not in plan


def test_date_range_join_is_planned_as_equi_join(
    spark, odd_warehouse, plan_of, as_on_a_cluster
):
    plan = plan_of(loan_leads_window(spark, odd_warehouse))
    assert "SortMergeJoin" in plan and "_lane" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scores_and_shapley_values_are_computed_once_without_shuffle(
    spark, odd_warehouse, plan_of
):
    plan = plan_of(decline_reasons(spark, odd_warehouse))
    assert "Exchange" not in plan
    assert plan.count("tree_margin(") == plan.count("tree_shapley(") == 1


@pytest.mark.parametrize(
    "job", [score_cutoff_table, segment_model_quality, bureau_score_power]
)
def test_report_scores_each_row_once(spark, odd_warehouse, plan_of, job):
    assert plan_of(job(spark, odd_warehouse)).count("tree_margin(") == 1


def test_segments_are_exploded_after_two_shuffles(spark, odd_warehouse, plan_of):
    plan_tree = plan_of(segment_model_quality(spark, odd_warehouse)).split("\n\n")[0]
    downstream, _, upstream = plan_tree.partition("Generate")
    assert (
        "Expand" not in plan_tree
        and upstream.count("Exchange") == downstream.count("Exchange") == 2
    )


def test_typed_json_parsing_runs_only_when_records_are_selected(
    spark, odd_warehouse, plan_of
):
    typed_parse = "from_json(ArrayType(StructType(StructField(AgeOfCustomer,DoubleType"
    decoded_df = decode_requests(read_table(spark, odd_warehouse, "service_inquiries"))
    assert plan_of(decoded_df).count(typed_parse) == 1
    assert typed_parse not in plan_of(decoded_df.select("verdict"))


def test_export_prunes_response_detail_column(
    spark, odd_warehouse, plan_of, monkeypatch
):
    original_stored = Extract._stored
    captured_dfs = []
    monkeypatch.setattr(
        Extract,
        "_stored",
        lambda *args: captured_dfs.append(args[1]) or original_stored(*args),
    )
    training_window_export(spark, odd_warehouse)
    scans = [
        line
        for df in captured_dfs
        for line in plan_of(df).splitlines()
        if "ReadSchema" in line
    ]
    assert any("xml_in" in scan for scan in scans)
    assert not any("service_response_detail" in scan for scan in scans)


def test_snapshot_scan_prunes_date_partitions(spark, odd_warehouse, plan_of, tmp_path):
    read_table(spark, odd_warehouse, "loans").write.parquet(f"{tmp_path}/loans.parquet")
    snapshots_df = read_table(spark, odd_warehouse, "delinquency_snapshots")
    writer = snapshots_df.withColumn("snapshot_date", day_of("snapshot_at")).write
    writer.parquet(
        f"{tmp_path}/delinquency_snapshots.parquet", partitionBy="snapshot_date"
    )

    result_df = loan_prior_day_delinquency(spark, str(tmp_path))
    (partition_filters,) = [
        line for line in plan_of(result_df).splitlines() if "PartitionFilters" in line
    ]
    assert "= 2021-12-02" in partition_filters
    assert_matches_reference_sql(result_df, "loan_prior_day_delinquency", odd_warehouse)
