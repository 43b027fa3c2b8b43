"""Failure recovery and idempotency tests for jobs that write tables. All SSNs are synthetic."""

from datetime import date

import pytest

from creditloom.functions.literals import literal_rows
from creditloom.plans.extract.export import training_window_export
from creditloom.plans.extract.feature_table import PII_COLUMNS, loan_feature_extract
from creditloom.plans.extract.refresh import (
    detect_loan_changes,
    loan_feature_refresh,
    with_row_hash,
)
from creditloom.plans.portfolio.buckets import delinquency_history_merge
from creditloom.plans.portfolio.lateness import delinquency_backfill
from creditloom.plans.scoring.applications import score_table_upsert
from creditloom.plans.scoring.extracted_loans import extract_and_score
from tests.odd_rows import make_bureau_inquiry, loan, make_snapshot
from tests.support import (
    Stopped,
    assert_matches_reference_sql,
    assert_same_rows,
    read_raw_parquet_column,
    open_stored_table,
    write_warehouse,
)

FUNDING_DAYS = {1: "2021-09-25", 2: "2021-10-05", 3: "2021-11-05", 4: "2021-11-30"}


def make_small_tables() -> dict[str, list[dict]]:
    return {
        "loans": [
            loan(loan_id, funding_date=day) for loan_id, day in FUNDING_DAYS.items()
        ],
        "applicants": [
            {"applicant_id": n, "social": f"900-00-000{n}"} for n in FUNDING_DAYS
        ],
        "delinquency_snapshots": [make_snapshot(2, 2, "2021-12-02", 4)] * 2,
        "service_inquiries": [
            make_bureau_inquiry(1, "900000001"),
            make_bureau_inquiry(2, None),
            make_bureau_inquiry(3, None, xml_in="[]"),
            make_bureau_inquiry(
                4, None, xml_in='{"DynamicRequestObject": {"ssn": "900000001"'
            ),
        ],
    }


@pytest.fixture
def small(tmp_path):
    return write_warehouse(tmp_path / "in", **make_small_tables())


def test_scoring_resumes_from_committed_extract(
    spark, small, tmp_path, stop_before_commit
):
    stop_before_commit("loan_scores")
    with pytest.raises(Stopped):
        extract_and_score(spark, small, str(tmp_path))
    committed_table = open_stored_table(spark, tmp_path, "loan_features")
    assert committed_table.facts["invalid_inquiries"] == 1

    assert extract_and_score(spark, small, str(tmp_path)).count() == 5
    assert (
        open_stored_table(spark, tmp_path, "loan_features").folders
        == committed_table.folders
    )

    assert loan_feature_extract(spark, small, str(tmp_path)).count() == 5
    assert (
        open_stored_table(spark, tmp_path, "loan_features").folders
        != committed_table.folders
    )
    assert read_raw_parquet_column(tmp_path / "loan_features", "loan_id") == [
        1,
        2,
        2,
        3,
        4,
    ]


def test_change_detection_handles_duplicates_and_nulls(spark):
    schema = "loan_id bigint, a int, b int"
    old = [(1, 1, None), (1, 2, 2), (2, 5, None), (3, 1, 1), (4, 0, 0)]
    new = [(1, 2, 2), (1, 1, None), (2, None, 5), (3, 1, 1), (3, 1, 1), (5, 0, 0)]
    changes_df = detect_loan_changes(
        *(with_row_hash(literal_rows(spark, rows, schema)) for rows in (old, new))
    )
    assert dict(changes_df.collect()) == {
        2: "updated",
        3: "updated",
        4: "removed",
        5: "inserted",
    }


def test_refresh_resumes_after_failure_and_drops_cancelled_loans(
    spark, small, tmp_path, stop_before_commit
):
    stop_before_commit("current_loan_features", nth=2)
    with pytest.raises(Stopped):
        loan_feature_refresh(spark, small, str(tmp_path))
    first_run_df = open_stored_table(spark, tmp_path, "current_loan_features").read()
    assert_same_rows(first_run_df.select("loan_id"), [(1,), (2,), (3,)])

    tables = make_small_tables()
    tables["loans"][2]["loan_status"] = "Cancelled"
    write_warehouse(tmp_path / "in", **tables)
    expected = [(1, "unchanged", 1), (2, "updated", 2), (4, "inserted", 1)]
    paths_by_run = []
    for _ in range(2):
        report_df = loan_feature_refresh(spark, small, str(tmp_path))
        assert_same_rows(report_df.select("loan_id", "change_kind", "n_rows"), expected)
        paths_by_run.append(
            open_stored_table(spark, tmp_path, "current_loan_features").folders
        )
    assert paths_by_run[0] == paths_by_run[1]


def test_export_resumes_missing_months_and_overwrites_single_partition(
    spark, small, tmp_path, stop_before_commit
):
    stop_before_commit("training_export", nth=2)
    with pytest.raises(Stopped):
        training_window_export(spark, small, str(tmp_path), months_per_commit=2)
    september_path, october_path = open_stored_table(
        spark, tmp_path, "training_export"
    ).folders
    assert "/funding_month=2021-09-01/" in september_path
    assert read_raw_parquet_column(tmp_path / "training_export", "loan_id") == [1, 2, 2]

    manifest_df = training_window_export(spark, small, str(tmp_path))
    assert_matches_reference_sql(manifest_df, "training_window_export", small)
    complete_table = open_stored_table(spark, tmp_path, "training_export")
    assert complete_table.folders[:2] == [september_path, october_path]
    assert not set(PII_COLUMNS) & set(complete_table.read().columns)

    exported_rows = complete_table.read().collect()
    date_range = date(2021, 10, 1), date(2021, 10, 31)
    training_window_export(spark, small, str(tmp_path), *date_range, rewrite=True)
    rewritten_table = open_stored_table(spark, tmp_path, "training_export")
    assert set(complete_table.folders) - set(rewritten_table.folders) == {october_path}
    assert_same_rows(rewritten_table.read(), exported_rows)
    assert read_raw_parquet_column(tmp_path / "training_export", "loan_id") == [
        1,
        2,
        2,
        3,
        4,
    ]
    assert spark.read.parquet(f"{tmp_path}/training_export").count() == len(
        exported_rows
    )


def test_backfill_preserves_committed_partitions(
    spark, small, tmp_path, stop_before_commit
):
    stop_before_commit("daily_lateness", nth=2)
    with pytest.raises(Stopped):
        delinquency_backfill(spark, small, str(tmp_path))
    committed_paths = open_stored_table(spark, tmp_path, "daily_lateness").folders
    totals_df = delinquency_backfill(spark, small, str(tmp_path))
    assert_matches_reference_sql(totals_df, "delinquency_backfill", small)
    partition_paths = open_stored_table(spark, tmp_path, "daily_lateness").folders
    assert len(partition_paths) == 32 and partition_paths[:16] == committed_paths


def test_score_table_upsert_is_idempotent(spark, odd_warehouse, tmp_path):
    score_table_upsert(spark, odd_warehouse, str(tmp_path))
    rerun_df = score_table_upsert(spark, odd_warehouse, str(tmp_path))
    assert_matches_reference_sql(rerun_df, "score_table_upsert", odd_warehouse)


def test_history_merge_is_idempotent_regardless_of_batch_boundaries(
    spark, odd_warehouse, tmp_path
):
    for days in [(3, 14, 29), ()]:
        load_starts = tuple(date(2021, 11, day) for day in days)
        history_df = delinquency_history_merge(
            spark, odd_warehouse, str(tmp_path), load_starts
        )
        assert_matches_reference_sql(
            history_df, "delinquency_history_merge", odd_warehouse
        )


def test_late_arriving_snapshots_split_and_update_history_intervals(spark, tmp_path):
    def merge_batch(batch_name: str, *rows: tuple) -> list:
        snapshots = [
            make_snapshot(1, loan_id, f"2021-11-{day_time}", 0, bucket)
            for loan_id, day_time, bucket in rows
        ]
        data_dir = write_warehouse(
            tmp_path / batch_name, delinquency_snapshots=snapshots
        )
        history_df = delinquency_history_merge(
            spark, data_dir, str(tmp_path), load_starts=()
        )
        return [
            (r.loan_id, r.valid_from.day, r.bucket_name, r.n_days)
            for r in history_df.collect()
        ]

    initial_rows = [
        (1, "01", "A"),
        (1, "03 09:00", "A"),
        (1, "04", "A"),
        (2, "01", "A"),
        (2, "02", "B"),
    ]
    late_rows = [(1, "02", "B"), (1, "03 08:00", "C"), (2, "02 23:59", "A")]
    expected = [(1, 1, "A", 1), (1, 2, "B", 1), (1, 3, "A", 2), (2, 1, "A", 2)]
    merge_batch("first", *initial_rows)
    assert_same_rows(merge_batch("late", *late_rows), expected)
    assert_same_rows(merge_batch("again", *initial_rows), expected)
