"""Tests for warehouse reads and crash-safe table writes."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from creditloom.functions.literals import literal_rows
from creditloom.model.release import ReleaseError
from creditloom.plans.monitoring.releases import release_swap_sets
from creditloom.sources import files, store
from creditloom.sources.registry import resolve_release, save_release
from creditloom.sources.scratch import briefly_materialized, create_scratch_folder
from creditloom.sources.warehouse import (
    SchemaError,
    compute_input_fingerprint,
    read_table,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    read_raw_parquet_column,
    sample_dir,
    read_sample_rows,
    open_stored_table,
    write_warehouse,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_rows(spark, rows, "key int, value string")


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="table leads is missing"):
        read_table(spark, str(tmp_path), "leads")


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    borrowers = pa.table(
        {"customer_id": ["7"], "pay_frequency_type_id": [1], "extra": [0]}
    )
    pq.write_table(borrowers, tmp_path / "borrowers.parquet")
    with pytest.raises(
        SchemaError, match="customer_id is string, expected bigint.*dob is missing"
    ):
        read_table(spark, str(tmp_path), "borrowers")


def test_timestamps_stay_naive_when_ntz_inference_is_disabled(spark):
    conf_key = "spark.sql.parquet.inferTimestampNTZ.enabled"
    spark.conf.set(conf_key, "false")
    try:
        leads = read_table(spark, sample_dir("sf0.001"), "leads").collect()
    finally:
        spark.conf.unset(conf_key)
    assert [row.asDict() for row in leads] == read_sample_rows("sf0.001", "leads")


def test_input_fingerprint_depends_on_files_and_arguments(spark, tmp_path):
    data_dir = write_warehouse(tmp_path)
    fingerprint = compute_input_fingerprint(spark, data_dir, ["leads"], 1)
    assert fingerprint == compute_input_fingerprint(spark, data_dir, ["leads"], 1)
    assert fingerprint != compute_input_fingerprint(spark, data_dir, ["leads"], 2)
    write_warehouse(tmp_path, leads=[{"applicant_id": 1}])
    assert fingerprint != compute_input_fingerprint(spark, data_dir, ["leads"], 1)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark, pairs):
    with briefly_materialized(pairs((1, "a"))) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


def test_failure_before_commit_preserves_existing_data(
    spark, tmp_path, pairs, stop_before_commit
):
    with pytest.raises(FileNotFoundError):
        open_stored_table(spark, tmp_path, "t").read()
    open_stored_table(spark, tmp_path, "t").replace(pairs((1, "old")), run=1)
    stop_before_commit("t")
    with pytest.raises(Stopped):
        open_stored_table(spark, tmp_path, "t").replace(pairs((1, "lost")), run=2)
    table = open_stored_table(spark, tmp_path, "t")
    assert table.facts == {"run": 1}
    assert_same_rows(table.read(), [(1, "old")])
    assert_same_rows(table.replace(pairs((1, "new"))), [(1, "new")])


def test_failure_after_commit_is_recovered_on_open(spark, tmp_path, pairs, monkeypatch):
    def fail_on_staged_move(spark, source, target, original_move=files.move):
        if "_staged" in source:
            raise Stopped
        original_move(spark, source, target)

    open_stored_table(spark, tmp_path, "t").replace(pairs((1, "old")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "move", fail_on_staged_move)
        open_stored_table(spark, tmp_path, "t").replace(pairs((1, "new")))
    assert_same_rows(open_stored_table(spark, tmp_path, "t").read(), [(1, "new")])
    assert read_raw_parquet_column(tmp_path / "t", "value") == ["new"]


def test_second_concurrent_writer_fails(spark, tmp_path, pairs):
    first = open_stored_table(spark, tmp_path, "t")
    second = open_stored_table(spark, tmp_path, "t")
    first.append(pairs((1, "first")))
    with pytest.raises(FileExistsError):
        second.append(pairs((1, "second")))


def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, pairs):
    table = open_stored_table(spark, tmp_path, "t")
    table.upsert(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")), ["key"])
    table.upsert(pairs((1, "e"), (4, "f"), (4, "f")), ["key"], removed=pairs((2, None)))
    table.upsert(pairs((1, "g")), ["key"])
    assert_same_rows(table.read(), [(1, "g"), (3, "d"), (4, "f"), (4, "f")])
    table.upsert(pairs((2, "back")), ["key"], removed=pairs((4, None)))
    assert len(table.folders) == len(
        set(read_raw_parquet_column(tmp_path / "t", "key_bucket"))
    )
    assert_same_rows(
        open_stored_table(spark, tmp_path, "t").read(),
        [(1, "g"), (2, "back"), (3, "d")],
    )


def test_upsert_is_visible_to_plain_parquet_readers(spark, tmp_path, pairs):
    table = open_stored_table(spark, tmp_path, "t")
    table.replace(pairs((1, "old"), (2, "removed"), (3, "kept"), (None, "keyless")))
    table.upsert(pairs((1, "new")), ["key"], removed=pairs((2, None)))
    df = spark.read.parquet(table.path).select("key", "value")
    assert_same_rows(df, [(1, "new"), (3, "kept"), (None, "keyless")])
    assert read_raw_parquet_column(tmp_path / "t", "value") == [
        "kept",
        "keyless",
        "new",
    ]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, pairs):
    table = open_stored_table(spark, tmp_path, "t")
    old_rows = [(key, "old") for key in range(40)]
    table.upsert(pairs(*old_rows), ["key"])
    old_folders = set(table.folders)
    table.upsert(pairs((0, "new")), ["key"])
    table.upsert(pairs(), ["key"])
    assert len(old_folders - set(table.folders)) == 1 < len(old_folders)
    assert_same_rows(table.read(), [(0, "new"), *old_rows[1:]])
    table.upsert(
        pairs(), ["key"], removed=spark.range(40).selectExpr("smallint(id) AS key")
    )
    assert table.read().isEmpty()


def test_rejects_table_with_unmerged_upserts(spark, tmp_path):
    commit = {
        "number": 2,
        "folders": ["write_id=1", "write_id=2"],
        "key": ["key"],
        "facts": {},
    }
    files.create_json(spark, f"{tmp_path}/t/_commits/00000002.json", commit)
    with pytest.raises(ValueError, match="unmerged upserts"):
        open_stored_table(spark, tmp_path, "t")


def test_appends_are_compacted_without_losing_rows(spark, tmp_path, pairs, monkeypatch):
    monkeypatch.setattr(store, "_APPENDS_BETWEEN_MERGES", 3)
    table = open_stored_table(spark, tmp_path, "t")
    for key in range(7):
        table.append(pairs((key, "x")))
    assert len(table.folders) == 3
    assert_same_rows(table.read(), [(key, "x") for key in range(7)])


def test_overwrites_only_specified_partitions(spark, tmp_path):
    days = may, june, july = [date(2021, month, 1) for month in (5, 6, 7)]
    table = open_stored_table(spark, tmp_path, "t")
    schema = "day date, value int"
    initial_df = literal_rows(spark, [(day, 1) for day in days], schema)
    table.replace_partitions(initial_df, "day", dict.fromkeys(days, "old"))
    replacement_df = literal_rows(spark, [(june, 2)], schema)
    table.replace_partitions(replacement_df, "day", {june: "b", july: "b"})
    assert_same_rows(table.read(), [(may, 1), (june, 2)])
    assert table.stale_partitions(dict.fromkeys(days, "b")) == [may]


def test_resolves_release_by_code_or_folder(spark, tmp_path, release):
    data_dir = sample_dir("sf0.001")
    folder = str(tmp_path)
    first_release = resolve_release(spark, data_dir, "1")
    assert (first_release.code, release.code) == (1, 2)
    assert save_release(spark, folder, release, after=2).code == 3
    assert save_release(spark, folder, first_release, after=2).code == 4
    assert resolve_release(spark, data_dir, folder).model == first_release.model
    with pytest.raises(ReleaseError, match="release 9 lacks"):
        resolve_release(spark, data_dir, 9)


def test_release_comparison_requires_two_complete_releases(spark, tmp_path):
    registry = [
        row for row in read_sample_rows("sf0.001", "registry") if row["code"] != 1
    ]
    with pytest.raises(ReleaseError, match="two complete releases"):
        release_swap_sets(spark, write_warehouse(tmp_path, registry=registry))
