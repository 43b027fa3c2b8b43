"""Test that streams recover from a failure mid-micro-batch without data loss or duplicates.

All requests, including the malformed one, are synthetic test data.
"""

import json
import os
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from creditloom.sources.registry import resolve_release
from creditloom.streaming.delinquency_state import start_delinquency_state
from creditloom.streaming.fatal_returns import start_fatal_return_alerts
from creditloom.streaming.lead_matches import start_lead_matching
from creditloom.streaming.loan_scores import LoanScorer, start_loan_scoring
from creditloom.streaming.micro_batches import BATCH_BYTES_SETTING
from creditloom.streaming.risk_scores import start_latest_risk_scores
from creditloom.streaming.scoring_service import (
    read_served_records,
    start_request_file_service,
    start_score_monitor,
    start_scoring_service,
)
from tests.odd_rows import VALID_RECORD, loan, make_scoring_request, make_snapshot
from tests.support import (
    assert_same_rows,
    open_stored_table,
    write_table,
    write_warehouse,
)


class StreamHarness:
    """Manage the input, output and checkpoint directories of a stream under test."""

    def __init__(self, spark, base_dir):
        self._spark = spark
        self._folder = base_dir
        self._numbers = count()

    def inbox(self, table: str) -> str:
        (self._folder / table).mkdir(exist_ok=True)
        return str(self._folder / table)

    def deliver(self, table: str, *rows: dict) -> Path:
        staging_path = self._folder / "draft.parquet"
        write_table(staging_path, table, list(rows))
        return staging_path.rename(
            Path(self.inbox(table), f"{next(self._numbers)}.parquet")
        )

    def run(self, start, checkpoint: str = "checkpoint") -> None:
        start(
            str(self._folder / "out"), str(self._folder / checkpoint)
        ).awaitTermination()

    def fail_and_resume(self, start) -> None:
        with pytest.raises(StreamingQueryException, match="Stopped"):
            self.run(start)
        self.run(start)

    def read(self, name: str, *columns: str):
        return (
            open_stored_table(self._spark, self._folder / "out", name)
            .read()
            .select(*columns)
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_requests_are_processed_exactly_once(spark, site, release, stop_before_commit):
    start = partial(
        start_scoring_service, spark, release, site.inbox("service_inquiries")
    )
    first = make_scoring_request(1, [VALID_RECORD])
    undated = make_scoring_request(3, [VALID_RECORD] * 2, at=None)
    site.deliver("service_inquiries", first, first)
    site.run(start)
    site.deliver("service_inquiries", first, make_scoring_request(2, "{"), undated)
    stop_before_commit("replies")
    site.fail_and_resume(start)
    scores_df = site.read("request_scores", "inquiry_id", "record_pos")
    assert_same_rows(scores_df, [(1, 0), (3, 0), (3, 1)])
    assert_same_rows(site.read("replies", "inquiry_id"), [(1,), (3,)])
    assert_same_rows(
        site.read("rejected_requests", "reason", "body"), [("bad_json", "{")]
    )


def test_loan_alerts_once_while_fatal_returns_accumulate(
    spark, site, tmp_path, stop_before_commit
):
    def make_return(loan_id: int, code: str) -> dict:
        return {"loan_id": loan_id, "period_number": 1, "return_code": code}

    data_dir = write_warehouse(tmp_path / "in", loans=[loan(1), loan(2)])
    start = partial(
        start_fatal_return_alerts, spark, data_dir, site.inbox("loan_payments")
    )
    site.deliver(
        "loan_payments",
        make_return(1, "R08"),
        make_return(2, "R01"),
        make_return(9, "R02"),
    )
    site.run(start)
    site.deliver("loan_payments", make_return(1, "r02 "), make_return(2, "R16"))
    stop_before_commit("fatal_returns")
    site.fail_and_resume(start)
    columns = ("loan_id", "fatal_returns", "lowest_code")
    assert_same_rows(
        site.read("fatal_return_alerts", *columns), [(1, 1, "R08"), (2, 1, "R16")]
    )
    assert_same_rows(
        site.read("fatal_returns", *columns), [(1, 2, "R02"), (2, 1, "R16")]
    )


def test_loans_and_leads_join_regardless_of_arrival_order(
    spark, site, stop_before_commit
):
    def make_lead(applicant_id: int, day: int) -> dict:
        return {"applicant_id": applicant_id, "lead_date": f"2021-10-{day}"}

    start = partial(
        start_lead_matching, spark, site.inbox("loans"), site.inbox("leads")
    )
    site.deliver("loans", loan(1))
    site.deliver("leads", make_lead(2, 25), make_lead(2, 26))
    site.run(start)
    site.deliver("loans", loan(2))
    site.deliver("leads", make_lead(1, 10), make_lead(1, 10), make_lead(2, 20))
    stop_before_commit("arrivals")
    site.fail_and_resume(start)
    matches_df = site.read("lead_matches", "loan_id", "days_before")
    assert_same_rows(matches_df, [(1, 10), (1, 10), (2, -5), (2, 0)])


def test_late_arriving_snapshots_apply_only_to_latest_date(
    spark, site, stop_before_commit
):
    table = "delinquency_snapshots"
    start = partial(start_delinquency_state, spark, site.inbox(table))
    site.deliver(
        table,
        make_snapshot(1, 10, "2021-11-05", 0),
        make_snapshot(2, 20, "2021-11-04", 9),
    )
    site.run(start)
    site.deliver(
        table,
        make_snapshot(1, 11, "2021-11-04", 30),
        make_snapshot(1, None, "2021-11-05", 2),
    )
    site.deliver(
        table,
        make_snapshot(1, 10, "2021-11-05", 0),
        make_snapshot(2, 21, "2021-11-05", None),
    )
    stop_before_commit("customer_states")
    site.fail_and_resume(start)
    states_df = site.read(
        "customer_states", "customer_id", "n_loans", "max_days_late", "is_late"
    )
    assert_same_rows(states_df, [(1, 1, 2, 1), (2, 1, None, 0)])


def test_quarantines_loans_without_matching_applicant(
    spark, site, tmp_path, release, stop_before_commit
):
    data_dir = write_warehouse(tmp_path / "in", applicants=[{"applicant_id": 1}])
    site.deliver("loans", loan(1), loan(2), loan(3, applicant_id=None))
    site.deliver("loans", loan(4, loan_type="Renewal"))
    stop_before_commit("new_loan_scores")
    site.fail_and_resume(
        partial(start_loan_scoring, spark, data_dir, release, site.inbox("loans"))
    )
    assert_same_rows(site.read("new_loan_scores", "loan_id"), [(1,)])
    assert_same_rows(site.read("loans_without_applicant", "loan_id"), [(2,), (3,)])


def test_stale_response_in_old_file_is_counted_without_replacing_latest(
    spark, site, tmp_path
):
    def make_response(response_id: int, score: int | None) -> dict:
        return {
            "response_id": response_id,
            "entity_id": 1,
            "store_id": "0001 ",
            "risk_score": score,
        }

    start = partial(start_latest_risk_scores, spark, site.inbox("bureau_responses"))
    site.deliver("bureau_responses", make_response(2, None))
    site.run(start)
    os.utime(site.deliver("bureau_responses", make_response(1, 700)), (1e9, 1e9))
    site.run(start)
    assert_same_rows(site.read("latest_risk_scores", "*"), [(1, 2, None, 2)])
    assert any(
        (tmp_path / "checkpoint").rglob("*.changelog")
    ), "the state should be in RocksDB"


def test_processing_time_trigger_keeps_ingesting_files(spark, site, tmp_path):
    folders = (
        site.inbox("bureau_responses"),
        str(tmp_path / "out"),
        str(tmp_path / "checkpoint"),
    )
    query = start_latest_risk_scores(spark, *folders, interval="100 milliseconds")
    try:
        for n in (1, 2):
            response = {"response_id": n, "entity_id": 1, "store_id": "0001"}
            site.deliver("bureau_responses", response)
            while sum(progress.numInputRows for progress in query.recentProgress) < n:
                query.processAllAvailable()
            assert_same_rows(site.read("latest_risk_scores", "n_responses"), [(n,)])
    finally:
        query.stop()


def test_small_state_store_does_not_preallocate_disk_space(spark, site, tmp_path):
    spark_conf = spark.sparkContext._jsc.sc().conf()
    local_dir = Path(spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark_conf))
    site.deliver(
        "bureau_responses", {"response_id": 1, "entity_id": 1, "store_id": "0001"}
    )
    folders = (
        site.inbox("bureau_responses"),
        str(tmp_path / "out"),
        str(tmp_path / "checkpoint"),
    )
    existing_stores = set(local_dir.glob("StateStoreId*"))
    query = start_latest_risk_scores(spark, *folders, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        stores = set(local_dir.glob("StateStoreId*")) - existing_stores
        allocated_bytes = [
            sum(512 * file.stat().st_blocks for file in store.rglob("*"))
            for store in stores
        ]
    finally:
        query.stop()
    assert 0 < max(allocated_bytes) < 1 << 20


def test_rejects_output_written_from_different_checkpoint(spark, site):
    start = partial(start_latest_risk_scores, spark, site.inbox("bureau_responses"))
    site.deliver(
        "bureau_responses", {"response_id": 1, "entity_id": 1, "store_id": "0001"}
    )
    site.run(start)
    with pytest.raises(
        StreamingQueryException, match="not written from this stream's checkpoint"
    ):
        site.run(start, checkpoint="another")


def test_score_monitor_counts_replayed_batch_once(
    spark, site, release, stop_before_commit
):
    start = partial(
        start_score_monitor, spark, release, site.inbox("service_inquiries")
    )
    site.deliver(
        "service_inquiries",
        make_scoring_request(1, [VALID_RECORD] * 2),
        make_scoring_request(2, "{"),
    )
    stop_before_commit("daily_requests")
    site.fail_and_resume(start)
    counts_df = site.read("daily_requests", "n_requests", "n_rejected", "n_records")
    assert_same_rows(counts_df, [(2, 1, 2)])


def test_request_file_service_preserves_replies_across_releases(
    spark, site, tmp_path, odd_warehouse, stop_before_commit
):
    def prepare_service(release_code: int, *lines: str):
        Path(site.inbox("requests"), f"{release_code}.json").write_text(
            "\n".join(lines)
        )
        release = resolve_release(spark, odd_warehouse, release_code)
        return partial(
            start_request_file_service, spark, release, site.inbox("requests")
        )

    multiline_body = json.dumps(
        [VALID_RECORD | {"BankName": "Bänk \u2028 漢"}], indent=1, ensure_ascii=False
    )
    bodies = [multiline_body, None, [VALID_RECORD] * 2]
    first, *remaining = (
        json.dumps({"inquiry_id": n, "body": body}) for n, body in enumerate(bodies)
    )
    site.run(prepare_service(1, first, first))
    stop_before_commit("replies")
    site.fail_and_resume(prepare_service(2, first, "", "not a request", *remaining))
    assert_same_rows(
        read_served_records(spark, str(tmp_path / "out")).drop("score"),
        [(0, 0, 1, "ok"), (1, 0, 2, "bad_json"), (2, 0, 2, "ok"), (2, 1, 2, "ok")]
        + [(None, 0, 2, "no_inquiry_id")],
    )


def test_backlog_is_processed_in_multiple_micro_batches(spark, site, tmp_path):
    for n in (3, 1, 2):
        site.deliver(
            "bureau_responses", {"response_id": n, "entity_id": 1, "store_id": "0001"}
        )
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        site.run(
            partial(start_latest_risk_scores, spark, site.inbox("bureau_responses"))
        )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    assert (
        open_stored_table(spark, tmp_path / "out", "latest_risk_scores").facts[
            "batch_id"
        ]
        == 2
    )
    assert_same_rows(
        site.read("latest_risk_scores", "response_id", "n_responses"), [(3, 3)]
    )


def rows_shuffled_by_stage(spark) -> dict[int, int]:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    recent_stages = (
        sc.statusStore().stageList(None, False, False, no_quantiles, None).take(150)
    )
    stages = [recent_stages.apply(n) for n in range(recent_stages.size())]
    return {stage.stageId(): stage.shuffleWriteRecords() for stage in stages}


@pytest.mark.parametrize(
    "table", ["loans", "loan_payments", "delinquency_snapshots", "leads"]
)
def test_small_batch_does_not_shuffle_stored_tables(
    spark, site, tmp_path, release, table
):
    ids = range(2000)
    rows_by_table = {
        "loans": [loan(n) for n in ids],
        "applicants": [{"applicant_id": n} for n in ids],
        "borrowers": [{"customer_id": n} for n in ids],
        "loan_payments": [
            {"loan_id": n, "period_number": 1, "return_code": "R02"} for n in ids
        ],
        "delinquency_snapshots": [make_snapshot(n, n, "2021-11-05", 0) for n in ids],
        "leads": [{"applicant_id": n, "lead_date": "2021-10-20"} for n in ids],
    }
    data_dir = write_warehouse(tmp_path / "in", **rows_by_table)
    stream_factories = {
        "loans": lambda: LoanScorer(spark, data_dir, release).start,
        "loan_payments": lambda: partial(start_fatal_return_alerts, spark, data_dir),
        "delinquency_snapshots": lambda: partial(start_delinquency_state, spark),
        "leads": lambda: partial(start_lead_matching, spark, site.inbox("loans")),
    }
    start = partial(stream_factories[table](), site.inbox(table))
    site.deliver(table, *rows_by_table[table])
    site.run(start)

    for source_table in {table, "loans"}:
        site.deliver(
            source_table,
            rows_by_table[source_table][0],
            rows_by_table[source_table][-1],
        )
    last_stage = max(rows_shuffled_by_stage(spark))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        site.run(start)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffle_counts = [
        n for stage, n in rows_shuffled_by_stage(spark).items() if stage > last_stage
    ]
    assert 0 < sum(shuffle_counts) < 200
