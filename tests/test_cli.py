"""Tests for the command-line interface."""

from datetime import date

import pytest

from creditloom.cli import build_parser, run_job
from tests.odd_rows import VALID_RECORD, make_scoring_request
from tests.support import sample_dir, open_stored_table, write_table


def run(spark, command: str) -> None:
    run_job(spark, build_parser().parse_args(command.split()))


def test_options_are_parsed_as_job_parameter_types():
    command = "tune_boosted_trees --data-dir in --output-dir out --depths 2 4"
    options = build_parser().parse_args(
        [*command.split(), "--split-date", "2021-05-01"]
    )
    assert (options.depths, options.tree_counts) == ([2, 4], (50, 100))
    assert options.split_date == date(2021, 5, 1)


def test_write_job_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["score_batch", "--data-dir", "in"])
    assert "--output-dir" in capsys.readouterr().err


def test_report_is_printed_or_written_to_output_dir(spark, tmp_path, capsys):
    command = f"score_cutoff_table --data-dir {sample_dir('sf0.001')} --release 1"
    run(spark, command)
    assert "approval_rate" in capsys.readouterr().out
    run(spark, f"{command} --output-dir {tmp_path}")
    assert (
        open_stored_table(spark, tmp_path, "score_cutoff_table").read().count() == 101
    )


def test_streaming_job_uses_specified_release(spark, tmp_path):
    write_table(
        tmp_path / "in/0.parquet",
        "service_inquiries",
        [make_scoring_request(1, [VALID_RECORD])],
    )
    run(
        spark,
        f"start_scoring_service --data-dir {sample_dir('sf0.001')} --release 1"
        f" --request-dir {tmp_path}/in --output-dir {tmp_path} --checkpoint-dir {tmp_path}/state",
    )
    assert (
        open_stored_table(spark, tmp_path, "request_scores").read().first().release_code
        == 1
    )
