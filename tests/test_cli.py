"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow.parquet as pq

from kinledger import cli
from kinledger.plans import get_all_jobs


def test_help_lists_every_job():
    help_tokens = cli.build_parser().format_help().split()
    assert set(get_all_jobs()) <= set(help_tokens)


def test_runs_job_with_options_and_saves_result(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "stage_person_records",
            sample.path,
            "--run-time",
            "2031-01-02T03:04",
            "--save-to",
            f"{tmp_path}/staged",
        ]
    )
    load_timestamps = pq.read_table(tmp_path / "staged")["loaded_at"].to_pylist()
    assert load_timestamps == [datetime(2031, 1, 2, 3, 4)] * len(
        sample.rows("person_records")
    )
