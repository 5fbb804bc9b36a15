"""Tests for the command-line interface."""

import pytest

from sluicebox import cli
from sluicebox.jobs import discover_jobs
from tests.support.data import append_rows, read_parquet_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())


def test_runs_job_with_options(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    append_rows(
        tmp_path,
        "deals",
        [{"row_seq": n, "deal_id": n, "tenant": "t"} for n in range(5)],
    )
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    cli.main(["deal_keyset_pages", *dir_args, "--page-size", "2"])
    pages = read_parquet_rows(tmp_path / "out" / "deal_keyset_pages_result")
    assert sorted(page["id_count"] for page in pages) == [1, 2, 2]


def test_partial_failure_exits_with_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    append_rows(
        tmp_path,
        "api_pages",
        [{"page_id": 1, "endpoint": "payments", "http_status": 500}],
    )
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="failed in part.*payments"):
        cli.main(["source_to_gold_run", *dir_args, "--endpoints", "payments"])


def test_job_that_writes_tables_requires_output_dir(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(["ad_daily_load", "--data-dir", str(tmp_path)])
    assert "required: --output-dir" in capsys.readouterr().err
