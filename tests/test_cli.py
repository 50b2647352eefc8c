"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from reelmart import cli
from reelmart.specs import load_spec
from tests.support import assert_same_rows, query_duckdb, collect_rows


def test_runs_job_with_options(spark, awkward_dir, tmp_path):
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "build_dim_visitor",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--single-file",
            "--save",
            result_path,
        ]
    )
    assert len(list((tmp_path / "dim_visitor").glob("*.parquet"))) == 1
    assert_same_rows(
        collect_rows(spark.read.parquet(result_path)),
        query_duckdb(load_spec("dim_visitor"), awkward_dir),
    )


def test_save_does_not_overwrite_existing_directory(spark, awkward_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["expand_requests", awkward_dir, "--save", str(tmp_path)])
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_option_types_match_job_signature():
    parse = cli.build_parser().parse_args
    assert parse(
        ["backfill_fact_dates", "in", "--first", "2025-04-07", "--last", "2025-04-13"]
    ).last == date(2025, 4, 13)
    assert (
        parse(["stream_daily_fact", "in", "--files-per-batch", "3"]).files_per_batch
        == 3
    )
    with pytest.raises(SystemExit):
        parse(["backfill_fact_dates", "in"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
