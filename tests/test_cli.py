"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.catalog import JOBS
from tests.support import rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *argv: cli.main(argv)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_passes_options_to_job(run, inputs, capsys):
    film = {"categories": ["1984"], "rental_rate": 2}
    data_dir = inputs(
        films=[
            {"film_id": 1, "title": "Early", "release_year": 2001, **film},
            {"film_id": 2, "title": "Too early", "release_year": 1999, **film},
        ]
    )
    run("films_in_category", data_dir, "--category", "1984", "--year-from", "2000")
    stdout = capsys.readouterr().out
    assert "Early" in stdout and "Too early" not in stdout


def test_save_option_writes_result_as_parquet(spark, run, inputs, out_dir):
    data_dir = inputs(staff=[{"staff_id": 4, "username": "kim"}])
    run("staff_column_view", data_dir, "--columns", '["username"]', "--save", out_dir)
    assert rows(spark.read.parquet(out_dir)) == [("kim",)]
