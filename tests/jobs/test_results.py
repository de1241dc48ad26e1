"""Test every job on sample, edge-case and empty tables, against its DuckDB reference SQL if any."""

import re
from pathlib import Path

import pytest

from tallyhouse.catalog import JOBS, expected_sql
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tests.support import (
    bag,
    compute_expected_result,
    rows,
    run_cases_concurrently,
    write_tables,
)

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if expected_sql(job)]
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)
# Row counts for jobs that report on a fixed list of tables, fields, patterns or stages.
EXPECTED_ROW_COUNTS = {
    "fuel_network_build": 12,
    "recruitment_database_build": 15,
    "rental_maintenance_run": 7,
    "films_in_stock_by_title": 3,
    "film_recommendation_backtest": 2,
    "missing_value_audit": 24,
    "table_storage_report": 8,
    "bulk_table_lifecycle": 5,
    "table_compaction": 1,
    "audit_column_backfill": 9,
}


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    def run_job(name, tables):
        result_df = JOBS[name](spark, folders[tables])
        assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
        return result_df.toArrow()

    yield from run_cases_concurrently(request, run_job, "name", "tables")


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_job_matches_reference_sql(runs, folders, name, tables):
    actual = runs[name, tables].result()
    expected = compute_expected_result(JOBS[name], folders[tables])

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert bag(actual) == bag(expected)
    if re.search("^ORDER BY", expected_sql(JOBS[name]), re.MULTILINE):
        assert rows(actual) == rows(expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_expected_row_count(runs, name, tables):
    assert runs[name, tables].result().num_rows == EXPECTED_ROW_COUNTS.get(name, 0)
