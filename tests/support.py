"""Test helpers for writing small input tables and comparing results."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import expected_sql
from tallyhouse.sources.schemas import INPUT_SCHEMAS
from tallyhouse.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def utc(text):
    """The instant written like '2026-03-01 10:00'."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def write_tables(data_dir, **tables):
    """Append one Parquet file to each named input table. Missing fields are written as null."""
    for name, table_rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it so a running stream never reads a partial file.
        temp_path = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(table_rows, schema), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def rows(df, *columns):
    """Collect a DataFrame or Arrow table as tuples, in row order, with timestamps in UTC."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    return [
        _to_hashable(row)
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def bag(df, *columns):
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(rows(df, *columns))


def collect_by_key(df, key, *columns):
    """Map each key to its column value (a tuple for multiple columns). Keys must be unique."""
    records = rows(df, key, *columns)
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else row[1:] for row in records
    }
    assert len(values_by_key) == len(records), f"{key} is not unique"
    return values_by_key


@contextmanager
def database(data_dir):
    """Yield a DuckDB connection with each table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(path.stem)
        yield connection


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir`."""
    with database(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def compute_expected_result(job, data_dir):
    """Compute a job's expected result by running its reference SQL against `data_dir`."""
    return run_duckdb_query(data_dir, expected_sql(job))


def snapshot_warehouse(spark, warehouse_dir, exclude_columns=()):
    """Collect the rows of every warehouse table, dropping `exclude_columns`."""
    warehouse = Warehouse(spark, warehouse_dir)
    return {
        name: bag(warehouse.read(name).drop(*exclude_columns))
        for name in warehouse.tables
    }


def get_file_stats(directory):
    """Return the size and modification time of every file under a directory."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {path: (path.stat().st_size, path.stat().st_mtime_ns) for path in files}


def get_final_plan(df):
    """Run the query and return its physical plan, omitting initial AQE query and subquery plans."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is not None and depth >= initial_plan_depth:
            continue
        initial_plan_depth = depth if "== Initial Plan ==" in line else None
        plan_lines.append(line)
    return "\n".join(plan_lines)


def replay_movements(opening_balance, capacity, amounts):
    """Return the final balance and the counts of applied, overflow and overdraft movements."""
    balance = opening_balance
    overflow_count = 0
    overdraft_count = 0
    for amount in amounts:
        if amount > 0 and capacity is not None and balance + amount > capacity:
            overflow_count += 1
        elif amount < 0 and balance + amount < 0:
            overdraft_count += 1
        else:
            balance += amount
    return (
        balance,
        len(amounts) - overflow_count - overdraft_count,
        overflow_count,
        overdraft_count,
    )


def run_cases_concurrently(request, run_case, *key_params):
    """Submit `run_case` for each selected test in the module and yield futures by `key_params`.

    Intended for fixtures. Cases run concurrently because a job on small tables uses about one core.
    """
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = [test.callspec.params for test in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {
        itemgetter(*key_params)(case): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)
