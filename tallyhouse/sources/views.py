"""Temporary views that stay up to date as input files arrive and jobs commit.

Only views defined in SQL re-resolve their tables on every query, so a table's input files are
referenced in SQL. Published data is pinned to a snapshot, which is refreshed whenever this process
commits. Commits from other processes become visible after calling `refresh_views`.
"""

import hashlib
from collections.abc import Callable
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from tallyhouse.sources.warehouse import Warehouse, commit_listeners

# Maps session -> view name -> (warehouse directory, function that builds the view's query).
_view_definitions: WeakKeyDictionary = WeakKeyDictionary()


def sql_text(value: str) -> str:
    """Hex-encode a string as a SQL constant that is injection-safe under any parser setting."""
    return f"CAST(X'{value.encode().hex()}' AS string)"


def register_live_view(
    house: Warehouse, name: str, query_fn: Callable[[Warehouse], str]
) -> None:
    """Register the SQL returned by `query_fn` as a temporary view, refreshed on each commit."""
    house.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query_fn(house)}")
    _view_definitions.setdefault(house.spark, {})[name] = house.folder, query_fn


def refresh_views(house: Warehouse) -> None:
    """Recreate the session's views on this warehouse from the snapshot in `house`."""
    for name, (warehouse_dir, query_fn) in list(
        _view_definitions.get(house.spark, {}).items()
    ):
        if warehouse_dir == house.folder and house.spark.catalog.tableExists(name):
            register_live_view(house, name, query_fn)


def table_sql(house: Warehouse, table: str) -> str:
    """Build a subquery for a table's committed rows plus any input pending at query time."""
    published_df = house.read(table, house.published_paths(table))
    view_name = f"_{table}_{hashlib.sha256(house.folder.encode()).hexdigest()[:12]}"
    published_df.createOrReplaceTempView(view_name)
    ingested_paths = house.absorbed_inputs(table)
    if ingested_paths is None or not house.input_table(table).files:
        return f"(SELECT * FROM {view_name})"
    input_path = house.input_table(table).path
    input_cols = house.spark.read.parquet(input_path).columns
    columns = ", ".join(
        f"`{name}`" if name in input_cols else "NULL" for name in published_df.columns
    )
    input_sql = f"SELECT {columns} FROM parquet.`{input_path.replace('`', '``')}`"
    if ingested_paths:
        path_expr = "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
        input_sql += (
            f" WHERE {path_expr} NOT IN ({', '.join(map(sql_text, ingested_paths))})"
        )
    return f"(SELECT * FROM {view_name} UNION ALL {input_sql})"


def register_tables(spark: SparkSession, data_dir: str, *table_names: str) -> None:
    """Register tables from an input directory or warehouse as live views with the same names."""
    warehouse = Warehouse(spark, data_dir)
    for name in table_names:
        register_live_view(warehouse, name, partial(table_sql, table=name))


commit_listeners.append(refresh_views)
