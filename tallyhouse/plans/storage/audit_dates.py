"""Backfill an audit date column on existing tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_distinct_values
from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import from_uri
from tallyhouse.sources.schemas import STORED_SCHEMAS
from tallyhouse.sources.warehouse import (
    AUDIT_COLUMN,
    FILE_COLUMN,
    Replace,
    Rewrite,
    Warehouse,
    open_warehouse,
)

AUDITED_TABLES = (*STORED_SCHEMAS, "applications")


def _backfill_audit_dates(
    house: Warehouse, name: str, run_date: date
) -> Replace | Rewrite | None:
    """Build the change that backfills a table's files that have no audit dates, if one is needed."""
    table_df = house.read_whole(name)
    if AUDIT_COLUMN not in table_df.columns:
        return Replace(table_df.withColumn(AUDIT_COLUMN, F.lit(run_date)))
    grouped_by_file = house.read_with_file(name, table_df.schema).groupBy(FILE_COLUMN)
    date_counts = grouped_by_file.agg(F.count(AUDIT_COLUMN).alias("dates"))
    files_to_backfill = [
        from_uri(row[0]) for row in date_counts.filter(F.col("dates") == 0).collect()
    ]
    if not files_to_backfill and AUDIT_COLUMN in house.schema(name).names:
        return None
    return Rewrite(
        files_to_backfill,
        house.read_whole(name, files_to_backfill).withColumn(
            AUDIT_COLUMN, F.lit(run_date)
        ),
    )


def add_audit_dates(house: Warehouse, tables: Sequence[str], run_date: date) -> None:
    """Set the audit column to `run_date` for rows ingested without it, preserving existing dates.

    Afterwards, the warehouse stamps appended rows with the appending job's run date. Files that
    land later are backfilled with the date of this step's next run.
    """
    changes = run_concurrently(
        house.spark,
        {
            name: partial(_backfill_audit_dates, house, name, run_date)
            for name in tables
        },
    )
    house.publish({name: change for name, change in changes.items() if change})


def audit_column_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date | str] = ("2026-10-07", "2026-10-08"),
    tables: Sequence[str] = AUDITED_TABLES,
) -> DataFrame:
    """Add the date column `record_ts` to the tables, and report any missing values.

    The backfill runs once per run date. Only the first run can change anything, so a second date
    verifies idempotency: the reported minimum and maximum must still equal the first date.
    """
    days = [parse_date(day) for day in require_distinct_values("run_dates", run_dates)]
    house = open_warehouse(spark, data_dir, out_dir)
    for day in days:
        add_audit_dates(house, tables, day)
    checks = (
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(AUDIT_COLUMN)).alias("missing_count"),
        F.min(AUDIT_COLUMN).alias("min_record_ts"),
        F.max(AUDIT_COLUMN).alias("max_record_ts"),
    )
    return union_with_source(
        "table_name", {name: house.read(name).agg(*checks) for name in tables}
    )
