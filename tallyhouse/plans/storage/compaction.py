"""Delete expired rows and compact tables into evenly sized files."""

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.functions.amounts import sum_litres
from tallyhouse.functions.dates import utc_midnight, month_label, month_start
from tallyhouse.operators.changes import delete_where
from tallyhouse.operators.reshape import union_with_source, union_all
from tallyhouse.plans.databases import IntegrityError
from tallyhouse.plans.loading import Load
from tallyhouse.sources.files import get_file_sizes
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

logger = logging.getLogger(__name__)

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
_LOG_SCHEMA = """table_name string, compacted_at timestamp, files_before bigint, bytes_before bigint,
    files_after bigint, bytes_after bigint"""


def target_file_count(size_in_bytes: float, target_file_bytes: int) -> int:
    """Return the minimum number of files, at least one, needed to stay within the target file size."""
    return max(1, math.ceil(size_in_bytes / target_file_bytes))


def compact_table(
    warehouse: Warehouse,
    table: str,
    delete_condition: Column,
    order: Sequence[str],
    target_file_bytes: int,
) -> None:
    """Delete rows matching `delete_condition` and compact the rest, range-partitioned by `order`.

    The rewrite is committed only after its row count and schema, including undeclared columns, are
    validated. File counts and sizes before and after are appended to the `compaction_log` table.
    """
    require_positive("target_file_bytes", target_file_bytes)

    def collect_table_stats() -> Row:
        row_counts = warehouse.read(table).agg(
            F.count("*").alias("rows"), F.count_if(delete_condition).alias("doomed")
        )
        file_sizes = get_file_sizes(warehouse.spark, warehouse.paths(table))
        stats = union_all(
            [row_counts, file_sizes.select(F.lit(1).alias("files"), "length")]
        )
        return (
            stats.agg(*(F.sum(name).alias(name) for name in stats.columns))
            .fillna(0)
            .first()
        )

    before = collect_table_stats()
    expected_rows = before.rows - before.doomed
    file_count = target_file_count(
        before.length * expected_rows / max(before.rows, 1), target_file_bytes
    )
    retained = delete_where(warehouse.read_whole(table), delete_condition).table
    compacted = retained.repartitionByRange(file_count, *order).sortWithinPartitions(
        *order
    )
    with warehouse.all_or_nothing():
        warehouse.publish({table: Replace(compacted)})
        after = collect_table_stats()
        if after.rows != expected_rows:
            raise IntegrityError(
                f"compacted {table} has {after.rows} rows and not {expected_rows}"
            )
        if warehouse.read(table).dtypes != retained.dtypes:
            raise IntegrityError(
                f"compacted {table} does not have the columns {retained.dtypes}"
            )
        log_entry = {
            "table_name": table,
            "compacted_at": warehouse.run_at,
            "files_before": before.files,
            "bytes_before": before.length,
            "files_after": after.files,
            "bytes_after": after.length,
        }
        Load(warehouse, "compaction").publish(
            {}, create_literal_df(warehouse.spark, [log_entry.values()], _LOG_SCHEMA)
        )
    logger.info("compaction: %s", log_entry)


def table_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "payments",
    order: Sequence[str] | None = None,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Compact a table into evenly sized files, sorted by `order` (its id columns by default).

    Every load and streaming batch adds a directory to the tables it appends to, so those tables
    need periodic compaction. Returns file counts and sizes before and after.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    columns = warehouse.schema(table).names
    order = order or [name for name in columns if name.endswith("_id")] or columns
    compact_table(warehouse, table, F.lit(False), order, target_file_bytes)
    log = Load(warehouse, "compaction").log()
    return log.filter(F.col("compacted_at") == warehouse.run_at).drop("compacted_at")


def fuel_sales_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: date | str = "2026-02-15",
    target_file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Delete sales before `cutoff` and compact the rest into evenly sized files, sorted by time.

    Returns monthly counts of original, deleted and remaining rows, plus the remaining litres.
    """
    is_expired = F.col("sale_timestamp") < utc_midnight(cutoff)
    warehouse = open_warehouse(spark, data_dir, out_dir)
    before = warehouse.read("fuel_sales")
    compact_table(
        warehouse,
        "fuel_sales",
        is_expired,
        ["sale_timestamp", "sale_id"],
        target_file_bytes,
    )
    is_after = F.col("version") == "after"
    return (
        union_with_source(
            "version", {"before": before, "after": warehouse.read("fuel_sales")}
        )
        .groupBy(month_start("sale_timestamp").alias("sale_month"))
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            (F.count_if(~is_after) - F.count_if(is_after)).alias("rows_deleted"),
            F.count_if(is_after).alias("rows_after"),
            sum_litres(F.when(is_after, F.col("quantity_l"))).alias("litres_after"),
        )
        .withColumn("sale_month", month_label("sale_month"))
    )
