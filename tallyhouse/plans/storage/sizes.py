"""Table storage sizes and how they change over a table's lifecycle."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import format_size
from tallyhouse.operators.changes import delete_where
from tallyhouse.operators.reshape import union_with_source, union_all
from tallyhouse.plans.storage.compaction import DEFAULT_FILE_BYTES, target_file_count
from tallyhouse.sources.files import get_file_sizes
from tallyhouse.sources.literals import create_literal_df, create_numbered_strings_df
from tallyhouse.sources.schemas import STORED_SCHEMAS
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

BULK_TABLE = "bulk_texts"
# Prefix of every value in the bulk table.
BULK_PREFIX = "veeeeeeery_long_string"


def table_storage_report(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(STORED_SCHEMAS)
) -> DataFrame:
    """Return each table's exact row count, data file count and size without reading column data."""
    warehouse = Warehouse(spark, data_dir)
    row_counts = {
        name: warehouse.read(name).agg(F.count("*").alias("rows")) for name in tables
    }
    file_sizes = {name: get_file_sizes(spark, warehouse.paths(name)) for name in tables}
    return (
        union_all(
            [
                union_with_source("table_name", row_counts),
                union_with_source("table_name", file_sizes),
            ]
        )
        .groupBy("table_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("length").alias("file_count"),
            F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"),
        )
        .withColumn("pretty_size", format_size("total_bytes"))
    )


def bulk_table_lifecycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_sale: int = 5,
) -> DataFrame:
    """Benchmark create, delete, compact, recreate and truncate on a large text table.

    The table has `rows_per_sale` rows for each fuel sale, so the timings reflect this cluster at
    its actual data volume. The delete parses each row's numeric suffix and removes the multiples
    of three. After each stage, the table is read back to count the rows and sum their suffixes.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    texts = create_numbered_strings_df(
        spark, BULK_PREFIX, rows_per_sale * warehouse.read("fuel_sales").count()
    )
    number = F.replace("col", F.lit(BULK_PREFIX)).cast("bigint")
    report = []

    def run_stage(stage: str, df: DataFrame) -> tuple[DataFrame, int]:
        start_time = time.perf_counter()
        warehouse.publish({BULK_TABLE: Replace(df)})
        elapsed_seconds = time.perf_counter() - start_time
        written_df = warehouse.read(BULK_TABLE)
        numbers = written_df.select(number.cast("decimal(28,0)").alias("number"))
        aggregations = F.count("number"), F.sum("number"), F.sum("length")
        file_sizes = get_file_sizes(spark, warehouse.paths(BULK_TABLE))
        row_count, number_sum, size_bytes = (
            union_all([numbers, file_sizes]).agg(*aggregations).first()
        )
        report.append((stage, row_count, number_sum or 0, size_bytes, elapsed_seconds))
        return written_df, size_bytes

    table, _ = run_stage("created", texts)
    table, size_bytes = run_stage("deleted", delete_where(table, number % 3 == 0).table)
    # Use at least half the default parallelism so that a small table is not written by one task.
    file_count = max(
        target_file_count(size_bytes, DEFAULT_FILE_BYTES),
        spark.sparkContext.defaultParallelism // 2,
    )
    run_stage("compacted", table.coalesce(file_count))
    table, _ = run_stage("recreated", texts)
    run_stage("truncated", table.limit(0))
    schema = """stage string, row_count bigint, number_sum decimal(38,0), size_bytes bigint,
        seconds double"""
    return create_literal_df(spark, report, schema)
