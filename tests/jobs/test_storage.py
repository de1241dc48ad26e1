"""Tests for the file metrics and output files of the storage jobs."""

from datetime import date
from pathlib import Path

from tallyhouse.plans import storage
from tallyhouse.plans.storage import partitions, sizes
from tallyhouse.sources.warehouse import Append, Warehouse
from tests.support import bag, collect_by_key, get_file_stats, rows, utc


def list_parquet_files(path):
    return sorted(Path(path.removeprefix("file:")).rglob("*.parquet"))


def test_storage_report_counts_empty_files_and_ignores_marker_files(spark, inputs):
    inputs(films=[{"film_id": 1}, {"film_id": 2}], staff=[])
    data_dir = inputs(films=[])
    for marker in ("_SUCCESS", ".part.crc"):
        Path(data_dir, "films.parquet", marker).write_text("not data")

    report_df = storage.table_storage_report(spark, data_dir, ["films", "staff"])

    def get_table_bytes(table):
        return sum(
            path.stat().st_size
            for path in list_parquet_files(f"{data_dir}/{table}.parquet")
        )

    assert collect_by_key(
        report_df, "table_name", "row_count", "file_count", "total_bytes"
    ) == {
        "films": (2, 2, get_table_bytes("films")),
        "staff": (0, 1, get_table_bytes("staff")),
    }


def test_bulk_table_lifecycle_reports_each_stage(spark, inputs, out_dir):
    report_df = storage.bulk_table_lifecycle(
        spark, inputs(fuel_sales=[{}, {}]), out_dir
    )

    assert rows(report_df, "stage", "row_count", "number_sum") == [
        ("created", 10, 55),
        ("deleted", 7, 37),
        ("compacted", 7, 37),
        ("recreated", 10, 55),
        ("truncated", 0, 0),
    ]
    bytes_by_stage = collect_by_key(report_df, "stage", "size_bytes")
    assert (
        bytes_by_stage["truncated"]
        < bytes_by_stage["compacted"]
        < bytes_by_stage["deleted"]
    )
    truncated_df = spark.read.parquet(
        *Warehouse(spark, out_dir).paths(sizes.BULK_TABLE)
    )
    assert truncated_df.dtypes == [("col", "string")] and truncated_df.isEmpty()


def test_monthly_partitions_are_read_and_overwritten_independently(
    spark, inputs, out_dir
):
    def make_payment(payment_id, timestamp):
        return {"payment_id": payment_id, "amount": 1, "payment_date": utc(timestamp)}

    data_dir = inputs(
        payments=[make_payment(1, "2017-01-31 23:59:59"), make_payment(2, "2017-02-01")]
    )
    storage.payment_monthly_partitions(spark, data_dir, out_dir)
    january_path = Warehouse(spark, out_dir).paths(partitions.TABLE)[0]
    january_stats = get_file_stats(january_path.removeprefix("file:"))
    inputs(
        payments=[
            make_payment(3, "2017-01-15"),
            make_payment(4, "2017-02-10"),
            make_payment(5, "2017-02-11"),
        ]
    )

    report_df = storage.payment_monthly_partitions(
        spark, data_dir, out_dir, months=["2017-02"]
    )

    assert collect_by_key(report_df, "payment_month", "payment_count") == {
        "2017-01": 1,
        "2017-02": 3,
    }
    assert get_file_stats(january_path.removeprefix("file:")) == january_stats
    # Corrupt January to verify partition pruning: a read that opened it would fail.
    list_parquet_files(january_path)[0].write_text("not parquet")
    february_df = partitions.read_payments_between(
        Warehouse(spark, out_dir), "2017-02-01", "2017-02-10"
    )
    assert sorted(rows(february_df, "payment_id")) == [(2,), (4,)]


def test_compaction_preserves_retained_rows_and_balances_file_sizes(
    spark, sample_dir, out_dir
):
    target_bytes = 80_000
    storage.fuel_sales_compaction(
        spark, sample_dir, out_dir, target_file_bytes=target_bytes
    )

    warehouse = Warehouse(spark, out_dir)
    input_df = Warehouse(spark, sample_dir).read("fuel_sales")
    retained_df = input_df.filter(input_df.sale_timestamp >= utc("2026-02-15"))
    assert bag(warehouse.read("fuel_sales")) == bag(retained_df)
    file_sizes = [
        path.stat().st_size
        for path in list_parquet_files(*warehouse.paths("fuel_sales"))
    ]
    assert len(file_sizes) > 2 and all(
        target_bytes / 2 < size < target_bytes * 2 for size in file_sizes
    )
    log_rows = rows(
        warehouse.read("compaction_log"), "files_before", "files_after", "bytes_after"
    )
    assert log_rows == [(1, len(file_sizes), sum(file_sizes))]


def test_compaction_merges_small_appends_into_one_file(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    for request_id in range(3):
        warehouse.publish(
            {"log": Append(spark.sql(f"SELECT {request_id} AS request_id"))}
        )

    report_df = storage.table_compaction(spark, out_dir, out_dir, table="log")

    assert rows(report_df, "files_before", "files_after") == [(3, 1)]
    assert rows(warehouse.reopened().read("log")) == [(0,), (1,), (2,)]


def test_backfill_preserves_existing_audit_dates_and_undeclared_columns(
    spark, inputs, out_dir
):
    data_dir = inputs(staff=[{"staff_id": 1}])
    films_df = spark.sql(
        "SELECT 1L AS film_id, 'kept' AS extra, DATE '2020-02-02' AS record_ts"
    )
    films_df.write.parquet(f"{data_dir}/films.parquet")

    report_df = storage.audit_column_backfill(
        spark, data_dir, out_dir, tables=["films", "staff"]
    )

    latest_dates = collect_by_key(report_df, "table_name", "max_record_ts")
    assert latest_dates == {"films": date(2020, 2, 2), "staff": date(2026, 10, 7)}
    assert bag(Warehouse(spark, out_dir).read("films"), *films_df.columns) == bag(
        films_df
    )
