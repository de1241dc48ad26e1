"""Run every fuel sales ingestion path against the single sales table that all reports read."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.plans.databases import IntegrityError
from tallyhouse.plans.fuel import booking
from tallyhouse.plans.fuel.corrections import merge_corrections
from tallyhouse.plans.fuel.network import fuel_key, sale_total
from tallyhouse.plans.loading import Load
from tallyhouse.sources.warehouse import Warehouse, open_warehouse
from tallyhouse.streaming.batches import read_stream
from tallyhouse.streaming.fuel import book_streamed_sales

ORIGINS = {
    "bulk": booking.BULK_LOAD,
    "ingest": booking.INGEST,
    "stream": booking.STREAM,
}


def fuel_sales_ledger_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ingest_from: date | str = "2026-09-01",
    stream_from: date | str = "2026-09-20",
) -> DataFrame:
    """Consolidate existing, corrected, bulk-loaded, validated and streamed sales in `fuel_sales`.

    Corrections apply only to sales in the input table. Requests received before `ingest_from` are
    bulk-loaded, other requests received before `stream_from` are validated in a batch, and the
    rest are validated by the stream. Every step is idempotent, so a restart creates no duplicates
    and preserves all IDs. Returns each sale with its `origin` and a `source_id` that identifies
    the originating request or existing sale.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    is_bulk = (F.col("received_at") < utc_midnight(ingest_from)).eqNullSafe(True)
    is_ingest = ~is_bulk & (
        F.col("received_at") < utc_midnight(stream_from)
    ).eqNullSafe(True)
    merge_corrections(warehouse, known_sales=warehouse.read_input("fuel_sales"))
    booking.book_historical_sales(
        warehouse, warehouse.read("app_requests").filter(is_bulk)
    )
    booking.book_till_sales(warehouse, warehouse.read("app_requests").filter(is_ingest))
    warehouse = book_streamed_sales(
        warehouse, read_stream(warehouse, "app_requests").filter(~is_bulk & ~is_ingest)
    )
    duplicates_df = (
        warehouse.read("fuel_sales")
        .groupBy("sale_id")
        .count()
        .filter(F.col("count") > 1)
    )
    if duplicate := duplicates_df.first():
        raise IntegrityError(
            f"sale_id {duplicate.sale_id} occurs {duplicate['count']} times"
        )
    return build_ledger(warehouse)


def build_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each sale with its origin, derived from the load logs."""
    logs = {
        origin: Load(warehouse, job).log().select("sale_id", "request_id")
        for origin, job in ORIGINS.items()
    }
    return (
        warehouse.read("fuel_sales")
        .join(union_with_source("origin", logs), "sale_id", "left")
        .select(
            F.coalesce("origin", F.lit("stored")).alias("origin"),
            F.coalesce("request_id", "sale_id").alias("source_id"),
            "sale_id",
            "station_id",
            fuel_key(),
            "employee_id",
            "customer_id",
            "sale_timestamp",
            "quantity_l",
            "price_per_litre",
            "payment_method",
            sale_total().alias("total_amount"),
        )
    )
