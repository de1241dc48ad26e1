"""Streaming jobs for fuel sale requests, price notices and booked sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_litres, sum_money
from tallyhouse.functions.dates import month_start, utc_date
from tallyhouse.plans.fuel import booking
from tallyhouse.plans.fuel.network import sale_total
from tallyhouse.plans.fuel.prices import get_latest_prices, get_valid_notices
from tallyhouse.plans.loading import Load
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse
from tallyhouse.streaming.batches import read_stream, run_stream
from tallyhouse.streaming.totals import JobChangeSet, RunningTotals


def book_streamed_sales(
    house: Warehouse, stream_df: DataFrame, every: str | None = None
) -> Warehouse:
    """Book sales from a request stream and return the updated warehouse once the stream stops."""
    book_batch = partial(booking.book_till_sales, job=booking.STREAM)
    return run_stream(stream_df, house, booking.STREAM, book_batch, every)


def fuel_sale_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate incoming sale requests and ingest them into `fuel_sales` exactly once.

    Returns every request processed so far with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    warehouse = book_streamed_sales(
        warehouse, read_stream(warehouse, "app_requests"), every
    )
    return (
        Load(warehouse, booking.STREAM)
        .log()
        .select("request_id", "outcome", *booking.BOOKED_COLUMNS)
    )


def update_prices(house: Warehouse, notices: DataFrame) -> None:
    """Upsert a batch's valid price notices into `current_prices`, keeping the latest prices."""
    valid_df = get_valid_notices(notices, house.read("outlets"))
    stored_df = house.read_or_empty("current_prices", valid_df.schema)
    house.publish(
        {"current_prices": Replace(get_latest_prices(valid_df.unionByName(stored_df)))}
    )


def current_fuel_price_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain `current_prices` from price notices, which may arrive out of order."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    stream_df = read_stream(warehouse, "fuel_prices")
    warehouse = run_stream(
        stream_df, warehouse, "current_fuel_price_stream", update_prices, every
    )
    return warehouse.read("current_prices")


def _daily_sales_deltas(
    house: Warehouse, writes: JobChangeSet, sales: DataFrame
) -> DataFrame:
    sign = F.col("sign")
    return sales.select(
        month_start("sale_timestamp").alias("sale_month"),
        "station_id",
        utc_date("sale_timestamp").alias("sale_date"),
        sign.alias("sale_count"),
        (sign * F.isnull("customer_id").cast("int")).alias("walk_in_count"),
        (sign * F.col("quantity_l")).alias("total_litres"),
        (sign * sale_total()).alias("total_revenue"),
    )


def daily_fuel_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-station totals in `daily_sales`. Late sales count toward their sale date.

    Also reflects sales that jobs insert, update or delete in the same warehouse.
    """
    aggregations = {
        "sale_count": F.sum("sale_count"),
        "walk_in_count": F.sum("walk_in_count"),
        "total_litres": sum_litres("total_litres"),
        "total_revenue": sum_money("total_revenue"),
    }
    keys = ["sale_month", "station_id", "sale_date"]
    totals = RunningTotals(
        "daily_sales", "fuel_sales", keys, aggregations, _daily_sales_deltas
    )
    warehouse = open_warehouse(spark, data_dir, out_dir)
    warehouse = totals.follow(warehouse, "daily_fuel_sales_stream", every)
    return warehouse.read("daily_sales").drop("sale_month")
