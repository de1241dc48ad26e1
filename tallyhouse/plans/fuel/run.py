"""Resumable fuel network pipeline, from source extracts to the quarterly report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import quarter_start
from tallyhouse.plans.fuel.analytics import (
    register_live_quarter_view,
    build_quarter_report,
)
from tallyhouse.plans.fuel.booking import book_till_sales
from tallyhouse.plans.fuel.corrections import merge_corrections
from tallyhouse.plans.fuel.database import SOURCES, build_network
from tallyhouse.plans.stages import run_stages
from tallyhouse.sources.warehouse import Warehouse, open_warehouse

FINISHED_STAGES = "fuel_network_run.finished_stages"
_BUILT_FROM = "fuel_network_run.built_from"


def _build_if_outdated(house: Warehouse) -> None:
    source_snapshot = {
        name: sorted(house.input_table(name).files.values()) for name in SOURCES
    }
    if source_snapshot != house.mark(_BUILT_FROM):
        build_network(house)
        house.publish({}, marks={_BUILT_FROM: source_snapshot})


STAGES = {
    "build": _build_if_outdated,
    "corrections": merge_corrections,
    "bookings": lambda house: book_till_sales(house, house.read("app_requests")),
}


def fuel_network_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    view: str = "quarterly_sales_analytics",
) -> DataFrame:
    """Build the fuel database, correct and book sales, and return a report for all quarters.

    Each stage commits atomically, and a restart resumes at the first unfinished stage. Later
    runs process new requests incrementally; if a source extract or feed of the build has
    changed, the database is rebuilt and all requests are replayed. The temporary `view` shows
    the latest quarter and reflects later writes.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    run_stages(house, FINISHED_STAGES, STAGES)
    register_live_quarter_view(house, view)
    latest_quarter = (
        house.read("fuel_sales").agg(quarter_start(F.max("sale_timestamp"))).scalar()
    )
    report = build_quarter_report(house)
    return report.select(
        "quarter_start",
        "quarter_end",
        (F.col("quarter_start") == latest_quarter).alias("is_latest"),
        F.lower("region_name").alias("region"),
        "station_name",
        "city",
        F.lower("fuel_type_name").alias("fuel"),
        *report.columns[report.columns.index("sale_count") :],
    )
