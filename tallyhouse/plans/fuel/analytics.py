"""Summaries of fuel sales by quarter, region, station and fuel."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.functions.amounts import LITRES, MONEY, sum_litres, sum_money
from tallyhouse.functions.dates import quarter_label, quarter_start
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.fuel.network import is_built_database, sale_total
from tallyhouse.plans.summaries import TableVersions, upsert_totals
from tallyhouse.sources.schemas import STORED_SCHEMAS
from tallyhouse.sources.views import register_live_view, table_sql
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse, read_tables

SUMMARY = "quarterly_summary"
SUMMARY_KEY = ["quarter_start", "station_id", "fuel_type_name"]
HIGH_WATER_MARK = "quarterly_summary.last_sale_id"
INCLUDED_FILES = "quarterly_summary.included_files"

# 2**14 HLL registers give a standard error of 0.8%; quantile rank error is at most 1/2000.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2000

# Use SQL rather than a DataFrame: only SQL-defined views re-resolve their tables on each query.
_QUARTER_START_SQL = (
    "trunc(date_from_unix_date(int(floor(unix_seconds({}) / 86400))), 'quarter')"
)
_LATEST_QUARTER_START_SQL = (
    f"SELECT timestamp_seconds(unix_date({_QUARTER_START_SQL.format('max(sale_timestamp)')}) * 86400L)"
    " FROM {sales}"
)
# Pre-aggregate sales per station before joining outlets, so busy stations do not skew the join.
# Ratios are summed at scale 20; rounding their mean to scale 16 first removes the precision error.
_QUARTER_REPORT_SQL = """
WITH wanted AS (
    SELECT {quarter} AS quarter_start, station_id, {fuel}, quantity_l, payment_method,
           CAST(quantity_l * price_per_litre AS decimal(10,2)) AS total
    FROM {sales}
    WHERE {condition}
),
per_station AS (
    SELECT quarter_start, station_id, {fuel},
           count(*) AS sales, sum(quantity_l) AS litres, sum(total) AS revenue,
           sum(try_divide(CAST(total AS decimal(19,11)), quantity_l)) AS prices,
           count_if(quantity_l <> 0) AS priced,
           count_if(payment_method = 'Cash') AS cash,
           count_if(payment_method = 'Card') AS card,
           count_if(payment_method = 'Mobile') AS mobile,
           count_if(payment_method = 'Loyalty') AS loyalty
    FROM wanted
    GROUP BY quarter_start, station_id, {fuel}
)
SELECT quarter_start, last_day(add_months(quarter_start, 2)) AS quarter_end,
       region_name, station_name, city, fuel_type_name,
       sum(sales) AS sale_count,
       CAST(sum(litres) AS decimal(18,2)) AS total_litres_sold,
       CAST(sum(revenue) AS decimal(18,2)) AS total_revenue,
       CAST(round(try_divide(sum(prices), sum(priced)), 16) AS decimal(10,3))
           AS avg_price_per_litre,
       sum(cash) AS cash_sales, sum(card) AS card_sales,
       sum(mobile) AS mobile_sales, sum(loyalty) AS loyalty_sales
FROM per_station {names}
GROUP BY quarter_start, region_name, station_name, city, fuel_type_name
ORDER BY quarter_start, total_revenue DESC, station_name NULLS LAST, fuel_type_name
"""


def _build_report_sql(
    table: Callable[[str], str], built: bool, condition: str | None = None
) -> str:
    """Build the report query for extracts or a `built` database, by default for the latest quarter.

    `table` maps a table name to the SQL that references it.
    """
    sales = table("fuel_sales")
    join_keys = {
        "stations": "station_id",
        "regions": "region_id",
        "fuel_types": "fuel_type_id",
    }
    if built:
        joins = " ".join(
            f"JOIN {table(name)} USING ({key})" for name, key in join_keys.items()
        )
    else:
        joins = f"JOIN {table('outlets')} ON station_id = outlet_id"
    return _QUARTER_REPORT_SQL.format(
        sales=sales,
        names=joins,
        fuel="fuel_type_id" if built else "fuel_type_name",
        quarter=_QUARTER_START_SQL.format("sale_timestamp"),
        condition=condition
        or f"sale_timestamp >= ({_LATEST_QUARTER_START_SQL.format(sales=sales)})",
    )


def build_quarter_report(
    house: Warehouse, first_quarter: date | None = None
) -> DataFrame:
    """Aggregate sales by quarter, region, station and fuel.

    `first_quarter` sets a lower bound, which lets Spark skip files with only earlier sales.
    """
    tables = {}

    def bind_table(name: str) -> str:
        tables[name] = house.read(name)
        return f"{{{name}}}"

    date_filter = f"sale_timestamp >= TIMESTAMP_LTZ '{first_quarter} 00:00:00Z'"
    query = _build_report_sql(
        bind_table, is_built_database(house), date_filter if first_quarter else "true"
    )
    return house.spark.sql(query, **tables)


def latest_quarter_fuel_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for the latest quarter on record by region, station and fuel.

    Returns sale counts, litres, revenue, the mean price across sales and counts per payment method.
    Reads from extracts, a warehouse or a built database. `create_latest_quarter_view` exposes the
    same report as a view.
    """
    house = Warehouse(spark, data_dir)
    # Collect the bound first, because only a literal can be pushed down to the Parquet reader.
    latest_quarter = (
        house.read("fuel_sales").agg(quarter_start(F.max("sale_timestamp"))).first()[0]
    )
    return build_quarter_report(house, latest_quarter or date.max)


def create_latest_quarter_view(
    spark: SparkSession,
    name: str = "quarterly_sales_analytics",
    sales: str = "fuel_sales",
    outlets: str = "outlets",
) -> None:
    """Create a temporary view of the latest-quarter report that reflects new sales.

    `sales` and `outlets` name catalog tables or views, such as those created by `register_tables`.
    """
    query = _build_report_sql(
        {"fuel_sales": sales, "outlets": outlets}.get, built=False
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def register_live_quarter_view(house: Warehouse, name: str) -> None:
    """Register the latest-quarter report of a warehouse or built database as a live view."""
    register_live_view(
        house,
        name,
        lambda current_house: _build_report_sql(
            partial(table_sql, current_house), is_built_database(current_house)
        ),
    )


def merge_into_summary(house: Warehouse, sales: DataFrame, up_to: int) -> None:
    """Merge sales with ids above the high-water mark and up to `up_to` into the stored summary."""
    high_water_mark = house.mark(HIGH_WATER_MARK)
    if high_water_mark is not None:
        if up_to <= high_water_mark:
            return
        sales = sales.filter(F.col("sale_id") > high_water_mark)
    batch = _to_summary_rows(sales.filter(F.col("sale_id") <= up_to))
    change = upsert_totals(
        house, SUMMARY, batch, SUMMARY_KEY, _merge_aggregates(), period="quarter_start"
    )
    house.publish({SUMMARY: change}, marks={HIGH_WATER_MARK: up_to})


def _recompute_changed_quarters(house: Warehouse, versions: TableVersions) -> None:
    """Recompute the quarters with changed sales at or below the high-water mark."""
    changes = {}
    if (
        not versions.are_equal
        and (high_water_mark := house.mark(HIGH_WATER_MARK)) is not None
    ):
        is_merged = F.col("sale_id") <= high_water_mark
        quarters = None
        summary_rows = _to_summary_rows(versions.now("fuel_sales").filter(is_merged))
        if not versions.is_first:
            changed_rows = _to_summary_rows(
                versions.changed("fuel_sales").filter(is_merged)
            )
            quarters = [
                row[0]
                for row in changed_rows.select("quarter_start").distinct().collect()
            ]
            summary_rows = summary_rows.filter(F.col("quarter_start").isin(quarters))
        aggregates = (expr.alias(name) for name, expr in _merge_aggregates().items())
        changes[SUMMARY] = Replace(
            summary_rows.groupBy(SUMMARY_KEY).agg(*aggregates), only=quarters
        )
    house.publish(changes, marks=versions.marks)


def _merge_aggregates() -> dict[str, Column]:
    return {
        "sale_count": F.sum("sale_count"),
        "total_litres": sum_litres("total_litres"),
        "total_revenue": sum_money("total_revenue"),
        "last_sale_at": F.max("last_sale_at"),
    }


def _to_summary_rows(sales: DataFrame) -> DataFrame:
    """Project each sale to the summary schema, with a `sale_count` of 1."""
    return sales.select(
        quarter_start("sale_timestamp").alias("quarter_start"),
        "station_id",
        "fuel_type_name",
        F.lit(1).cast("bigint").alias("sale_count"),
        F.col("quantity_l").cast(LITRES).alias("total_litres"),
        sale_total().cast(MONEY).alias("total_revenue"),
        F.col("sale_timestamp").alias("last_sale_at"),
    )


def quarterly_summary_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update `quarterly_summary` with the sales booked since its last refresh.

    New sales are merged in `batches` steps in ascending `sale_id` order, each of which advances
    the high-water mark. A late-arriving sale updates its own quarter; other quarters are not
    rewritten. Quarters whose merged sales have since been corrected or deleted are recomputed.
    """
    require_positive("batches", batches)
    house = open_warehouse(spark, data_dir, out_dir)
    versions = TableVersions(
        house, INCLUDED_FILES, {"fuel_sales": STORED_SCHEMAS["fuel_sales"]}
    )
    _recompute_changed_quarters(house, versions)
    sales = versions.now("fuel_sales")
    if (high_water_mark := house.mark(HIGH_WATER_MARK)) is not None:
        sales = sales.filter(F.col("sale_id") > high_water_mark)
    percentiles = [(batch + 1) / batches for batch in range(batches)]
    batch_bounds, max_sale_id = sales.agg(
        F.percentile_approx("sale_id", percentiles, 100), F.max("sale_id")
    ).first()
    if max_sale_id is not None:
        for up_to in [*batch_bounds[:-1], max_sale_id]:
            merge_into_summary(house, sales, min(up_to, max_sale_id))
    return house.read_or_empty(SUMMARY, _to_summary_rows(sales).schema)


def with_sale_region(sales: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the outlet's `region_name` to each sale, dropping sales without a region."""
    regions = outlets.select("outlet_id", "region_name").dropna()
    return lookup(sales, regions, {"outlet_id": "station_id"}, "inner")


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loyalty customers per region and quarter, with 'ALL' for the totals.

    Builds one HyperLogLog sketch per group. Totals merge the sketches, so sales are scanned once
    and a customer who appears in several groups is counted once.
    """
    sales, outlets = read_tables(spark, data_dir, "fuel_sales", "outlets")
    sketches = (
        with_sale_region(sales.dropna(subset="customer_id"), outlets)
        .groupBy("region_name", quarter_start("sale_timestamp").alias("quarter"))
        .agg(
            F.count("*").alias("sales"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    totals = sketches.cube("region_name", "quarter").agg(
        F.sum("sales").alias("sale_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_customers"),
    )
    labelled = totals.withColumn("quarter", quarter_label("quarter")).fillna("ALL")
    return labelled.withColumnRenamed("quarter", "sale_quarter")


def approx_fill_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of litres per sale for each region and fuel."""
    percentiles = {"p50_l": 0.5, "p90_l": 0.9, "p99_l": 0.99}
    quantiles = F.percentile_approx(
        "quantity_l", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_sale_region(*read_tables(spark, data_dir, "fuel_sales", "outlets"))
        .groupBy("region_name", "fuel_type_name")
        .agg(
            F.count("*").alias("sale_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )
