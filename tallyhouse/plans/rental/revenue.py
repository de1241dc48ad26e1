"""Rental revenue by store, employee and film category.

All payments are counted as recorded, including refunds and duplicate charges.
"""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_distinct_values
from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.dates import (
    is_in_quarter,
    utc_midnight,
    parse_date,
    quarter_start,
    utc_date,
)
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.rental.links import (
    explode_categories,
    read_films_with_categories,
    with_rental_inventory_column,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.views import register_live_view, table_sql
from tallyhouse.sources.warehouse import Warehouse, read_tables

_QUARTER_VIEW_SQL = """
WITH per_film AS (
    SELECT film_id, sum(amount) AS amount
    FROM {payments} JOIN {rentals} USING (rental_id) JOIN {inventory} USING (inventory_id)
    WHERE payment_date >= timestamp_seconds(unix_date({first_day}) * 86400L)
      AND payment_date < timestamp_seconds(unix_date(add_months({first_day}, 3)) * 86400L)
    GROUP BY film_id
),
links AS (SELECT DISTINCT film_id, lower(name) AS category FROM ({links}) WHERE name IS NOT NULL)
SELECT category, CAST(coalesce(sum(amount), 0) AS decimal(18,2)) AS total_sales_revenue
FROM per_film JOIN links USING (film_id)
GROUP BY category
ORDER BY total_sales_revenue DESC, category
"""


def store_revenue_since(
    spark: SparkSession, data_dir: str, since: date | str = "2017-04-01"
) -> DataFrame:
    """Return revenue per store since a date, attributed to the store that owns the rented copy."""
    start = utc_midnight(since)
    payments, rentals, inventory, outlets = read_tables(
        spark, data_dir, "payments", "rentals", "inventory", "outlets"
    )
    # Pre-aggregating on each join key needs no extra shuffle and leaves one row per key to join.
    subtotal = sum_money("amount").alias("amount")
    revenue = (
        payments.filter(F.col("payment_date") >= start)
        .groupBy("rental_id")
        .agg(subtotal)
        .join(rentals, "rental_id")
        .groupBy("inventory_id")
        .agg(subtotal)
        .join(inventory, "inventory_id")
        .groupBy("store_id")
        .agg(subtotal.alias("revenue"))
    )
    address = F.concat_ws(", ", "address", blank_to_null(F.trim("address2")))
    stores = outlets.select(
        F.col("outlet_id").alias("store_id"), address.alias("full_address")
    )
    return stores.join(revenue, "store_id").orderBy(F.desc("revenue"), "store_id")


def top_staff_with_last_store(
    spark: SparkSession, data_dir: str, year: int = 2017, top: int = 3
) -> DataFrame:
    """Return the top employees by revenue in a year, with the store of their last payment that year.

    Ties on the last payment timestamp are broken by the lowest store id. Employees whose last
    payments match no store are excluded.
    """
    start = utc_midnight(date(year, 1, 1))
    end = utc_midnight(date(year + 1, 1, 1))
    payments, staff, rentals, inventory = read_tables(
        spark, data_dir, "payments", "staff", "rentals", "inventory"
    )
    payments_in_year = payments.filter(
        (F.col("payment_date") >= start) & (F.col("payment_date") < end)
    )
    totals = payments_in_year.groupBy("staff_id").agg(
        sum_money("amount").alias("total_revenue"),
        F.max("payment_date").alias("payment_date"),
    )
    last_payments = lookup(
        payments_in_year, totals, ["staff_id", "payment_date"], "inner"
    )
    last_stores = (
        with_rental_inventory_column(last_payments, rentals, inventory, "store_id")
        .groupBy("staff_id", "total_revenue")
        .agg(F.min("store_id").alias("last_store_id"))
    )
    return (
        staff.select("staff_id", "first_name", "last_name")
        .join(last_stores, "staff_id")
        .orderBy(F.desc("total_revenue"), "staff_id")
        .limit(top)
    )


def category_revenue_by_quarter(warehouse: Warehouse, payments: DataFrame) -> DataFrame:
    """Aggregate payments by quarter and category, counting each in all of its film's categories.

    Payments are pre-aggregated per film before the join fans them out to categories.
    """
    film_totals = (
        with_rental_inventory_column(
            payments, warehouse.read("rentals"), warehouse.read("inventory"), "film_id"
        )
        .groupBy("film_id", quarter_start("payment_date").alias("quarter_start"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    return aggregate_by_category(warehouse, film_totals)


def aggregate_by_category(warehouse: Warehouse, film_totals: DataFrame) -> DataFrame:
    """Roll up each film's quarterly `payments` and `amount` to all of its categories."""
    return (
        film_totals.join(
            read_films_with_categories(warehouse).select(
                "film_id", explode_categories()
            ),
            "film_id",
        )
        .groupBy("quarter_start", "category")
        .agg(
            F.sum("payments").alias("payment_count"),
            sum_money("amount").alias("total_sales_revenue"),
        )
    )


def current_quarter_category_revenue(
    spark: SparkSession, data_dir: str, today: date | str | None = "2017-05-15"
) -> DataFrame:
    """Return revenue per film category for the full calendar quarter containing `today`.

    If `today` is None, the current UTC date is used. See `create_current_quarter_view` for the
    equivalent view.
    """
    day = utc_date(F.current_timestamp()) if today is None else F.lit(parse_date(today))
    warehouse = Warehouse(spark, data_dir)
    payments = warehouse.read("payments").filter(is_in_quarter("payment_date", day))
    return (
        category_revenue_by_quarter(warehouse, payments)
        .select("category", "total_sales_revenue")
        .orderBy(F.desc("total_sales_revenue"), "category")
    )


def create_current_quarter_view(
    spark: SparkSession,
    data_dir: str,
    name: str = "category_revenue_this_quarter",
    today: date | str | None = None,
) -> None:
    """Register a live view of the current quarter's revenue; `today` defaults to the query date."""
    if today is None:
        day = "date_from_unix_date(int(unix_seconds(current_timestamp()) div 86400))"
    else:
        day = f"DATE '{parse_date(today)}'"

    def build_query(warehouse: Warehouse) -> str:
        tables = {
            name: table_sql(warehouse, name)
            for name in ("payments", "rentals", "inventory")
        }
        category_queries = [
            f"SELECT film_id, explode(categories) AS name FROM {table_sql(warehouse, 'films')}"
        ]
        if warehouse.holds("film_category"):
            category_queries.append(
                f"SELECT film_id, category FROM {table_sql(warehouse, 'film_category')}"
            )
        first_day = f"trunc({day}, 'quarter')"
        return _QUARTER_VIEW_SQL.format(
            **tables, links=" UNION ALL ".join(category_queries), first_day=first_day
        )

    register_live_view(Warehouse(spark, data_dir), name, build_query)


def category_revenue_for_dates(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date | str] = (
        "2017-01-01",
        "2017-05-01",
        "2017-12-31",
        "2020-01-01",
    ),
) -> DataFrame:
    """Return revenue per film category for the quarter of each date, scanning payments once.

    A quarter without payments produces no rows. A null or malformed date raises `ValueError`.
    """
    days = sorted({parse_date(day) for day in require_distinct_values("dates", dates)})
    warehouse = Warehouse(spark, data_dir)
    quarter_filter = reduce(
        operator.or_, (is_in_quarter("payment_date", F.lit(day)) for day in days)
    )
    requested_dates = create_literal_df(spark, [(day,) for day in days], "on_date date")
    return (
        category_revenue_by_quarter(
            warehouse, warehouse.read("payments").filter(quarter_filter)
        )
        .join(requested_dates, F.col("quarter_start") == F.trunc("on_date", "quarter"))
        .select("on_date", "category", "total_sales_revenue")
        .orderBy("on_date", F.desc("total_sales_revenue"), "category")
    )
