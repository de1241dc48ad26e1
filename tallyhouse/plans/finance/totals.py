"""Incrementally maintained revenue totals for the fuel and rental businesses.

The totals track which source files they include. A refresh compares those with the current files,
adds the current contribution of the changed rows and subtracts their previous contribution. The
result is therefore independent of which job wrote the data, whether it inserted, updated or
deleted rows, and how often it was replayed. A full recompute is cheaper only when the files
holding most of the rows have been rewritten.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY, from_cents, sum_money
from tallyhouse.functions.dates import quarter_start
from tallyhouse.operators.lookup import lookup, filter_to_matching_keys
from tallyhouse.operators.reshape import union_with_source, union_all
from tallyhouse.plans.fuel.booking import book_till_sales
from tallyhouse.plans.fuel.corrections import merge_corrections
from tallyhouse.plans.fuel.network import sale_total
from tallyhouse.plans.rental import customers, loans, tagging
from tallyhouse.plans.rental.links import explode_categories
from tallyhouse.plans.stages import run_stages
from tallyhouse.plans.summaries import TableVersions, upsert_totals, compute_net_changes
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

OPENING_TOTALS = "opening_revenue_totals"
FINISHED_STAGES = "revenue_totals_upkeep.finished_stages"
TOTALS_KEY = ["quarter_start", "outlet_id", "product"]

# For each business, the source columns that its totals depend on.
SOURCES = {
    "fuel": {
        "fuel_sales": """station_id bigint, fuel_type_name string, sale_timestamp timestamp,
            quantity_l decimal(8,3), price_per_litre decimal(6,3)"""
    },
    "rental": {
        "payments": "rental_id bigint, amount decimal(5,2), payment_date timestamp",
        "rentals": "rental_id bigint, inventory_id bigint",
        "inventory": "inventory_id bigint, film_id bigint, store_id bigint",
        "films": "film_id bigint, categories array<string>",
        "film_category": "film_id bigint, category string",
    },
}
JOBS = {
    "sales": lambda house: book_till_sales(house, house.read("app_requests")),
    "corrections": merge_corrections,
    "categories": tagging.load_categories,
    "erasures": customers.erase_histories,
    "checkouts": loans.check_out,
}


def _signed_sums(amount: Column) -> list[Column]:
    """Return `count` and `cents` aggregates weighted by `sign`.

    Amounts are summed as integer cents because summing wide decimals is much slower.
    """
    cents = F.col("sign") * (amount * 100).cast("bigint")
    return [F.sum("sign").alias("count"), F.sum(cents).alias("cents")]


def _aggregate_fuel_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(
        quarter_start("sale_timestamp").alias("quarter_start"),
        F.col("station_id").alias("outlet_id"),
        F.lower("fuel_type_name").alias("product"),
    ).agg(*_signed_sums(sale_total()))


def _fuel_afresh(versions: TableVersions) -> DataFrame:
    return _aggregate_fuel_totals(
        versions.now("fuel_sales").withColumn("sign", F.lit(1))
    )


def _compute_fuel_delta(versions: TableVersions, scratch: Scratch) -> DataFrame:
    return _aggregate_fuel_totals(versions.exchanged_rows("fuel_sales"))


def _read_category_links(
    read_table: Callable[[str], DataFrame], sign: int = 1
) -> DataFrame:
    """Return the distinct film-category pairs from `films.categories` and `film_category`."""
    links = (
        read_table("films")
        .select("film_id", explode_categories())
        .union(read_table("film_category"))
    )
    return links.distinct().withColumn("sign", F.lit(sign))


def _join_along_path(
    rows: DataFrame, read_table: Callable[[str], DataFrame], **path: str
) -> DataFrame:
    """Inner join each table in `path` in order; `path` maps table names to join keys."""
    for table, join_key in path.items():
        rows = lookup(rows, read_table(table), join_key, "inner")
    return rows


def _allocate_to_categories(payments: DataFrame, links: DataFrame) -> DataFrame:
    """Pre-aggregate signed payments per film, then attribute them through signed category links."""
    quarter = quarter_start("payment_date").alias("quarter_start")
    per_film = payments.groupBy(quarter, "store_id", "film_id").agg(
        *_signed_sums(F.col("amount"))
    )
    return lookup(per_film, links, "film_id", "inner").select(
        "quarter_start",
        F.col("store_id").alias("outlet_id"),
        F.col("category").alias("product"),
        *((F.col("sign") * F.col(name)).alias(name) for name in ("count", "cents")),
    )


def _aggregate_rental_totals(*partial_totals: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("count", "cents"))
    return union_all(partial_totals).groupBy(TOTALS_KEY).agg(*sums)


def _rental_afresh(versions: TableVersions) -> DataFrame:
    payments = versions.now("payments").withColumn("sign", F.lit(1))
    film_payments = _join_along_path(
        payments, versions.now, rentals="rental_id", inventory="inventory_id"
    )
    return _aggregate_rental_totals(
        _allocate_to_categories(film_payments, _read_category_links(versions.now))
    )


def _compute_rental_delta(versions: TableVersions, scratch: Scratch) -> DataFrame:
    """Compute the totals delta over the join of payments, rentals, inventory and category links.

    Each table's changed rows are joined to the previous version of the tables before it and the
    current version of those after it, so the terms sum to the full delta. Unchanged tables add
    no work.
    """
    read_current = versions.now
    read_previous = versions.then

    def stage_net_changes(signed_rows: DataFrame, *tables: str) -> DataFrame:
        # Stage the delta so that Spark knows when it is small and only scans the other tables.
        return (
            scratch.stage(compute_net_changes(signed_rows))
            if versions.differ_in(*tables)
            else signed_rows.limit(0)
        )

    payments_delta, rentals_delta, inventory_delta = (
        stage_net_changes(versions.exchanged_rows(table), table)
        for table in ("payments", "rentals", "inventory")
    )
    links_delta = stage_net_changes(
        _read_category_links(read_current).union(
            _read_category_links(read_previous, -1)
        ),
        "films",
        "film_category",
    )

    rental_payments_delta = _join_along_path(
        payments_delta, read_current, rentals="rental_id"
    ).unionByName(_join_along_path(rentals_delta, read_previous, payments="rental_id"))
    film_payments_delta = _join_along_path(
        rental_payments_delta, read_current, inventory="inventory_id"
    ).unionByName(
        _join_along_path(
            inventory_delta, read_previous, rentals="inventory_id", payments="rental_id"
        )
    )
    relinked_inventory = filter_to_matching_keys(
        links_delta, read_previous("inventory"), ["film_id"]
    ).withColumn("sign", F.lit(1))
    previous_payments = _join_along_path(
        relinked_inventory, read_previous, rentals="inventory_id", payments="rental_id"
    )
    return _aggregate_rental_totals(
        _allocate_to_categories(
            film_payments_delta, _read_category_links(read_current)
        ),
        _allocate_to_categories(previous_payments, links_delta),
    )


def _cents_to_revenue(totals: DataFrame) -> DataFrame:
    """Drop all-zero totals and convert `cents` to `revenue`."""
    revenue = from_cents(F.coalesce("cents", F.lit(0))).alias("revenue")
    is_nonzero = (F.col("count") != 0) | (F.col("cents") != 0)
    return totals.filter(is_nonzero).select(*TOTALS_KEY, "count", revenue)


def refresh_totals(house: Warehouse) -> None:
    """Refresh `fuel_revenue_totals` and `rental_revenue_totals` if they are stale."""
    merge_aggregates = {"count": F.sum("count"), "revenue": sum_money("revenue")}
    for business, recompute, compute_delta in (
        ("fuel", _fuel_afresh, _compute_fuel_delta),
        ("rental", _rental_afresh, _compute_rental_delta),
    ):
        table = f"{business}_revenue_totals"
        versions = TableVersions(house, f"{table}.included_files", SOURCES[business])
        if versions.are_equal:
            continue
        with Scratch(house.spark) as scratch:
            if versions.is_first or versions.are_mostly_rewritten():
                change = Replace(
                    _cents_to_revenue(recompute(versions)), "quarter_start"
                )
            else:
                delta = scratch.stage(
                    _cents_to_revenue(compute_delta(versions, scratch))
                )
                merged = upsert_totals(
                    house, table, delta, TOTALS_KEY, merge_aggregates, "quarter_start"
                )
                change = Replace(
                    merged.rows.filter(F.col("count") > 0), only=merged.only
                )
            house.publish({table: change}, marks=versions.marks)


def read_totals(house: Warehouse) -> DataFrame:
    """Read the stored totals of both businesses."""
    return union_with_source(
        "business", {name: house.read(f"{name}_revenue_totals") for name in SOURCES}
    )


def _init_opening_totals(house: Warehouse) -> None:
    refresh_totals(house)
    if not house.holds(OPENING_TOTALS):
        house.publish({OPENING_TOTALS: Replace(read_totals(house))})


def _run_and_refresh(job: Callable[[Warehouse], object], house: Warehouse) -> None:
    job(house)
    refresh_totals(house)


def revenue_totals_upkeep(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the sale, correction, category, erasure and checkout jobs, maintaining revenue totals.

    Totals per quarter, outlet and fuel or film category are updated in the same commit as their
    source rows, and are deleted once they have no sales or payments left. A restart resumes at
    the first unfinished job. Returns the opening and current values of each total.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    stages = {name: partial(_run_and_refresh, job) for name, job in JOBS.items()}
    run_stages(house, FINISHED_STAGES, {"opening": _init_opening_totals} | stages)
    snapshots = union_with_source(
        "side", {"before": house.read(OPENING_TOTALS), "after": read_totals(house)}
    )

    def build_side_aggregates(side: str) -> list:
        count, revenue = (
            F.when(F.col("side") == side, F.col(name)) for name in ("count", "revenue")
        )
        # Each side has at most one row per key, so max() simply selects its value.
        return [
            F.coalesce(F.max(count), F.lit(0)).alias(f"count_{side}"),
            F.coalesce(F.max(revenue), F.lit(0)).cast(MONEY).alias(f"revenue_{side}"),
        ]

    return snapshots.groupBy("business", *TOTALS_KEY).agg(
        *build_side_aggregates("before"), *build_side_aggregates("after")
    )
