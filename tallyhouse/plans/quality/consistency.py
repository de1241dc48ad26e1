"""Audits for issues that constraints miss, such as duplicate sales or customers and overlapping rentals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.text import blank_to_null
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ordered import max_before, apply_window_functions
from tallyhouse.operators.reshape import union_with_source, unnest
from tallyhouse.operators.rules import find_duplicate_keys
from tallyhouse.plans.fuel.network import (
    TANK_KEY,
    read_current_tanks,
    fuel_key,
    sale_total,
    with_station,
)
from tallyhouse.sources.warehouse import Warehouse, read_table, read_tables

# Sales that match on all of these columns are duplicates.
SALE_FACT_COLUMNS = [
    "station_id",
    "fuel_type_name",
    "employee_id",
    "customer_id",
    "sale_timestamp",
    "quantity_l",
    "price_per_litre",
    "payment_method",
]
_MAX_LONG = 2**63 - 1


def unstocked_fuel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuels that were priced, delivered or sold at a station with no tank for them."""
    warehouse = Warehouse(spark, data_dir)
    outlets = warehouse.read("outlets")

    def count_records(
        df: DataFrame, station_key: Column, id_column: str, count_expr: Column
    ) -> DataFrame:
        aggregates = count_expr.alias("record_count"), F.min(id_column).alias(
            "first_record_id"
        )
        return df.groupBy(station_key, fuel_key()).agg(*aggregates).dropna()

    def count_feed_records(feed: DataFrame, id_column: str) -> DataFrame:
        name_key = F.lower("station_name").alias("station_name")
        counts = with_station(
            count_records(feed, name_key, id_column, F.count_distinct(id_column)),
            outlets,
        )
        return counts.select(*TANK_KEY, "record_count", "first_record_id").dropna()

    sale_counts = count_records(
        warehouse.read("fuel_sales"), F.col("station_id"), "sale_id", F.count("*")
    )
    counts_by_source = {
        "fuel_prices": count_feed_records(warehouse.read("fuel_prices"), "notice_id"),
        "deliveries": count_feed_records(
            unnest(warehouse.read("deliveries"), "fuel_lines", "line_no"), "note_id"
        ),
        "fuel_sales": lookup(sale_counts, outlets, {"outlet_id": "station_id"}, "semi"),
    }
    tanks = read_current_tanks(warehouse).select(*TANK_KEY)
    return lookup(
        union_with_source("source_table", counts_by_source), tanks, TANK_KEY, "anti"
    )


def duplicate_sale_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that duplicate an earlier sale under a new id, and report the excess revenue."""
    sales = read_table(spark, data_dir, "fuel_sales").select(
        "sale_id", *SALE_FACT_COLUMNS
    )
    join_key = F.struct(*SALE_FACT_COLUMNS)
    duplicate_groups = (
        sales.groupBy(*SALE_FACT_COLUMNS)
        .agg(F.min("sale_id").alias("original_sale_id"), F.count("*").alias("bookings"))
        .filter(F.col("bookings") > 1)
        .select(join_key.alias("facts"), "original_sale_id")
    )
    return (
        lookup(sales, duplicate_groups, {"facts": join_key}, "inner")
        .filter(F.col("sale_id") > F.col("original_sale_id"))
        .select(
            "sale_id",
            "original_sale_id",
            "station_id",
            sale_total().alias("excess_amount"),
        )
    )


def rental_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals with payment or inventory discrepancies.

    Flags rentals that are unpaid, charged twice, paid by another customer or overlap an earlier
    rental of the same copy.
    """
    rentals, payments = read_tables(spark, data_dir, "rentals", "payments")
    payment_summary = payments.groupBy("rental_id").agg(
        F.count("*").alias("payment_count"),
        sum_money("amount").alias("paid_amount"),
        F.count_distinct("amount", "payment_date").alias("distinct_charges"),
        F.min("customer_id").alias("lowest_payer"),
        F.max("customer_id").alias("highest_payer"),
    )
    return_micros = F.coalesce(F.unix_micros("return_date"), F.lit(_MAX_LONG))
    rental_periods = apply_window_functions(
        rentals.select(
            "rental_id", "inventory_id", "customer_id", "rental_date", "return_date"
        ),
        ["inventory_id"],
        ["rental_date", "rental_id"],
        out_until=max_before(return_micros),
    )
    renter_id = F.col("customer_id")
    checks = {
        "unpaid": F.col("payment_count") == 0,
        "other_payer": (F.col("lowest_payer") != renter_id)
        | (F.col("highest_payer") != renter_id),
        "double_charge": F.col("distinct_charges") < F.col("payment_count"),
        "copy_still_out": F.col("out_until") > F.unix_micros("rental_date"),
    }
    finding = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        apply_defaults(
            rental_periods.join(payment_summary, "rental_id", "left"),
            payment_count=0,
            paid_amount=0,
        )
        .select("rental_id", finding.alias("finding"), "payment_count", "paid_amount")
        .dropna(subset="finding")
    )


def duplicate_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer profiles that are transitively linked by a shared email or phone.

    Profiles sharing a contact are linked to the first such profile rather than pairwise, so even
    a placeholder address shared by millions adds only one edge per profile.
    """
    patrons = read_table(spark, data_dir, "patrons")
    contact_values = F.array(blank_to_null(F.lower("email")), blank_to_null("phone"))
    contacts = patrons.select(
        "customer_id", F.posexplode(contact_values).alias("kind", "value")
    ).dropna()
    edges = find_duplicate_keys(contacts, "customer_id", ["kind", "value"])
    components = connected_components(edges.select("record_id", "first_record_id"))
    cluster_sizes = components.groupBy("root").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = lookup(
        patrons.select("customer_id"), components, {"node": "customer_id"}
    ).select("customer_id", F.coalesce("root", "customer_id").alias("cluster_id"))
    return lookup(members, cluster_sizes, {"root": "cluster_id"}).fillna(
        1, "cluster_size"
    )
