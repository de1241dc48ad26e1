"""Load suppliers, delivery headers and line items from delivery notes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.operators.lookup import flag_key_exists, lookup
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.outcomes import (
    INSERTED,
    outcome_from_checks,
    outcome_is,
    reject_duplicates,
    reject_where,
)
from tallyhouse.operators.reshape import unnest
from tallyhouse.operators.rules import passes_rules
from tallyhouse.plans.entities import Entity
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import with_fuel, with_station
from tallyhouse.plans.loading import Load, to_quarantine_entries
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Append, open_warehouse

# Used when a supplier's country is missing.
DEFAULT_COUNTRY = "Georgia"
WAYBILL_KEY = ["reference_no"]
ITEM_COLUMNS = ["delivery_id", "fuel", "quantity_l", "unit_cost"]


def _extract_suppliers(notes: DataFrame) -> DataFrame:
    suppliers = notes.select(
        F.lower("supplier_name").alias("supplier_key"),
        "note_id",
        "supplier_name",
        F.col("supplier_phone").alias("contact_phone"),
        F.col("supplier_email").alias("contact_email"),
        F.col("supplier_country").alias("country"),
    )
    return apply_defaults(suppliers, country=DEFAULT_COUNTRY)


SUPPLIERS = Entity(
    "suppliers",
    _extract_suppliers,
    keys=["supplier_key"],
    order=["note_id"],
    rules=rules.SUPPLIER_RULES,
    id_column="supplier_id",
)


def supplier_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `suppliers` from delivery notes, keeping the first valid record per supplier name."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    suppliers = SUPPLIERS.load(warehouse, "supplier_load", warehouse.read("deliveries"))
    detail_columns = [
        "note_id",
        "supplier_name",
        "contact_phone",
        "contact_email",
        "country",
    ]
    return suppliers.select("supplier_key", "supplier_id", *detail_columns)


def validate_delivery_notes(notes: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `station_id` and `outcome`, accepting only the first valid note per waybill."""
    outcome = outcome_from_checks(
        INSERTED,
        unknown_station=F.isnull("station_id"),
        invalid=~passes_rules(rules.DELIVERY_RULES),
    )
    validated = with_station(notes, outlets).withColumn("outcome", outcome)
    return reject_duplicates(validated, WAYBILL_KEY, ["note_id"], "duplicate")


def validate_delivery_lines(notes: DataFrame, outlets: DataFrame) -> DataFrame:
    """Explode notes into lines with an `outcome`, accepting the first valid line per note and fuel."""
    outcome = outcome_from_checks(
        INSERTED,
        unknown_fuel=F.isnull("catalogue_name"),
        invalid=~passes_rules(rules.DELIVERY_LINE_RULES),
    )
    lines = with_fuel(unnest(notes, "fuel_lines", "line_no"), outlets)
    validated = lines.withColumn("outcome", outcome)
    return reject_duplicates(validated, ["note_id", "fuel"], ["line_no"], "duplicate")


def delivery_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivery notes into `delivery_headers` and `delivery_items` atomically.

    Returns every note with its outcome and the count, litres and cost of its loaded lines.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "delivery_load")
    outlets = warehouse.read("outlets")
    existing = warehouse.read_or_empty(
        "delivery_headers", "delivery_id bigint, reference_no string"
    )
    is_inserted = outcome_is(INSERTED)

    notes = validate_delivery_notes(
        load.pending(warehouse.read("deliveries"), "note_id"), outlets
    )
    notes = flag_key_exists(notes, existing, "_is_booked", WAYBILL_KEY)
    notes = assign_ids(
        reject_where(notes, F.col("_is_booked"), "duplicate"),
        {"delivery_id": max_id(existing, "delivery_id")},
        ["note_id"],
        where=is_inserted,
    )
    accepted = notes.filter(is_inserted)
    lines = stage(
        validate_delivery_lines(
            accepted.select("note_id", "delivery_id", "fuel_lines"), outlets
        )
    )
    items = lines.filter(is_inserted).select("note_id", *ITEM_COLUMNS)

    totals = items.groupBy("note_id").agg(
        F.count("*").cast("int").alias("item_count"),
        F.sum("quantity_l").cast("decimal(18,2)").alias("total_litres"),
        sum_money(F.col("quantity_l") * F.col("unit_cost")).alias("total_cost"),
    )
    report = lookup(notes.select("note_id", "station_id", "outcome"), totals, "note_id")
    headers = accepted.select(
        "delivery_id",
        "note_id",
        "station_id",
        "supplier_name",
        "delivery_date",
        "reference_no",
    )
    load.publish(
        {
            "delivery_headers": Append(headers),
            "delivery_items": Append(items.drop("note_id")),
        },
        log=apply_defaults(report, item_count=0, total_litres=0, total_cost=0),
        refused=[
            to_quarantine_entries(
                notes.filter(~is_inserted),
                "delivery_headers",
                "note_id",
                rules.DELIVERY_RULES,
            ),
            to_quarantine_entries(
                lines.filter(~is_inserted),
                "delivery_items",
                "note_id",
                rules.DELIVERY_LINE_RULES,
            ),
        ],
    )
    return load.log()
