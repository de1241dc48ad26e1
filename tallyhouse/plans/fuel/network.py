"""Station, fuel and tank lookups for feeds and sales. Names are matched lowercased and untrimmed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.changes import apply_defaults, insert_if_absent
from tallyhouse.operators.dedupe import first_per_key, most_common_spellings
from tallyhouse.operators.lookup import inline_if_small, lookup, resolve_id
from tallyhouse.operators.reshape import unnest
from tallyhouse.sources.warehouse import Warehouse

TANK_KEY = ["station_id", "fuel"]


def is_built_database(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has the normalised schema, where sales reference fuels by id."""
    return warehouse.holds("fuel_types")


def fuel_key() -> Column:
    """Return the `fuel` join key: the lowercased `fuel_type_name`."""
    return F.lower("fuel_type_name").alias("fuel")


def sale_total() -> Column:
    """Return the sale amount: quantity times price, rounded to cents."""
    return F.round(F.col("quantity_l") * F.col("price_per_litre"), 2).cast(
        "decimal(10,2)"
    )


def with_station(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `station_id`: the lowest `outlet_id` matching `station_name`, or null if unmatched."""
    return resolve_id(
        df, outlets, "outlet_id", lowercase_columns("station_name"), into="station_id"
    )


def with_region(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `known_region`: the outlets' most common spelling of `region_name`, or null if unmatched."""
    regions = most_common_spellings(outlets, "region_name", "region", "known_region")
    return lookup(df, inline_if_small(regions), {"region": F.lower("region_name")})


def build_fuel_catalogue(outlets: DataFrame) -> DataFrame:
    """Return each distinct tank `fuel` with its most common spelling as `catalogue_name`."""
    fuel_names = F.explode("tanks.fuel_type_name")
    return inline_if_small(
        most_common_spellings(outlets, fuel_names, "fuel", "catalogue_name")
    )


def with_fuel(df: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `fuel` and its `catalogue_name`, which is null for a fuel that no tank holds."""
    return lookup(df.select("*", fuel_key()), build_fuel_catalogue(outlets), "fuel")


def unknown_name_checks() -> dict[str, Column]:
    """Return the rejection conditions for rows left unmatched by `with_station` or `with_fuel`."""
    return {
        "unknown_station": F.isnull("station_id"),
        "unknown_fuel": F.isnull("catalogue_name"),
    }


def explode_tanks(outlets: DataFrame) -> DataFrame:
    """Explode the outlets' `tanks` arrays into rows with `station_id`, `tank_no` and `fuel`."""
    stations = outlets.select(F.col("outlet_id").alias("station_id"), "tanks")
    return apply_defaults(unnest(stations, "tanks", "tank_no"), stock_l=0).select(
        "*", fuel_key()
    )


def extract_tanks(outlets: DataFrame) -> DataFrame:
    """Return the first listed tank per outlet and fuel, with its capacity and opening `stock_l`."""
    tanks = explode_tanks(outlets).dropna(subset="fuel").drop("fuel_type_name")
    deduplicated = first_per_key(tanks, TANK_KEY, ["tank_no"])
    return deduplicated.select(*TANK_KEY, "tank_capacity_l", "stock_l")


def read_current_tanks(warehouse: Warehouse) -> DataFrame:
    """Read the tanks listed in `outlets` together with any loaded into `station_tanks`."""
    outlet_tanks = extract_tanks(warehouse.read("outlets"))
    if not warehouse.holds("station_tanks"):
        return outlet_tanks
    existing = warehouse.read("station_tanks").select(outlet_tanks.columns)
    return existing.union(insert_if_absent(existing, outlet_tanks, TANK_KEY))


def get_delivered_lines(notes: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return positive-quantity lines from notes with a delivery date and a known station.

    Notes that share a waybill are deduplicated before filtering, keeping the first.
    """
    waybill_key = F.struct(
        "reference_no", F.when(F.isnull("reference_no"), F.col("note_id"))
    )
    candidates = notes.select(
        waybill_key.alias("waybill"),
        "note_id",
        "station_name",
        "delivery_date",
        "fuel_lines",
    )
    deduplicated = first_per_key(candidates, ["waybill"], ["note_id"])
    valid_notes = with_station(deduplicated, outlets).dropna(
        subset=["station_id", "delivery_date"]
    )
    lines = unnest(valid_notes.drop("waybill", "station_name"), "fuel_lines", "line_no")
    return lines.filter(F.col("quantity_l") > 0).select("*", fuel_key())
