"""Build the fuel network database: twelve normalised tables linked by foreign keys.

Rows keep the id from their source extract or feed. Regions, fuels, roles and suppliers arrive
only as names and get surrogate keys in name order, so rebuilds are deterministic.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import apply_generated
from tallyhouse.operators.dedupe import (
    deduplicate_feed,
    first_per_key,
    most_common_spellings,
)
from tallyhouse.operators.lookup import flag_parent_exists, lookup
from tallyhouse.operators.numbering import assign_ids
from tallyhouse.operators.outcomes import (
    INSERTED,
    outcome_from_checks,
    outcome_is,
    reject_duplicates,
)
from tallyhouse.operators.rules import passes_rules, required
from tallyhouse.plans.databases import publish_database, require_dedicated_warehouse
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.booking import LAST_SALE_ID
from tallyhouse.plans.fuel.deliveries import (
    SUPPLIERS,
    validate_delivery_lines,
    validate_delivery_notes,
)
from tallyhouse.plans.fuel.network import (
    TANK_KEY,
    build_fuel_catalogue,
    sale_total,
    explode_tanks,
    with_fuel,
)
from tallyhouse.plans.fuel.prices import PRICE_KEY, validate_notices
from tallyhouse.plans.loading import to_quarantine_entries
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse, open_warehouse

SOURCES = ("outlets", "staff", "patrons", "fuel_prices", "deliveries", "fuel_sales")
# Columns per table, in dependency order. Parent tables list their id first and their name second.
TABLE_COLUMNS = {
    "regions": "region_id region_name",
    "fuel_types": "fuel_type_id fuel_type_name",
    "employee_roles": "role_id role_name",
    "suppliers": "supplier_id supplier_name contact_phone contact_email country",
    "stations": "station_id station_name address city region_id phone station_status opened_date",
    "customers": "customer_id first_name last_name phone email loyalty_card_number registered_at",
    "station_fuel": "station_id fuel_type_id tank_capacity_l stock_l",
    "fuel_prices": """notice_id station_id fuel_type_id regular_price discounted_price
        effective_from""",
    "employees": """employee_id first_name last_name role_id station_id hire_date phone email salary
        is_active""",
    "deliveries": "delivery_id station_id supplier_id delivery_date reference_no",
    "delivery_items": "delivery_id fuel_type_id quantity_l unit_cost",
    "fuel_sales": """sale_id station_id fuel_type_id employee_id customer_id sale_timestamp
        quantity_l price_per_litre total_amount payment_method""",
}
FOREIGN_KEYS = {
    "stations": {"region_id": "regions"},
    "station_fuel": {"station_id": "stations", "fuel_type_id": "fuel_types"},
    "fuel_prices": {"station_id": "stations", "fuel_type_id": "fuel_types"},
    "employees": {"station_id": "stations", "role_id": "employee_roles"},
    "deliveries": {"station_id": "stations", "supplier_id": "suppliers"},
    "delivery_items": {"delivery_id": "deliveries", "fuel_type_id": "fuel_types"},
    "fuel_sales": {
        "station_id": "stations",
        "fuel_type_id": "fuel_types",
        "employee_id": "employees",
        "customer_id": "customers",
    },
}
# Validation rules per table, applied in addition to the foreign key checks.
RULES = {
    "stations": required("station_name", "region_name"),
    "station_fuel": required("fuel"),
    "fuel_prices": rules.PRICE_RULES,
    "employees": required("role_name"),
    "deliveries": rules.DELIVERY_RULES,
    "delivery_items": rules.DELIVERY_LINE_RULES,
    "fuel_sales": [
        rule for rule in rules.SALE_RULES if "payment_method" not in rule.fields
    ],
}


def _columns(table: str) -> list[str]:
    return TABLE_COLUMNS[table].split()


def _filter_inserted(validated: DataFrame) -> DataFrame:
    return validated.filter(outcome_is(INSERTED)).drop("outcome")


def _validate_rows(df: DataFrame, table: str, **rejection_checks: Column) -> DataFrame:
    outcome = outcome_from_checks(
        INSERTED, **rejection_checks, invalid=~passes_rules(RULES[table])
    )
    return df.withColumn("outcome", outcome)


def _validate_staff(staff: DataFrame, stations: DataFrame) -> DataFrame:
    # Drop credentials first so that password hashes never reach the quarantine table.
    employees = staff.drop("username", "password_hash").withColumnsRenamed(
        {"staff_id": "employee_id", "outlet_id": "station_id"}
    )
    flagged = flag_parent_exists(employees, stations, "_has_station", "station_id")
    return _validate_rows(flagged, "employees", unknown_station=~F.col("_has_station"))


def _validate_sales(
    sales: DataFrame, stations: DataFrame, employees: DataFrame, customers: DataFrame
) -> DataFrame:
    flagged = flag_parent_exists(
        with_fuel(sales, stations), stations, "_has_station", "station_id"
    )
    flagged = flag_parent_exists(flagged, employees, "_has_employee", "employee_id")
    flagged = flag_parent_exists(
        flagged, customers, "_has_customer", "customer_id", spread_by="sale_id"
    )
    return _validate_rows(
        apply_generated(flagged, total_amount=sale_total()),
        "fuel_sales",
        unknown_station=~F.col("_has_station"),
        unknown_fuel=F.isnull("catalogue_name"),
        unknown_employee=~F.col("_has_employee"),
        unknown_customer=F.isnotnull("customer_id") & ~F.col("_has_customer"),
    )


def _validate_inputs(house: Warehouse) -> dict[str, DataFrame]:
    """Return all input rows with their `outcome`, for each table that requires validation."""
    outlets = house.read_input("outlets").withColumn("station_id", F.col("outlet_id"))
    outlets = _validate_rows(
        outlets, "stations", not_a_station=F.col("kind") != "station"
    )
    stations = _filter_inserted(outlets)
    staff = _validate_staff(house.read_input("staff"), stations)
    tanks = _validate_rows(explode_tanks(stations), "station_fuel")
    notices = validate_notices(
        deduplicate_feed(house.read_input("fuel_prices"), "notice_id"), stations
    )
    delivery_notes = deduplicate_feed(house.read_input("deliveries"), "note_id")
    to_stage = {
        "station_fuel": reject_duplicates(tanks, TANK_KEY, ["tank_no"], "duplicate"),
        "fuel_prices": reject_duplicates(notices, PRICE_KEY, ["notice_id"], "conflict"),
        "deliveries": validate_delivery_notes(delivery_notes, stations).withColumn(
            "delivery_id", F.col("note_id")
        ),
        "fuel_sales": _validate_sales(
            house.read_input("fuel_sales"),
            stations,
            _filter_inserted(staff),
            house.read_input("patrons"),
        ),
    }
    validated = run_concurrently(
        house.spark, {name: partial(stage, to_stage[name]) for name in to_stage}
    )
    valid_deliveries = _filter_inserted(validated["deliveries"]).select(
        "note_id", "delivery_id", "fuel_lines"
    )
    delivery_lines = stage(validate_delivery_lines(valid_deliveries, stations))
    return validated | {
        "stations": outlets,
        "employees": staff,
        "delivery_items": delivery_lines,
    }


def _build_lookup_tables(
    stations: DataFrame, employees: DataFrame, delivery_notes: DataFrame
) -> dict[str, DataFrame]:
    """Build lookup tables from names, each with a surrogate key and a lowercase `name_key`."""
    suppliers = SUPPLIERS.entries(delivery_notes).withColumnRenamed(
        "supplier_key", "name_key"
    )
    valid_first_order = [~passes_rules(rules.SUPPLIER_RULES), "note_id"]
    lookup_tables = {
        "regions": most_common_spellings(
            stations, "region_name", "name_key", "region_name"
        ),
        "fuel_types": build_fuel_catalogue(stations).toDF("name_key", "fuel_type_name"),
        "employee_roles": most_common_spellings(
            employees, "role_name", "name_key", "role_name"
        ),
        "suppliers": first_per_key(
            suppliers.dropna(subset="name_key"), ["name_key"], valid_first_order
        ),
    }
    assign_id_tasks = {
        table: partial(assign_ids, df, {_columns(table)[0]: 0}, ["name_key"])
        for table, df in lookup_tables.items()
    }
    return run_concurrently(stations.sparkSession, assign_id_tasks)


def _with_lookup_ids(
    table: str, df: DataFrame, lookup_tables: dict[str, DataFrame]
) -> DataFrame:
    """Add the table's foreign keys to `lookup_tables` by joining on the lowercase name."""
    for id_column, parent in FOREIGN_KEYS[table].items():
        if parent in lookup_tables:
            name_key = F.lower(_columns(parent)[1])
            df = lookup(
                df,
                lookup_tables[parent].select("name_key", id_column),
                {"name_key": name_key},
            )
    return df


def build_network(house: Warehouse) -> DataFrame:
    """Run `fuel_network_build` on an open warehouse."""
    require_dedicated_warehouse(house, TABLE_COLUMNS)
    validated = _validate_inputs(house)
    accepted = {table: _filter_inserted(df) for table, df in validated.items()}
    lookup_tables = _build_lookup_tables(
        accepted["stations"], accepted["employees"], house.read_input("deliveries")
    )
    tables = {
        table: _with_lookup_ids(table, df, lookup_tables)
        for table, df in accepted.items()
    }
    tables |= lookup_tables | {"customers": house.read_input("patrons")}
    quarantine_entries = [
        to_quarantine_entries(
            df.filter(~outcome_is(INSERTED)), table, _columns(table)[0], RULES[table]
        )
        for table, df in validated.items()
    ]
    output_tables = {
        table: tables[table].select(*_columns(table)) for table in TABLE_COLUMNS
    }
    with house.all_or_nothing():
        report = publish_database(
            house, "fuel_network_build", output_tables, FOREIGN_KEYS, quarantine_entries
        )
        house.publish({}, marks={LAST_SALE_ID: None})
    return report.drop("missing_record_ts")


def fuel_network_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all twelve tables and publish them atomically.

    Rows that fail validation or reference a missing parent are quarantined. Returns each table's
    row count and its count of orphaned foreign keys, which must be 0.
    """
    return build_network(open_warehouse(spark, data_dir, out_dir))
