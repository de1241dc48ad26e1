"""Load new stations and their tanks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.changes import apply_defaults, insert_if_absent
from tallyhouse.operators.lookup import flag_key_exists
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.outcomes import (
    INSERTED,
    outcome_from_checks,
    outcome_is,
    reject_duplicates,
)
from tallyhouse.operators.reshape import unnest
from tallyhouse.operators.rules import passes_rules
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import (
    TANK_KEY,
    extract_tanks,
    unknown_name_checks,
    with_fuel,
    with_region,
    with_station,
)
from tallyhouse.plans.loading import Load, to_quarantine_entries, select_requests
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Append, open_warehouse

# Used when a new station's status is missing.
DEFAULT_STATUS = "Active"


def validate_stations(requests: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the `outcome` of each request for a new station."""
    name_key = lowercase_columns("station_name")
    stations = with_region(
        apply_defaults(requests, station_status=DEFAULT_STATUS), outlets
    )
    outcome = outcome_from_checks(
        INSERTED,
        unknown_region=F.isnull("known_region"),
        exists=F.col("_is_taken"),
        invalid=~passes_rules(rules.STATION_RULES),
    )
    stations = flag_key_exists(stations, outlets, "_is_taken", name_key).withColumn(
        "outcome", outcome
    )
    return reject_duplicates(stations, name_key, ["request_id"], "duplicate")


def station_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the requested stations to `outlets` unless their name already exists.

    The region must already exist and is normalised to its most common spelling. Stations are
    inserted without tanks; `station_tank_load` validates and adds those. Returns every request
    with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "station_load")
    outlets = warehouse.read("outlets")
    requests = select_requests(
        warehouse.read("app_requests"), "station", "station.*"
    ).drop("tanks")
    is_inserted = outcome_is(INSERTED)
    validated = assign_ids(
        validate_stations(load.pending(requests), outlets),
        {"station_id": max_id(outlets, "outlet_id")},
        ["request_id"],
        where=is_inserted,
    )
    new_stations = validated.filter(is_inserted).select(
        F.col("station_id").alias("outlet_id"),
        F.lit("station").alias("kind"),
        F.col("known_region").alias("region_name"),
        "station_name",
        "address",
        "city",
        "phone",
        "station_status",
        "opened_date",
    )
    load.publish(
        {"outlets": Append(new_stations)},
        log=validated.select(
            "request_id", "station_name", "station_status", "outcome", "station_id"
        ),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted),
                "outlets",
                "request_id",
                rules.STATION_RULES,
            )
        ],
    )
    return load.log()


def validate_tanks(
    requests: DataFrame, outlets: DataFrame, existing_tanks: DataFrame
) -> DataFrame:
    """Return one row per requested tank with its `outcome`, checked against `existing_tanks`."""
    requested_tanks = apply_defaults(
        unnest(with_station(requests, outlets), "tanks", "tank_no"), stock_l=0
    )
    validated = flag_key_exists(
        with_fuel(requested_tanks, outlets), existing_tanks, "_has_tank", TANK_KEY
    )
    outcome = outcome_from_checks(
        INSERTED,
        **unknown_name_checks(),
        invalid=~passes_rules(rules.TANK_RULES),
        conflict=F.col("_has_tank")
    )
    validated = validated.withColumn("outcome", outcome)
    return reject_duplicates(validated, TANK_KEY, ["request_id", "tank_no"], "conflict")


def station_tank_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the requested tanks to existing stations, one per station and fuel.

    `station_tanks` is append-only and contains both the tanks listed in `outlets` and the added
    ones. Returns every requested tank with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "station_tank_load")
    outlets = warehouse.read("outlets")
    outlet_tanks = extract_tanks(outlets)
    existing = warehouse.read_or_empty("station_tanks", outlet_tanks.schema)
    requests = select_requests(
        warehouse.read("app_requests"),
        "station",
        "station.station_name",
        "station.tanks",
    )
    validated = stage(
        validate_tanks(
            load.pending(requests), outlets, outlet_tanks.unionByName(existing)
        )
    )
    is_inserted = outcome_is(INSERTED)
    new_tanks = validated.filter(is_inserted).select(*outlet_tanks.columns)
    load.publish(
        {
            "station_tanks": Append(
                insert_if_absent(existing, outlet_tanks, TANK_KEY).unionByName(
                    new_tanks
                )
            )
        },
        log=validated.select("request_id", "tank_no", *outlet_tanks.columns, "outcome"),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted),
                "station_tanks",
                "request_id",
                rules.TANK_RULES,
            )
        ],
    )
    return load.log()
