"""Validate and book fuel sales that reference their station, fuel, employee and customer by name.

All booking jobs append to `fuel_sales`, assigning ids that continue from its maximum id.
Each request is processed by the first job that reads it and skipped by the others.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.changes import apply_generated
from tallyhouse.operators.lookup import lookup, is_unresolved_reference, resolve_id
from tallyhouse.operators.numbering import assign_ids
from tallyhouse.operators.outcomes import (
    ACCEPTED,
    outcome_from_checks,
    null_unless_outcome,
    outcome_is,
)
from tallyhouse.operators.rules import passes_rules
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import (
    build_fuel_catalogue,
    fuel_key,
    is_built_database,
    sale_total,
    unknown_name_checks,
    with_station,
)
from tallyhouse.plans.loading import Load, to_quarantine_entries, select_requests
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Append, Warehouse, open_warehouse

INGEST = "fuel_sale_ingest"
BULK_LOAD = "fuel_sale_bulk_load"
STREAM = "fuel_sale_ingest_stream"
# Confirmation message returned to the till for a booked sale.
CONFIRMATION_TEMPLATE = (
    'SUCCESS: sale_id = %s | station = "%s" | fuel = "%s" | '
    'litres = %s | total = %s GEL | method = "%s".'
)
BOOKED_COLUMNS = ["station_id", "employee_id", "customer_id", "total_amount"]
LAST_SALE_ID = "fuel_sales.last_sale_id"


class Masters(NamedTuple):
    """Master data tables used to resolve a sale's references."""

    outlets: DataFrame
    fuels: DataFrame
    staff: DataFrame
    patrons: DataFrame

    @classmethod
    def of(cls, house: Warehouse) -> "Masters":
        """Read master data from extracts or a built database, using the extracts' column names."""
        if not is_built_database(house):
            outlets, staff, patrons = map(house.read, ("outlets", "staff", "patrons"))
            return cls(outlets, build_fuel_catalogue(outlets), staff, patrons)
        column_mapping = {"station_id": "outlet_id", "employee_id": "staff_id"}
        catalogue_name = F.col("fuel_type_name").alias("catalogue_name")
        return cls(
            house.read("stations").withColumnsRenamed(column_mapping),
            house.read("fuel_types").select(fuel_key(), catalogue_name, "fuel_type_id"),
            house.read("employees").withColumnsRenamed(column_mapping),
            house.read("customers"),
        )


def _resolve_sale_references(
    requests: DataFrame, masters: Masters, staff: DataFrame
) -> DataFrame:
    """Resolve the station and fuel, then look up the employee in that station's `staff`."""
    station_requests = with_station(requests, masters.outlets).select("*", fuel_key())
    # Precompute the join keys, or the join's sort would lowercase both names on every comparison.
    name_keys = dict(
        zip(
            ("_first_key", "_last_key"),
            lowercase_columns("employee_first", "employee_last"),
        )
    )
    return resolve_id(
        lookup(station_requests, masters.fuels, "fuel").withColumns(name_keys),
        staff,
        "staff_id",
        keys=["station_id", *name_keys],
        table_keys=["outlet_id", *lowercase_columns("first_name", "last_name")],
        into="employee_id",
    ).drop(*name_keys)


def _validate_sale_requests(
    resolved: DataFrame, customer_field: str, unknown_customer_outcome: str
) -> DataFrame:
    outcome = outcome_from_checks(
        ACCEPTED,
        **unknown_name_checks(),
        unknown_employee=F.isnull("employee_id"),
        **{
            unknown_customer_outcome: is_unresolved_reference(
                customer_field, "customer_id"
            )
        },
        invalid=~passes_rules(rules.SALE_RULES),
    )
    return apply_generated(resolved, total_amount=sale_total()).withColumn(
        "outcome", outcome
    )


def judge_till_sales(requests: DataFrame, masters: Masters) -> DataFrame:
    """Validate till sales: the employee must be active, and any loyalty card must be known."""
    with_employee = _resolve_sale_references(
        requests, masters, masters.staff.filter("is_active")
    )
    resolved = resolve_id(
        with_employee,
        masters.patrons,
        "customer_id",
        ["loyalty_card_number"],
        spread_by="request_id",
    )
    return _validate_sale_requests(resolved, "loyalty_card_number", "unknown_card")


def judge_past_sales(requests: DataFrame, masters: Masters) -> DataFrame:
    """Validate historical sales, allowing inactive employees and matching customers by name."""
    resolved = resolve_id(
        _resolve_sale_references(requests, masters, masters.staff),
        masters.patrons,
        "customer_id",
        keys=lowercase_columns("customer_first", "customer_last"),
        table_keys=lowercase_columns("first_name", "last_name"),
        spread_by="request_id",
    )
    return _validate_sale_requests(resolved, "customer_first", "unknown_customer")


def _get_sale_id_state(house: Warehouse) -> dict:
    """Return the highest sale `id` ever stored and the labels of the `inputs` scanned for it.

    This state lets a booking scan only new input files and prevents reuse of deleted sales' ids.
    """
    input_files = house.input_table("fuel_sales").files
    state = house.mark(LAST_SALE_ID)
    if state is None:
        state = {"id": 0}
        unscanned_files = house.files("fuel_sales")
    else:
        scanned_labels = set(state["inputs"])
        unscanned_files = [
            path for path, label in input_files.items() if label not in scanned_labels
        ]
    max_sale_id = (
        house.read("fuel_sales", unscanned_files).agg(F.max("sale_id")).first()[0]
    )
    return {
        "id": max(state["id"], max_sale_id or 0),
        "inputs": sorted(input_files.values()),
    }


def _book_sales(
    load: Load,
    app_requests: DataFrame,
    validate: Callable[[DataFrame, Masters], DataFrame],
    to_log_entries: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Validate sale requests no job has processed, book the accepted ones and return the log."""
    house = load.house
    is_accepted = outcome_is(ACCEPTED)
    other_loads = [
        Load(house, job) for job in (INGEST, BULK_LOAD, STREAM) if job != load.job
    ]
    requests = load.pending(
        select_requests(app_requests, "sale", "sale.*"), rivals=other_loads
    )
    validated = validate(requests, Masters.of(house))
    id_state = _get_sale_id_state(house)
    with Scratch(house.spark) as scratch, house.all_or_nothing():
        validated = assign_ids(
            validated, {"sale_id": id_state["id"]}, ["request_id"], is_accepted, scratch
        )
        sales = validated.filter(is_accepted).withColumn(
            "fuel_type_name", F.col("catalogue_name")
        )
        target_columns = [
            name for name in house.schema("fuel_sales").names if name in sales.columns
        ]
        load.publish(
            {"fuel_sales": Append(sales.select(target_columns))},
            log=to_log_entries(validated),
            refused=[
                to_quarantine_entries(
                    validated.filter(~is_accepted),
                    "fuel_sales",
                    "request_id",
                    rules.SALE_RULES,
                )
            ],
        )
        house.publish(
            {}, marks={LAST_SALE_ID: id_state | {"id": id_state["id"] + sales.count()}}
        )
    return load.log()


def book_till_sales(
    house: Warehouse, app_requests: DataFrame, job: str = INGEST
) -> DataFrame:
    """Run `fuel_sale_ingest` for `app_requests` on an open warehouse, logging under `job`."""
    message = F.format_string(
        CONFIRMATION_TEMPLATE,
        "sale_id",
        "station_name",
        "fuel_type_name",
        "quantity_l",
        "total_amount",
        "payment_method",
    )

    def to_log_entries(validated: DataFrame) -> DataFrame:
        booked_columns = null_unless_outcome(
            ACCEPTED, "sale_id", *BOOKED_COLUMNS, "message"
        )
        return validated.withColumn("message", message).select(
            "request_id", "outcome", *booked_columns
        )

    return _book_sales(Load(house, job), app_requests, judge_till_sales, to_log_entries)


def book_historical_sales(house: Warehouse, app_requests: DataFrame) -> DataFrame:
    """Run `fuel_sale_bulk_load` for `app_requests` on an open warehouse and return the full log."""

    def to_log_entries(validated: DataFrame) -> DataFrame:
        return validated.select(
            "request_id",
            "station_id",
            "fuel",
            "employee_id",
            "customer_id",
            "sale_timestamp",
            "total_amount",
            "payment_method",
            "outcome",
            "sale_id",
        )

    return _book_sales(
        Load(house, BULK_LOAD), app_requests, judge_past_sales, to_log_entries
    )


def fuel_sale_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate sale requests and append the valid ones to `fuel_sales`.

    Sale ids continue without gaps in request order. Returns every request with its confirmation
    message or rejection reason.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    return book_till_sales(house, house.read("app_requests"))


def fuel_sale_bulk_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load historical sales into `fuel_sales`, resolving names to ids, and return the loaded rows.

    Walk-in sales are kept; sales that name an unknown customer are skipped. Identical sales with
    different request ids are not deduplicated, since a pump can make the same sale twice.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    log = book_historical_sales(house, house.read("app_requests"))
    return log.filter(outcome_is(ACCEPTED)).drop("outcome", "sale_id")
