"""Load station employees and loyalty customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import code_to_label, lowercase_columns
from tallyhouse.operators.changes import apply_defaults
from tallyhouse.operators.lookup import flag_key_exists
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.outcomes import (
    INSERTED,
    outcome_from_checks,
    outcome_is,
    reject_duplicates,
)
from tallyhouse.operators.rules import passes_rules
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import with_station
from tallyhouse.plans.loading import Load, to_quarantine_entries, select_requests
from tallyhouse.sources.warehouse import Append, open_warehouse


def validate_hires(
    requests: DataFrame, outlets: DataFrame, staff: DataFrame
) -> DataFrame:
    """Add `station_id`, the canonical `role` and the `outcome` to each hire request."""
    name_key = lowercase_columns("first_name", "last_name")
    canonical_role = code_to_label(
        F.lower("role_name"), {role.lower(): role for role in rules.ROLES}
    )
    hires = with_station(requests, outlets).withColumn("role", canonical_role)
    hires = flag_key_exists(
        hires,
        staff,
        "_is_on_staff",
        ["station_id", *name_key],
        ["outlet_id", *name_key],
    )
    outcome = outcome_from_checks(
        INSERTED,
        unknown_role=F.isnull("role"),
        unknown_station=F.isnull("station_id"),
        exists=F.col("_is_on_staff"),
        invalid=~passes_rules(rules.EMPLOYEE_RULES),
    )
    return hires.withColumn("outcome", outcome)


def employee_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the requested hires to `staff` unless the station has an employee of the same name.

    Different people can share a name, so requests are checked against existing staff but not
    deduplicated within the batch. Returns every request with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "employee_load")
    staff = warehouse.read("staff")
    requests = load.pending(
        select_requests(warehouse.read("app_requests"), "hire", "hire.*")
    )
    is_inserted = outcome_is(INSERTED)
    validated = assign_ids(
        validate_hires(requests, warehouse.read("outlets"), staff),
        {"staff_id": max_id(staff, "staff_id")},
        ["request_id"],
        where=is_inserted,
    )
    new_employees = validated.filter(is_inserted).select(
        F.col("station_id").alias("outlet_id"),
        F.col("role").alias("role_name"),
        "staff_id",
        "first_name",
        "last_name",
        "hire_date",
        "phone",
        "email",
        "salary",
    )
    load.publish(
        {
            "staff": Append(
                apply_defaults(
                    new_employees, is_active=True, last_update=warehouse.run_at
                )
            )
        },
        log=validated.select("request_id", "station_id", "outcome", "staff_id"),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted),
                "staff",
                "request_id",
                rules.EMPLOYEE_RULES,
            )
        ],
    )
    return load.log()


def validate_signups(requests: DataFrame, patrons: DataFrame) -> DataFrame:
    """Add the `outcome` of each signup, defaulting `registered_at` to `received_at`."""
    card_key = ["loyalty_card_number"]
    signups = apply_defaults(requests, registered_at=F.col("received_at"))
    outcome = outcome_from_checks(
        INSERTED,
        exists=F.col("_is_issued"),
        invalid=~passes_rules(rules.CUSTOMER_RULES),
    )
    validated = flag_key_exists(signups, patrons, "_is_issued", card_key).withColumn(
        "outcome", outcome
    )
    return reject_duplicates(validated, card_key, ["request_id"], "duplicate")


def loyalty_customer_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append loyalty signups to `patrons` unless their card number already exists.

    A signup without a card number is never a duplicate. Returns every request with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "loyalty_customer_load")
    patrons = warehouse.read("patrons")
    requests = select_requests(
        warehouse.read("app_requests"), "signup", "received_at", "person.*"
    )
    is_inserted = outcome_is(INSERTED)
    validated = assign_ids(
        validate_signups(load.pending(requests), patrons),
        {"customer_id": max_id(patrons, "customer_id")},
        ["request_id"],
        where=is_inserted,
    )
    new_customers = validated.filter(is_inserted).drop(
        "request_id", "received_at", "_is_issued", "outcome"
    )
    log_columns = [
        "request_id",
        "loyalty_card_number",
        "registered_at",
        "outcome",
        "customer_id",
    ]
    load.publish(
        {"patrons": Append(apply_defaults(new_customers, is_active=True))},
        log=validated.select(*log_columns),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted),
                "patrons",
                "request_id",
                rules.CUSTOMER_RULES,
            )
        ],
    )
    return load.log()
