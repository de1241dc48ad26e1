"""Validate and apply single-column corrections to booked sales. New values arrive as strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import is_number, parse_decimal, parse_timestamp
from tallyhouse.operators.changes import apply_defaults, apply_generated, update_from
from tallyhouse.operators.lookup import flag_parent_exists, filter_to_matching_keys
from tallyhouse.operators.outcomes import outcome_from_checks, outcome_is
from tallyhouse.operators.rules import fits_type, passes_rules
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import sale_total
from tallyhouse.plans.loading import (
    Load,
    rewrite_matching_files,
    latest_non_null_values,
    to_quarantine_entries,
    select_requests,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse, open_warehouse

APPLIED = "applied"
# The correctable columns, the types of the numeric ones, and the confirmation message.
CORRECTABLE_COLUMNS = (
    "sale_timestamp",
    "quantity_l",
    "price_per_litre",
    "payment_method",
)
DECIMAL_TYPES = {"quantity_l": "decimal(8,3)", "price_per_litre": "decimal(6,3)"}
CONFIRMATION_TEMPLATE = 'SUCCESS: sale_id %s - column "%s" updated to "%s".'


def _case_by_column(cases: dict[str, Column]) -> Column:
    """Select the expression in `cases` that matches the correction's `column_name`, or null."""
    return F.coalesce(
        *(F.when(F.col("column_name") == name, expr) for name, expr in cases.items())
    )


def validate_corrections(requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each correction's `outcome`, and its parsed value under the target column's name."""
    raw_value = F.col("new_value")
    parsed_values = {
        "sale_timestamp": parse_timestamp(raw_value),
        "payment_method": raw_value,
        **{
            name: parse_decimal(raw_value, data_type)
            for name, data_type in DECIMAL_TYPES.items()
        },
    }
    format_checks = {
        name: is_number(raw_value) if name in DECIMAL_TYPES else F.isnotnull(name)
        for name in parsed_values
    }
    range_checks = {
        name: fits_type("new_value", data_type).holds()
        for name, data_type in DECIMAL_TYPES.items()
    }
    rule_checks = {
        name: passes_rules(rule for rule in rules.SALE_RULES if name in rule.fields)
        for name in parsed_values
    }
    outcome = outcome_from_checks(
        APPLIED,
        column_not_allowed=F.isnull("column_name")
        | ~F.col("column_name").isin(*CORRECTABLE_COLUMNS),
        unknown_sale=~F.col("_is_booked"),
        malformed=raw_value.isNull() | ~_case_by_column(format_checks),
        overflow=~_case_by_column(range_checks),
        rule_violation=~_case_by_column(rule_checks),
    )
    return (
        flag_parent_exists(
            requests,
            filter_to_matching_keys(requests, sales, ["sale_id"]),
            "_is_booked",
            "sale_id",
        )
        .withColumns(
            {
                name: _case_by_column({name: value})
                for name, value in parsed_values.items()
            }
        )
        .withColumn("outcome", outcome)
    )


def _read_correction_requests(house: Warehouse) -> DataFrame:
    return select_requests(house.read("app_requests"), "sale_fix", "sale_id", "fix.*")


def _build_quarantine_entries(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(~outcome_is(APPLIED)).drop(*CORRECTABLE_COLUMNS)
    return to_quarantine_entries(rejected, "fuel_sales", "request_id")


def fuel_sale_correction_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each correction independently and quarantine invalid ones, without updating sales.

    A valid correction targets an allowed column of an existing sale, with a value that parses,
    fits the column's type and passes the table's validation rules.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    load = Load(house, "fuel_sale_correction_review")
    validated = stage(
        validate_corrections(
            load.pending(_read_correction_requests(house)), house.read("fuel_sales")
        )
    )
    confirmation = F.format_string(
        CONFIRMATION_TEMPLATE, "sale_id", "column_name", "new_value"
    )
    message = F.when(outcome_is(APPLIED), confirmation).alias("message")
    log = validated.select("request_id", "sale_id", "column_name", "outcome", message)
    load.publish({}, log=log, refused=[_build_quarantine_entries(validated)])
    return load.log()


def merge_corrections(
    house: Warehouse, known_sales: DataFrame | None = None
) -> DataFrame:
    """Apply pending corrections, restricted to `known_sales` if given, and return the full log."""
    load = Load(house, "fuel_sale_correction_merge")
    eligible_sales = house.read("fuel_sales") if known_sales is None else known_sales
    validated = stage(
        validate_corrections(
            load.pending(_read_correction_requests(house)), eligible_sales
        )
    )
    log = validated.select("request_id", "sale_id", "outcome", *CORRECTABLE_COLUMNS)
    applied = log.filter(outcome_is(APPLIED))
    # Include previously applied corrections, since requests can arrive out of id order.
    history = load.with_history(applied, "sale_id").filter(outcome_is(APPLIED))
    updates = history.groupBy("sale_id").agg(
        *latest_non_null_values(CORRECTABLE_COLUMNS)
    )

    def apply_corrections(sales: DataFrame) -> DataFrame:
        corrected = update_from(sales, updates, "sale_id").table
        has_total_column = "total_amount" in house.schema("fuel_sales").names
        return (
            corrected.withColumn("total_amount", sale_total())
            if has_total_column
            else corrected
        )

    affected_ids = applied.select("sale_id")
    load.publish(
        rewrite_matching_files(house, "fuel_sales", affected_ids, apply_corrections),
        log,
        [_build_quarantine_entries(validated)],
    )
    return load.log()


def fuel_sale_correction_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge valid corrections into `fuel_sales`, using the latest request per sale and column.

    Each correction is processed once, and only files that contain a corrected sale are rewritten.
    Returns every sale with its final values, its total and its number of valid corrections.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    applied = merge_corrections(house).filter(outcome_is(APPLIED))
    correction_counts = applied.groupBy("sale_id").agg(F.count("*").alias("fix_count"))
    sales = house.read("fuel_sales").select("sale_id", *CORRECTABLE_COLUMNS)
    sales_with_totals = apply_generated(sales, total_amount=sale_total())
    return apply_defaults(
        sales_with_totals.join(correction_counts, "sale_id", "left"), fix_count=0
    )
