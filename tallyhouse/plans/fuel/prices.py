"""Load the append-only price history and derive current prices and validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.lookup import flag_key_exists
from tallyhouse.operators.ordered import (
    asof_join,
    last_before,
    apply_window_functions,
    next_after,
)
from tallyhouse.operators.outcomes import (
    INSERTED,
    outcome_from_checks,
    outcome_is,
    reject_duplicates,
    reject_where,
)
from tallyhouse.operators.rules import passes_rules
from tallyhouse.plans.fuel import rules
from tallyhouse.plans.fuel.network import (
    TANK_KEY,
    fuel_key,
    unknown_name_checks,
    with_fuel,
    with_station,
)
from tallyhouse.plans.loading import Load, to_quarantine_entries
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Append, open_warehouse, read_tables

PRICE_KEY = [*TANK_KEY, "effective_from"]
PRICE_COLUMNS = [
    *TANK_KEY,
    "notice_id",
    "effective_from",
    "regular_price",
    "discounted_price",
]


def validate_notices(notices: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add `station_id`, `fuel` and a row-level `outcome`, without checking for conflicts."""
    outcome = outcome_from_checks(
        INSERTED, **unknown_name_checks(), invalid=~passes_rules(rules.PRICE_RULES)
    )
    return with_fuel(with_station(notices, outlets), outlets).withColumn(
        "outcome", outcome
    )


def get_valid_notices(notices: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return notices that pass the name and price checks, including conflicts and duplicates."""
    return (
        validate_notices(notices, outlets)
        .filter(outcome_is(INSERTED))
        .select(*PRICE_COLUMNS)
    )


def build_price_history(notices: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return the first valid notice per station, fuel and `effective_from`."""
    return first_per_key(get_valid_notices(notices, outlets), PRICE_KEY, ["notice_id"])


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price per station and fuel, breaking ties by lowest `notice_id`."""
    return first_per_key(
        prices, TANK_KEY, [-F.unix_micros("effective_from"), "notice_id"]
    )


def fuel_price_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append price notices to `price_history`, unique per station, fuel and `effective_from`.

    Stored prices are immutable: a later notice with the same key is a 'conflict'. Returns
    every notice with its outcome.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    load = Load(warehouse, "fuel_price_load")
    notices = load.pending(warehouse.read("fuel_prices"), "notice_id")
    validated = validate_notices(notices, warehouse.read("outlets"))
    history = warehouse.read_or_empty("price_history", validated.schema)
    validated = flag_key_exists(validated, history, "_is_priced", PRICE_KEY)
    validated = reject_where(validated, F.col("_is_priced"), "conflict")
    validated = stage(
        reject_duplicates(validated, PRICE_KEY, ["notice_id"], "conflict")
    )
    is_inserted = outcome_is(INSERTED)
    load.publish(
        {"price_history": Append(validated.filter(is_inserted).select(*PRICE_COLUMNS))},
        log=validated.select(
            "notice_id", *PRICE_KEY, "regular_price", "discounted_price", "outcome"
        ),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted),
                "price_history",
                "notice_id",
                rules.PRICE_RULES,
            )
        ],
    )
    return load.log()


def current_fuel_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current regular and discounted price of each fuel at each station.

    Uses the latest `effective_from`, regardless of the current time or arrival order.
    """
    return get_latest_prices(
        get_valid_notices(*read_tables(spark, data_dir, "fuel_prices", "outlets"))
    )


def fuel_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history as validity periods, each with its change from the previous price.

    `valid_to` is exclusive, and null for the current price.
    """
    history = build_price_history(
        *read_tables(spark, data_dir, "fuel_prices", "outlets")
    )
    periods = apply_window_functions(
        stage(history),
        TANK_KEY,
        ["effective_from"],
        valid_to=next_after("effective_from"),
        price_before=last_before("regular_price"),
    )
    return periods.select(
        *TANK_KEY,
        F.col("effective_from").alias("valid_from"),
        "valid_to",
        "regular_price",
        "discounted_price",
        (F.col("regular_price") - F.col("price_before")).alias("price_change"),
    )


def sale_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price charged in each sale with the list price as of the sale timestamp.

    `verdict` is 'regular', 'discounted', 'mismatch' or, before the first notice, 'no_price'.
    """
    sales, notices, outlets = read_tables(
        spark, data_dir, "fuel_sales", "fuel_prices", "outlets"
    )
    sale_prices = sales.select(
        "sale_id", "station_id", fuel_key(), "sale_timestamp", "price_per_litre"
    )
    history = stage(build_price_history(notices, outlets))
    joined = asof_join(
        sale_prices, history, TANK_KEY, "sale_timestamp", "effective_from", "sale_id"
    )
    charged_price = F.col("price_per_litre")
    verdict = outcome_from_checks(
        "mismatch",
        no_price=F.isnull("notice_id"),
        regular=charged_price == F.col("regular_price"),
        discounted=charged_price == F.col("discounted_price"),
    )
    return joined.select(
        "sale_id",
        "notice_id",
        "regular_price",
        (charged_price - F.col("regular_price")).alias("price_gap"),
        verdict.alias("verdict"),
    )
