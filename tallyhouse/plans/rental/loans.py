"""Process rental checkouts and returns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import apply_defaults, update_from
from tallyhouse.operators.lookup import (
    flag_key_exists,
    flag_parent_exists,
    lookup,
    filter_to_matching_keys,
    resolve_id,
)
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.outcomes import (
    outcome_from_checks,
    null_unless_outcome,
    outcome_is,
    reject_duplicates,
)
from tallyhouse.operators.rules import passes_rules, required
from tallyhouse.plans.loading import (
    Load,
    rewrite_matching_files,
    to_quarantine_entries,
    select_requests,
)
from tallyhouse.plans.rental.customers import ERASED_TABLE
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Append, Warehouse, open_warehouse

RENTED = "rented"
CLOSED = "closed"
CHECKOUT_RULES = required("rental_date", "staff_id")
# Delay between a checkout and its payment timestamp.
PAYMENT_DELAY_MINUTES = 30

# Composite keys identifying a title at a store, and a single customer visit.
_STORE_TITLE_KEY = ["store_id", "title_key"]
_VISIT_KEY = ["customer_id", "rental_date"]


def payment_due() -> Column:
    """Return the timestamp at which a rental is charged."""
    return F.col("rental_date") + F.make_dt_interval(mins=F.lit(PAYMENT_DELAY_MINUTES))


def validate_checkouts(requests: DataFrame, house: Warehouse) -> DataFrame:
    """Add `inventory_id`, `amount`, `staff_id` and `outcome` to each checkout request.

    A checkout is a duplicate if the customer rented any copy of the title at that store and time.
    Checking only the selected copy would let a repeated request rent another one.
    """
    requests = requests.withColumn("title_key", F.lower("film_title"))
    titles = house.read("films").select(
        "film_id", F.lower("title").alias("title_key"), "rental_rate"
    )
    titles = filter_to_matching_keys(requests, titles, ["title_key"])
    store_inventory = filter_to_matching_keys(
        requests, house.read("inventory"), ["store_id"]
    )
    copies = lookup(store_inventory, titles, "film_id", "inner")
    first_copies = copies.groupBy(*_STORE_TITLE_KEY).agg(
        F.min("inventory_id").alias("inventory_id"),
        F.min_by("rental_rate", "inventory_id").cast("decimal(5,2)").alias("amount"),
    )
    visit_rentals = filter_to_matching_keys(requests, house.read("rentals"), _VISIT_KEY)
    existing_checkouts = lookup(
        visit_rentals,
        copies.select("inventory_id", *_STORE_TITLE_KEY),
        "inventory_id",
        "inner",
    )

    validated = lookup(requests, first_copies, _STORE_TITLE_KEY)
    validated = flag_parent_exists(
        validated, house.read("patrons"), "_is_patron", "customer_id"
    )
    validated = resolve_id(
        validated, house.read("staff"), "staff_id", ["store_id"], ["outlet_id"]
    )
    validated = flag_key_exists(
        validated, existing_checkouts, "_is_booked", [*_VISIT_KEY, *_STORE_TITLE_KEY]
    )
    outcome = outcome_from_checks(
        RENTED,
        unknown_customer=~F.col("_is_patron"),
        no_copy=F.isnull("inventory_id"),
        invalid=~passes_rules(CHECKOUT_RULES),
        exists=F.col("_is_booked"),
    )
    validated = stage(validated.withColumn("outcome", outcome))
    return reject_duplicates(
        validated, [*_VISIT_KEY, *_STORE_TITLE_KEY], ["request_id"], "exists", RENTED
    )


def check_out(house: Warehouse) -> DataFrame:
    """Run `rental_checkout` against an open warehouse."""
    load = Load(house, "rental_checkout")
    request_columns = ["customer_id", "store_id", "loan.film_title", "loan.rental_date"]
    requests = stage(
        load.pending(
            select_requests(house.read("app_requests"), "checkout", *request_columns)
        )
    )
    rentals = house.read("rentals")
    payments = house.read("payments")
    # Never reuse an id that was erased or is still referenced by an orphaned payment.
    max_erased_id = max_id(
        house.read_or_empty(ERASED_TABLE, "record_id bigint"), "record_id"
    )
    max_rental_ids = max_id(rentals, "rental_id"), max_id(payments, "rental_id")
    id_offsets = {
        "rental_id": F.greatest(max_erased_id, *max_rental_ids),
        "payment_id": F.greatest(max_erased_id, max_id(payments, "payment_id")),
    }
    is_rented = outcome_is(RENTED)
    validated = assign_ids(
        validate_checkouts(requests, house), id_offsets, ["request_id"], where=is_rented
    )
    checkouts = validated.withColumn("payment_date", payment_due())

    shared_columns = ["rental_id", "customer_id", "staff_id"]
    new_rentals = checkouts.filter(is_rented).select(
        *shared_columns, "rental_date", "inventory_id"
    )
    new_payments = checkouts.filter(is_rented).select(
        *shared_columns, "payment_id", "amount", "payment_date"
    )
    detail_columns = [
        "inventory_id",
        "staff_id",
        "amount",
        "payment_date",
        "rental_id",
        "payment_id",
    ]
    load.publish(
        {
            "rentals": Append(apply_defaults(new_rentals, last_update=house.run_at)),
            "payments": Append(new_payments),
        },
        log=checkouts.select(
            "request_id", "outcome", *null_unless_outcome(RENTED, *detail_columns)
        ),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_rented), "rentals", "request_id", CHECKOUT_RULES
            )
        ],
    )
    return load.log()


def rental_checkout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically insert an open rental and its payment for each valid checkout request.

    Uses the store's lowest-id copy of the title, charged at the film's rate. Requests are recorded
    retroactively, so the copy's availability is not checked. Returns every request's outcome.
    """
    return check_out(open_warehouse(spark, data_dir, out_dir))


def validate_returns(requests: DataFrame, rentals: DataFrame) -> DataFrame:
    """Validate each return request against `rentals` and add its `outcome`."""
    matching_rentals = filter_to_matching_keys(requests, rentals, ["rental_id"]).select(
        "rental_id", "rental_date", F.col("return_date").alias("_returned")
    )
    outcome = outcome_from_checks(
        CLOSED,
        unknown_rental=F.isnull("rental_date"),
        invalid=F.isnull("return_date") | (F.col("return_date") < F.col("rental_date")),
        already_returned=F.isnotnull("_returned"),
    )
    validated = lookup(requests, matching_rentals, "rental_id").withColumn(
        "outcome", outcome
    )
    return reject_duplicates(
        validated, ["rental_id"], ["request_id"], "already_returned", CLOSED
    )


def rental_return_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close open rentals using the return date from each rental's first valid return request.

    Returns every request processed so far with its outcome and its rental's current return date.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    load = Load(house, "rental_return_update")
    requests = select_requests(
        house.read("app_requests"), "return", "rental_id", "loan.return_date"
    )
    validated = stage(validate_returns(load.pending(requests), house.read("rentals")))
    accepted_returns = validated.filter(outcome_is(CLOSED))
    patches = apply_defaults(
        accepted_returns.select("rental_id", "return_date"), last_update=house.run_at
    )

    def apply_patches(rentals: DataFrame) -> DataFrame:
        return update_from(rentals, patches, "rental_id").table

    load.publish(
        rewrite_matching_files(
            house, "rentals", accepted_returns.select("rental_id"), apply_patches
        ),
        log=validated.select("request_id", "rental_id", "outcome"),
        refused=[
            to_quarantine_entries(
                validated.filter(~outcome_is(CLOSED)), "rentals", "request_id"
            )
        ],
    )
    matching_rentals = filter_to_matching_keys(
        load.log(), house.read("rentals"), ["rental_id"]
    )
    return lookup(
        load.log(), matching_rentals.select("rental_id", "return_date"), "rental_id"
    )
