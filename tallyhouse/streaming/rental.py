"""Streaming jobs for rentals and payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.dates import quarter_start
from tallyhouse.operators.lookup import lookup, filter_to_matching_keys
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.rental.links import with_rental_inventory_column
from tallyhouse.plans.rental.loans import payment_due
from tallyhouse.plans.rental.revenue import aggregate_by_category
from tallyhouse.sources.scratch import staged_briefly
from tallyhouse.sources.warehouse import (
    Append,
    Replace,
    Rewrite,
    Warehouse,
    open_warehouse,
)
from tallyhouse.streaming.batches import read_stream, run_stream
from tallyhouse.streaming.totals import JobChangeSet, RunningTotals

_RENTAL_COLUMNS = ["rental_id", "customer_id", "rental_date"]
_PAYMENT_COLUMNS = ["payment_id", "rental_id", "payment_date", "amount"]


def _film_revenue_deltas(
    house: Warehouse, writes: JobChangeSet, payments: DataFrame
) -> DataFrame:
    rentals = house.read("rentals")
    if house.holds("rentals"):
        # Retracting a deleted payment requires joining to its rental, which was deleted with it.
        rental_keys = writes.with_removed("rentals").select("rental_id", "inventory_id")
        rentals = filter_to_matching_keys(
            payments, rental_keys, ["rental_id"]
        ).distinct()
    return with_rental_inventory_column(
        payments, rentals, house.read("inventory"), "film_id"
    ).select(
        quarter_start("payment_date").alias("quarter_start"),
        "film_id",
        F.col("sign").alias("payments"),
        (F.col("sign") * F.col("amount")).alias("amount"),
    )


def _publish_category_revenue(house: Warehouse) -> None:
    revenue = aggregate_by_category(house, house.read("film_revenue"))
    house.publish({"category_revenue": Replace(revenue)})


def category_revenue_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain quarterly `category_revenue`, attributing late-arriving payments by payment date.

    Also reflects checkouts and deletions in the same warehouse. Running totals are stored per
    film, so a category linked to a film later also includes that film's earlier payments.
    """
    totals = RunningTotals(
        "film_revenue",
        "payments",
        ["quarter_start", "film_id"],
        {"payments": F.sum("payments"), "amount": sum_money("amount")},
        _film_revenue_deltas,
        linked=["rentals", "film_category"],
        derive=_publish_category_revenue,
    )
    warehouse = open_warehouse(spark, data_dir, out_dir)
    if warehouse.holds("category_revenue") and not warehouse.holds(totals.table):
        raise ValueError(
            f"{warehouse.folder} lacks the sums per film behind its category_revenue"
        )
    return totals.follow(warehouse, "category_revenue_stream", every).read(
        "category_revenue"
    )


def match_payments(house: Warehouse, events: DataFrame) -> None:
    """Join a batch's payments to the rentals seen so far, and its rentals to pending payments.

    A payment stays pending, with no timeout, until its rental arrives and is then processed once.
    Both state tables are pruned to the files whose rental id range overlaps the batch's ids.
    """

    def prune_files(table: str, new_df: DataFrame) -> list[str]:
        return house.files_near(table, new_df.select("rental_id"))

    def union_stored(new_df: DataFrame, table: str, paths: list[str]) -> DataFrame:
        return new_df.unionByName(house.read(table, paths)) if paths else new_df

    new_rentals = events.filter(F.isnull("payment_id")).select(*_RENTAL_COLUMNS)
    new_payments = events.filter(F.isnotnull("payment_id")).select(*_PAYMENT_COLUMNS)
    pending_files = prune_files("waiting_payments", new_rentals)
    payments = union_stored(new_payments, "waiting_payments", pending_files)
    rentals = union_stored(
        new_rentals, "seen_rentals", prune_files("seen_rentals", new_payments)
    )
    matching_rentals = filter_to_matching_keys(payments, rentals, ["rental_id"])
    with staged_briefly(lookup(payments, matching_rentals, "rental_id")) as joined:
        on_time = joined.filter(
            F.col("payment_date").between(F.col("rental_date"), payment_due())
        )
        confirmed = on_time.select(
            "payment_id", *_RENTAL_COLUMNS, "payment_date", "amount"
        )
        pending = joined.filter(F.isnull("rental_date")).select(*_PAYMENT_COLUMNS)
        changes = {
            "paid_checkouts": Append(confirmed),
            "seen_rentals": Append(new_rentals, key="rental_id"),
            "waiting_payments": (
                Rewrite(pending_files, pending)
                if pending_files
                else Append(pending, "rental_id")
            ),
        }
        house.publish(changes)


def checkout_payment_match_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each payment made within thirty minutes of its rental to `paid_checkouts`.

    A rental and its payment may arrive in either order.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    rentals = read_stream(warehouse, "rentals").select(*_RENTAL_COLUMNS)
    payments = read_stream(warehouse, "payments").select(*_PAYMENT_COLUMNS)
    events = union_all([rentals, payments])
    warehouse = run_stream(
        events, warehouse, "checkout_payment_match_stream", match_payments, every
    )
    return warehouse.read("paid_checkouts")
