"""Join helpers for payments, rentals, inventory, films and customers.

Rows with an unmatched foreign key are dropped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.warehouse import Warehouse

ACTOR_COLUMNS = ("actor_id", "first_name", "last_name")


def with_inventory_column(
    df: DataFrame, inventory: DataFrame, column: str
) -> DataFrame:
    """Add `film_id` or `store_id` by joining to `inventory` on `inventory_id`."""
    return lookup(df, inventory.select("inventory_id", column), "inventory_id", "inner")


def with_rental_inventory_column(
    payments: DataFrame, rentals: DataFrame, inventory: DataFrame, column: str
) -> DataFrame:
    """Add `film_id` or `store_id` to payments by joining through `rentals` to `inventory`."""
    with_inventory_id = lookup(
        payments, rentals.select("rental_id", "inventory_id"), "rental_id", "inner"
    )
    return with_inventory_column(with_inventory_id, inventory, column)


def explode_categories(categories: ColumnOrName = "categories") -> Column:
    """Explode an array into one `category` row per distinct, lowercased, non-null element."""
    lowercased = F.transform(F.array_compact(categories), lambda name: F.lower(name))
    return F.explode(F.array_distinct(lowercased)).alias("category")


def explode_actors(films: DataFrame, *film_columns: str) -> DataFrame:
    """Return one row per film and distinct actor, dropping actors with a null id."""
    appearances = films.select(*film_columns, F.inline(F.array_distinct("actors")))
    return appearances.dropna(subset="actor_id")


def read_films_with_categories(house: Warehouse) -> DataFrame:
    """Read `films`, merging any `film_category` links into each film's `categories` array."""
    films = house.read("films")
    if not house.holds("film_category"):
        return films
    linked_categories = (
        house.read("film_category").groupBy("film_id").agg(F.collect_set("category"))
    )
    all_categories = F.flatten(F.array_compact(F.array("categories", "_linked")))
    normalized = F.array_distinct(
        F.transform(all_categories, lambda name: F.lower(name))
    )
    joined = films.join(linked_categories.toDF("film_id", "_linked"), "film_id", "left")
    return joined.withColumn("categories", normalized).drop("_linked")


def read_film_cast(house: Warehouse, *film_columns: str) -> DataFrame:
    """Read cast rows from `film_actor`, falling back to `explode_actors` for unlinked films."""
    films = house.read("films")
    if not house.holds("film_actor"):
        return explode_actors(films, *film_columns)
    links = house.read("film_actor")
    with_actor_names = lookup(links, house.read("actors"), "actor_id", "inner")
    linked_cast = lookup(with_actor_names, films, "film_id", "inner").select(
        *film_columns, *ACTOR_COLUMNS
    )
    return linked_cast.unionByName(
        explode_actors(films.join(links, "film_id", "anti"), *film_columns)
    )


def count_customer_activity(rentals: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each customer's `rental_count` and `payment_count`.

    Uses a union because a join would fan out, pairing each rental with every customer payment.
    """
    events = rentals.select("customer_id", F.lit(True).alias("is_rental")).union(
        payments.select("customer_id", F.lit(False))
    )
    return events.groupBy("customer_id").agg(
        F.count_if("is_rental").alias("rental_count"),
        F.count_if(~F.col("is_rental")).alias("payment_count"),
    )
