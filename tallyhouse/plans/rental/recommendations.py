"""Film recommendations based on each customer's category preferences.

Films are ranked by distinct renters within each category and within the whole catalogue, which is
treated as an extra category in the `shelf` column. The model picks a category roughly in proportion
to its share of the customer's past rentals, then a film in proportion to its popularity. A film's
score is the highest such probability across its categories.

The ranking within a category is the same for all customers, so only the highest-ranked films a
customer has not rented in each of their categories are candidates. Scoring only those gives the
exact top N at a cost proportional to the rentals, avoiding a cross join of customers and films.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_positive
from tallyhouse.functions.dates import utc_midnight
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.lookup import inline_if_small, lookup
from tallyhouse.operators.numbering import add_group_row_number
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.operators.reshape import union_with_source, union_all
from tallyhouse.plans.rental.links import (
    explode_categories,
    read_films_with_categories,
    with_inventory_column,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Warehouse

# Categories are lower-cased, so this value cannot collide with a real category.
WHOLE_CATALOGUE = "ALL"
# Smoothing priors for cold starts. Each customer gets PRIOR_RENTALS pseudo-rentals, so new customers
# fall back to popularity. Each film gets PRIOR_RENTERS pseudo-renters, so new films can appear.
PRIOR_RENTALS = 2.0
PRIOR_RENTERS = 0.5

_PREFERENCE_KEY = ["customer_id", "shelf"]


def _rank_films_by_category(rental_history: DataFrame, films: DataFrame) -> DataFrame:
    """Return each film's `popularity` and its rank (`place`) in each of its categories."""
    renter_counts = rental_history.groupBy("film_id").count()
    popularity = (F.coalesce("count", F.lit(0)) + PRIOR_RENTERS).alias("popularity")
    films_with_counts = films.join(renter_counts, "film_id", "left")
    film_categories = films_with_counts.select(
        "film_id", popularity, F.lit(WHOLE_CATALOGUE).alias("shelf")
    ).union(films_with_counts.select("film_id", popularity, explode_categories()))
    return add_group_row_number(
        film_categories, "place", "shelf", [F.desc("popularity"), "film_id"]
    )


def _score_preferences(
    rented_ranks: DataFrame, rankings: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the rented film count (`seen`) and popularity `weight` per customer and category."""
    catalogue_rows = customers.withColumn("shelf", F.lit(WHOLE_CATALOGUE))
    counts = (
        union_all([rented_ranks, catalogue_rows])
        .groupBy(*_PREFERENCE_KEY)
        .agg(F.count("place").alias("seen"))
    )
    category_totals = rankings.groupBy("shelf").agg(F.sum("popularity").alias("size"))
    counts = stage(lookup(counts, inline_if_small(category_totals), "shelf", "inner"))
    is_whole_catalogue = F.col("shelf") == WHOLE_CATALOGUE
    customer_totals = counts.filter(is_whole_catalogue).select(
        "customer_id",
        (F.col("seen") + PRIOR_RENTALS).alias("rentals"),
        (PRIOR_RENTALS / F.col("size")).alias("by_chance"),
    )
    category_affinity = F.when(is_whole_catalogue, 0).otherwise(
        F.col("seen") / F.col("size")
    )
    weight = (category_affinity + F.col("by_chance")) / F.col("rentals")
    return lookup(counts, customer_totals, "customer_id").select(
        *_PREFERENCE_KEY, "seen", weight.alias("weight")
    )


def recommend_films(
    rental_history: DataFrame, films: DataFrame, customers: DataFrame, top: int
) -> DataFrame:
    """Return the `top` films per customer, given distinct (customer, film) pairs in `rental_history`."""
    rankings = _rank_films_by_category(rental_history, films)
    rented_ranks = stage(
        lookup(rental_history, rankings, "film_id", "inner").select(
            *_PREFERENCE_KEY, "place"
        )
    )
    preferences = _score_preferences(rented_ranks, rankings, customers)
    # A category's best unrented films are at most `top` ranks after rank 0 or after a rented film.
    top_rented = lookup(rented_ranks, preferences, _PREFERENCE_KEY).filter(
        F.col("place") < F.col("seen") + top
    )
    range_starts = union_all([top_rented, preferences.withColumn("place", F.lit(0))])
    max_rank = F.least("place", "seen") + top
    candidates = range_starts.withColumn(
        "place", F.explode(F.sequence(F.col("place") + 1, max_rank))
    )
    unrented = lookup(candidates, rented_ranks, [*_PREFERENCE_KEY, "place"], "anti")
    scored = lookup(unrented, rankings, ["shelf", "place"], "inner").select(
        "customer_id",
        "film_id",
        (F.col("weight") * F.col("popularity")).alias("score"),
        "shelf",
    )
    best_scores = first_per_key(
        scored, ["customer_id", "film_id"], [-F.col("score"), "shelf"]
    )
    return top_n_per_group(
        best_scores, ["customer_id"], F.struct(-F.col("score"), "film_id"), top, "rank"
    )


def _read_first_rentals(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Return the first rental timestamp for each (customer, film) pair."""
    rentals = with_inventory_column(
        warehouse.read("rentals"), warehouse.read("inventory"), "film_id"
    )
    first_rentals = rentals.groupBy("customer_id", "film_id").agg(
        F.min("rental_date").alias("first_rented")
    )
    return stage(lookup(first_rentals, customers, "customer_id", "semi"))


def film_recommendations(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Recommend to each customer the `top` films that they have not rented yet.

    `because_of` is the category that produced the film's score; null means popularity alone.
    """
    require_positive("top", top)
    warehouse = Warehouse(spark, data_dir)
    customers = warehouse.read("patrons").select("customer_id")
    rental_history = _read_first_rentals(warehouse, customers)
    recommendations = recommend_films(
        rental_history, read_films_with_categories(warehouse), customers, top
    )
    return lookup(
        recommendations, warehouse.read("films").select("film_id", "title"), "film_id"
    ).select(
        "customer_id",
        "rank",
        "film_id",
        "title",
        "score",
        F.nullif("shelf", F.lit(WHOLE_CATALOGUE)).alias("because_of"),
    )


def film_recommendation_backtest(
    spark: SparkSession, data_dir: str, as_of: date | str = "2017-10-01", top: int = 5
) -> DataFrame:
    """Count how many of the films recommended as of a past date were later rented.

    The 'taste' row evaluates the `film_recommendations` model. The 'popularity' row is the
    baseline, which recommends the most rented films to every customer.
    """
    require_positive("top", top)
    is_before_cutoff = F.col("first_rented") < utc_midnight(as_of)
    warehouse = Warehouse(spark, data_dir)
    customers = warehouse.read("patrons").select("customer_id")
    films = read_films_with_categories(warehouse)
    rental_history = _read_first_rentals(warehouse, customers)
    uncategorised = films.withColumn("categories", F.lit(None).cast("array<string>"))

    def count_hits(catalogue: DataFrame) -> DataFrame:
        recommendations = recommend_films(
            rental_history.filter(is_before_cutoff), catalogue, customers, top
        )
        return recommendations.join(
            rental_history, ["customer_id", "film_id"], "left"
        ).agg(
            F.count("*").alias("suggestion_count"),
            F.count("first_rented").alias("hit_count"),
        )

    backtests = {
        "taste": partial(count_hits, films),
        "popularity": partial(count_hits, uncategorised),
    }
    hit_rate = F.try_divide("hit_count", "suggestion_count")
    return union_with_source("method", run_concurrently(spark, backtests)).withColumn(
        "hit_rate", hit_rate
    )
