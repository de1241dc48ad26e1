"""Film catalogue reports: categories, rental popularity and stock availability."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.arguments import require_distinct_values
from tallyhouse.functions.text import full_name, code_to_label
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.lookup import lookup, filter_to_matching_keys
from tallyhouse.operators.numbering import add_group_row_number
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.rental.links import (
    read_films_with_categories,
    with_inventory_column,
)
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.warehouse import Warehouse, read_tables

GENRES = ("Drama", "Travel", "Documentary")
# Audience age for each rating, and the message for a search with no results.
AUDIENCE_AGES = {
    "G": "All ages (0+)",
    "PG": "0+ (parental guidance)",
    "PG-13": "13+",
    "R": "17+",
    "NC-17": "18+",
}
NOT_IN_STOCK_TEMPLATE = "Film with title matching '%s' was not found in stock."


def _has_category(category: str) -> Column:
    return F.exists(
        "categories", lambda name: F.upper(name) == F.upper(F.lit(category))
    )


def films_in_category(
    spark: SparkSession,
    data_dir: str,
    category: str = "Animation",
    year_from: int = 2017,
    year_to: int = 2019,
    rate_above: float = 1,
) -> DataFrame:
    """Return films in a category and release year range with a rental rate over `rate_above`."""
    return (
        read_films_with_categories(Warehouse(spark, data_dir))
        .filter(F.col("release_year").between(year_from, year_to))
        .filter((F.col("rental_rate") > rate_above) & _has_category(category))
        .select("film_id", "title")
        .orderBy("title", "film_id")
    )


def genre_counts_by_year(
    spark: SparkSession,
    data_dir: str,
    genres: Sequence[str] = GENRES,
    keep_empty_years: bool = True,
) -> DataFrame:
    """Count films per release year, with one column per genre.

    Years with only films of other genres show zeros, or are dropped if `keep_empty_years` is False.
    """
    count_exprs = {
        f"number_of_{genre.lower()}_movies": F.count_if(_has_category(genre))
        for genre in require_distinct_values("genres", genres)
    }
    yearly_counts = (
        read_films_with_categories(Warehouse(spark, data_dir))
        .filter(F.exists("categories", F.isnotnull))
        .groupBy("release_year")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    if not keep_empty_years:
        yearly_counts = yearly_counts.filter(
            sum(F.col(f"`{name}`") for name in count_exprs) > 0
        )
    return yearly_counts.orderBy(F.desc_nulls_first("release_year"))


def genre_counts_in_active_years(
    spark: SparkSession, data_dir: str, genres: Sequence[str] = GENRES
) -> DataFrame:
    """Return `genre_counts_by_year` for only the years with at least one film in `genres`."""
    return genre_counts_by_year(spark, data_dir, genres, keep_empty_years=False)


def top_rented_films_with_audience(
    spark: SparkSession,
    data_dir: str,
    top: int = 5,
    ages: Mapping[str, str] = AUDIENCE_AGES,
) -> DataFrame:
    """Return the most rented films, with the audience age for each film's rating."""
    films, inventory, rentals = read_tables(
        spark, data_dir, "films", "inventory", "rentals"
    )
    return (
        with_inventory_column(
            rentals.groupBy("inventory_id").count(), inventory, "film_id"
        )
        .groupBy("film_id")
        .agg(F.sum("count").alias("rental_count"))
        .join(films, "film_id")
        .select("film_id", "title", "rental_count", "rating")
        .withColumn("expected_age", code_to_label("rating", ages))
        .orderBy(F.desc("rental_count"), "title", "film_id")
        .limit(top)
    )


def most_popular_film_by_country(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = ("Veldoria", "Ostrany Isles", "Zanmeré", "Nowhereland"),
) -> DataFrame:
    """Return the most rented film per listed customer country, breaking ties by lowest `film_id`.

    Country names must match exactly. Unknown countries and those without rentals are omitted.
    """
    countries = require_distinct_values("countries", countries)
    patrons, rentals, inventory, films = read_tables(
        spark, data_dir, "patrons", "rentals", "inventory", "films"
    )
    customer_countries = patrons.filter(F.col("country").isin(countries)).select(
        "customer_id", "country"
    )
    rental_counts = (
        with_inventory_column(
            lookup(rentals, customer_countries, "customer_id", "inner"),
            inventory,
            "film_id",
        )
        .groupBy("country", "film_id")
        .agg(F.count("*").alias("rental_count"))
    )
    enriched = rental_counts.join(films, "film_id").select(
        "country",
        "film_id",
        "title",
        "rating",
        F.trim("language_name").alias("language_name"),
        "length_min",
        "release_year",
        "rental_count",
    )
    top_films = first_per_key(
        enriched, ["country"], [-F.col("rental_count"), "film_id"]
    )
    return top_films.orderBy("country")


def films_in_stock_by_title(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = ("%love%", "love%", "%nonexistent_movie%"),
) -> DataFrame:
    """For each LIKE pattern, return the matching copies with no open rental and their last renter.

    Matching is case-insensitive. Within a pattern, copies are numbered by last rental date, oldest
    first and never-rented copies last. A pattern with no results yields a single not-found row.
    """
    patterns = require_distinct_values("patterns", patterns)
    films, inventory, rentals, patrons = read_tables(
        spark, data_dir, "films", "inventory", "rentals", "patrons"
    )
    # Only % and _ are special, so a backslash must not act as LIKE's escape character.
    escaped = {
        pattern: F.upper(F.lit(pattern.replace("\\", "\\\\"))) for pattern in patterns
    }
    match_exprs = (
        F.when(F.like(F.upper("title"), escaped[pattern]), pattern)
        for pattern in patterns
    )
    matching_films = films.select(
        "film_id",
        F.col("title").alias("film_title"),
        F.trim("language_name").alias("language_name"),
        F.explode(F.array(*match_exprs)).alias("title_pattern"),
    ).dropna(subset="title_pattern")
    copies = lookup(
        inventory.select("inventory_id", "film_id"), matching_films, "film_id", "inner"
    )

    matching_rentals = filter_to_matching_keys(copies, rentals, ["inventory_id"])
    rental_status = matching_rentals.groupBy("inventory_id").agg(
        F.bool_or(F.isnull("return_date")).alias("is_out"),
        F.max("rental_date").alias("rental_date"),
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias(
            "customer_id"
        ),
    )
    in_stock = copies.join(rental_status, "inventory_id", "left").filter(
        "is_out IS NOT TRUE"
    )
    customer_names = patrons.select("customer_id", full_name().alias("customer_name"))
    sort_order = [F.asc_nulls_last("rental_date"), "film_title", "inventory_id"]
    found = add_group_row_number(
        lookup(in_stock, customer_names, "customer_id"),
        "row_num",
        "title_pattern",
        sort_order,
    )

    requested_patterns = create_literal_df(
        spark, [(pattern,) for pattern in patterns], "title_pattern string"
    )
    not_found = requested_patterns.subtract(
        found.select("title_pattern").distinct()
    ).withColumns(
        {
            "row_num": F.lit(1),
            "film_title": F.format_string(NOT_IN_STOCK_TEMPLATE, "title_pattern"),
        }
    )
    detail_columns = [
        "inventory_id",
        "film_title",
        "language_name",
        "customer_name",
        "rental_date",
    ]
    return union_all([found, not_found]).select(
        "title_pattern", "row_num", *detail_columns
    )
