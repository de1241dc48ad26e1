"""Actor career reports. Actors are identified by their id and name in the films' cast lists."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.plans.rental.links import ACTOR_COLUMNS, read_film_cast
from tallyhouse.sources.warehouse import Warehouse


def _read_dated_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_film_cast(Warehouse(spark, data_dir), "release_year").filter(
        F.isnotnull("release_year")
    )


def _name_sort_order() -> list[Column]:
    return [F.asc_nulls_last("first_name"), F.asc_nulls_last("last_name")]


def top_actors_by_films(
    spark: SparkSession, data_dir: str, since_year: int = 2015, top: int = 5
) -> DataFrame:
    """Return the actors with the most films released in `since_year` or later."""
    return (
        _read_dated_appearances(spark, data_dir)
        .filter(F.col("release_year") >= since_year)
        .groupBy(*ACTOR_COLUMNS)
        .agg(F.count("*").alias("number_of_movies"))
        .orderBy(F.desc("number_of_movies"), *_name_sort_order(), "actor_id")
        .limit(top)
    )


def actor_inactivity(
    spark: SparkSession, data_dir: str, current_year: int | None = 2026, top: int = 5
) -> DataFrame:
    """Return the actors with the most years since their latest film.

    If `current_year` is None, the current UTC year is used.
    """
    year = (
        F.year(utc_date(F.current_timestamp()))
        if current_year is None
        else F.lit(current_year)
    )
    return (
        _read_dated_appearances(spark, data_dir)
        .groupBy(*ACTOR_COLUMNS)
        .agg(F.max("release_year").alias("latest_release_year"))
        .withColumn("years_inactive", year - F.col("latest_release_year"))
        .orderBy(F.desc("years_inactive"), "actor_id", *_name_sort_order())
        .limit(top)
    )


def actor_longest_career_gap(
    spark: SparkSession, data_dir: str, top: int = 5
) -> DataFrame:
    """Return the actors with the longest gap between successive release years."""
    actor_window = Window.partitionBy(*ACTOR_COLUMNS).orderBy("release_year")
    return (
        _read_dated_appearances(spark, data_dir)
        .distinct()
        .withColumn(
            "gap", F.lead("release_year").over(actor_window) - F.col("release_year")
        )
        .dropna(subset="gap")
        .groupBy(*ACTOR_COLUMNS)
        .agg(F.max("gap").alias("max_gap_years"))
        .orderBy(F.desc("max_gap_years"), "actor_id", *_name_sort_order())
        .limit(top)
    )
