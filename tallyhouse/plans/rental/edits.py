"""Merge title and description edits into existing films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import update_from
from tallyhouse.operators.lookup import flag_parent_exists, filter_to_matching_keys
from tallyhouse.operators.outcomes import ACCEPTED, outcome_from_checks, outcome_is
from tallyhouse.plans.loading import Load, latest_non_null_values, to_quarantine_entries
from tallyhouse.plans.rental.search import build_film_text_updates
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import open_warehouse

TEXT_COLUMNS = ["title", "description"]


def film_edit_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply `film_edits` to `films`, taking the latest non-null value per film and text column.

    Search tokens and the full-text field, if present, are updated in the same commit. Edits for
    unknown films, or with all text columns null, are quarantined. Returns the edited films with
    their title, description and edit count.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    load = Load(house, "film_edit_merge")
    edits = load.pending(house.read("film_edits"), "edit_id")
    films = filter_to_matching_keys(
        edits, house.read("films").select("film_id", *TEXT_COLUMNS), ["film_id"]
    )
    outcome = outcome_from_checks(
        ACCEPTED,
        unknown_film=~F.col("_is_film"),
        nothing_sent=F.isnull(F.coalesce(*TEXT_COLUMNS)),
    )
    flagged = flag_parent_exists(edits, films, "_is_film", "film_id")
    validated = stage(flagged.withColumn("outcome", outcome).drop("_is_film"))
    is_accepted = outcome_is(ACCEPTED)
    history = load.with_history(validated.filter(is_accepted), "film_id").filter(
        is_accepted
    )
    patches = history.groupBy("film_id").agg(
        *latest_non_null_values(TEXT_COLUMNS, "edit_id")
    )
    load.publish(
        build_film_text_updates(
            house, stage(update_from(films, patches, "film_id").affected)
        ),
        log=validated,
        refused=[
            to_quarantine_entries(validated.filter(~is_accepted), "films", "edit_id")
        ],
    )
    edit_counts = (
        load.log()
        .filter(is_accepted)
        .groupBy("film_id")
        .agg(F.count("*").alias("edit_count"))
    )
    return (
        house.read("films")
        .select("film_id", *TEXT_COLUMNS)
        .join(edit_counts, "film_id")
    )
