"""Link films to actors and categories from catalogue requests, matching by name and title.

The link tables `film_actor` and `film_category` are seeded from the array columns in `films`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.changes import insert_if_absent, insert_ignore
from tallyhouse.operators.lookup import inline_if_small, lookup, resolve_id
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.plans.loading import Load, to_quarantine_entries, select_requests
from tallyhouse.plans.rental.links import (
    ACTOR_COLUMNS,
    explode_actors,
    explode_categories,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import Append, Warehouse, open_warehouse

NAME_COLUMNS = ["first_name", "last_name"]


def _read_request_entries(house: Warehouse, entries: Column) -> DataFrame:
    """Return one row per array entry in the catalogue requests, with the lower-cased film `title`."""
    title = F.lower("film.title").alias("title")
    return select_requests(house.read("app_requests"), "catalog", title, entries)


def _select_titles(films: DataFrame) -> DataFrame:
    return films.select("film_id", F.lower("title").alias("title"))


def _match_to_films(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Deduplicate the request entries and join each to every film with a matching title."""
    distinct_requests = requests.drop("request_id").distinct()
    return lookup(distinct_requests, _select_titles(films), "title", "inner").drop(
        "title"
    )


def _quarantine_unmatched(
    column: str, requests: DataFrame, valid_values: DataFrame, table: str
) -> DataFrame:
    """Build quarantine entries for requests whose title or category is not in `valid_values`."""
    unmatched = lookup(
        requests, valid_values.select(column).distinct(), column, "anti"
    ).distinct()
    return to_quarantine_entries(
        unmatched, table, "request_id", reason=f"unknown_{column}"
    )


def _publish_links(
    load: Load,
    table: str,
    listed: DataFrame,
    wished: DataFrame,
    refused: list[DataFrame],
) -> None:
    """Append the missing links from `films` (`listed`) and from requests (`wished`), deduplicated.

    Only the links newly introduced by requests are logged.
    """
    key_columns = listed.columns
    existing_links = load.house.read_or_empty(table, listed.schema)
    new_links = stage(
        insert_if_absent(listed.unionByName(existing_links), wished, key_columns)
    )
    inserts = insert_if_absent(existing_links, listed, key_columns).unionByName(
        new_links.select(*key_columns)
    )
    load.publish({table: Append(inserts.distinct())}, log=new_links, refused=refused)


def _read_requested_actors(house: Warehouse) -> DataFrame:
    return _read_request_entries(house, F.inline("film.actors")).dropna(
        subset=NAME_COLUMNS
    )


def load_actors(house: Warehouse) -> None:
    """Append missing actors from `films` and from requests to `actors`, assigning ids to new names."""
    film_actors = explode_actors(house.read("films"))
    requests = _read_requested_actors(house)
    existing_actors = house.read_or_empty("actors", film_actors.schema)
    name_keys = dict(zip(("first_key", "last_key"), lowercase_columns(*NAME_COLUMNS)))
    known_actors = film_actors.unionByName(existing_actors).withColumns(name_keys)
    request_order = ["request_id", *NAME_COLUMNS]
    known_names = known_actors.select(*name_keys).distinct()
    unknown_actors = insert_ignore(
        known_names, requests.withColumns(name_keys), [*name_keys], request_order
    )
    new_actors = assign_ids(
        unknown_actors, {"actor_id": max_id(known_actors, "actor_id")}, request_order
    )
    complete_names_first = [*map(F.isnull, NAME_COLUMNS), *NAME_COLUMNS]
    backfilled_actors = insert_ignore(
        existing_actors, film_actors, ["actor_id"], complete_names_first
    )
    house.publish(
        {
            "actors": Append(
                backfilled_actors.unionByName(new_actors.select(*ACTOR_COLUMNS))
            )
        }
    )


def link_cast(house: Warehouse) -> DataFrame:
    """Link the requested actors to films and return all new links. Run `load_actors` first."""
    load = Load(house, "film_cast_load")
    films = house.read("films")
    requests = _read_requested_actors(house)
    name_keys = lowercase_columns(*NAME_COLUMNS)
    requested_links = _match_to_films(
        requests.withColumns(dict(zip(NAME_COLUMNS, name_keys))), films
    )
    requested_links = resolve_id(
        requested_links,
        explode_actors(films),
        "actor_id",
        name_keys,
        into="existing_actor_id",
    )
    requested_links = resolve_id(
        requested_links, house.read("actors"), "actor_id", name_keys
    )
    # A new actor requested after `load_actors` ran has no id yet and is deferred to the next run.
    requested_links = requested_links.withColumn(
        "actor_id", F.coalesce("existing_actor_id", "actor_id")
    )
    _publish_links(
        load,
        "film_actor",
        listed=explode_actors(films, "film_id").select("film_id", "actor_id"),
        wished=requested_links.dropna(subset="actor_id"),
        refused=[
            _quarantine_unmatched(
                "title", requests, _select_titles(films), "film_actor"
            )
        ],
    )
    return load.log().select("film_id", *NAME_COLUMNS, "existing_actor_id")


def film_cast_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert unknown actors, then link the requested actors to every film with the request's title.

    The actors are committed first and are not rolled back if linking fails. Returns the new links;
    `existing_actor_id` is null for an actor not previously listed in any film.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    load_actors(house)
    return link_cast(house)


def load_categories(house: Warehouse) -> DataFrame:
    """Run the `film_category_link_load` job against an already open warehouse."""
    load = Load(house, "film_category_link_load")
    films = house.read("films")
    requests = _read_request_entries(house, explode_categories("film.categories"))
    film_categories = films.select("film_id", explode_categories())
    known_categories = inline_if_small(film_categories.select("category").distinct())
    _publish_links(
        load,
        "film_category",
        listed=film_categories,
        wished=_match_to_films(
            lookup(requests, known_categories, "category", "semi"), films
        ),
        refused=[
            _quarantine_unmatched(
                "title", requests, _select_titles(films), "film_category"
            ),
            _quarantine_unmatched(
                "category", requests, known_categories, "film_category"
            ),
        ],
    )
    return load.log().select("film_id", "category")


def film_category_link_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Link the requested categories to every film with the request's title; return the new links.

    Only categories already used by a film are accepted, so a typo cannot create a new category.
    """
    return load_categories(open_warehouse(spark, data_dir, out_dir))
