"""Load films into the catalogue, with full metadata or by title only, and add them to inventory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.changes import apply_defaults, insert_if_absent, insert_ignore
from tallyhouse.operators.lookup import flag_key_exists, lookup
from tallyhouse.operators.numbering import assign_ids, max_id
from tallyhouse.operators.outcomes import (
    ACCEPTED,
    INSERTED,
    outcome_from_checks,
    null_unless_outcome,
    outcome_is,
    reject_duplicates,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.rules import (
    between,
    one_of,
    not_blank,
    passes_rules,
    required,
)
from tallyhouse.plans.loading import Load, to_quarantine_entries, select_requests
from tallyhouse.plans.rental.search import build_film_inserts, with_tokens
from tallyhouse.sources.warehouse import Append, Replace, Warehouse, open_warehouse

# Allowed film ratings, and the defaults for films added by title only.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
DEFAULT_LANGUAGE = "Klingon"
DEFAULT_TERMS = {
    "rental_duration": 3,
    "rental_rate": Decimal("4.99"),
    "replacement_cost": Decimal("19.99"),
}

TITLE_RULES = [*required("title"), not_blank("title")]
YEAR_RULE = between("release_year", 1901, 2155)
FILM_RULES = [
    *TITLE_RULES,
    *required(*DEFAULT_TERMS),
    YEAR_RULE,
    one_of("rating", RATINGS),
]


def load_films(house: Warehouse) -> DataFrame:
    """Run `film_catalog_load` against an open warehouse."""
    load = Load(house, "film_catalog_load")
    films = house.read("films")
    requests = select_requests(house.read("app_requests"), "catalog", "film.*")
    requests = load.pending(requests.drop("categories", "actors"))
    validated = flag_key_exists(
        requests,
        films,
        "_is_spoken",
        lowercase_columns("language_name"),
        lowercase_columns(F.rtrim("language_name")),
    )
    outcome = outcome_from_checks(
        INSERTED,
        unknown_language=~F.col("_is_spoken"),
        exists=F.col("_is_listed"),
        invalid=~passes_rules(FILM_RULES),
    )
    is_inserted = outcome_is(INSERTED)
    validated = assign_ids(
        flag_key_exists(
            validated, films, "_is_listed", lowercase_columns("title")
        ).withColumn("outcome", outcome),
        {"film_id": max_id(films, "film_id")},
        ["request_id"],
        where=is_inserted,
    )
    new_films = (
        validated.filter(is_inserted)
        .select("film_id", *requests.columns)
        .drop("request_id")
    )
    load.publish(
        build_film_inserts(house, new_films),
        log=validated.select("request_id", "title", "outcome", "film_id"),
        refused=[
            to_quarantine_entries(
                validated.filter(~is_inserted), "films", "request_id", FILM_RULES
            )
        ],
    )
    return load.log()


def film_catalog_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert films with full metadata into `films`, rejecting existing titles and unknown languages.

    Remakes share titles, so requests are deduplicated against the catalogue but not within the
    batch. Cast and categories are loaded separately. Returns every request with its outcome.
    """
    return load_films(open_warehouse(spark, data_dir, out_dir))


def load_inventory(house: Warehouse) -> DataFrame:
    """Run `store_inventory_load` against an open warehouse."""
    load = Load(house, "store_inventory_load")
    films, inventory, outlets = map(house.read, ("films", "inventory", "outlets"))
    first_store_id = (
        outlets.filter(F.col("kind") == "store").agg(F.min("outlet_id")).scalar()
    )
    requests = select_requests(house.read("app_requests"), "catalog", "film.title")
    titles = requests.select(F.lower("title").alias("title")).distinct()
    requested_films = lookup(films, titles, {"title": F.lower("title")}, "semi")
    copies = requested_films.select(
        "film_id", first_store_id.alias("store_id")
    ).dropna()
    stocked_film_ids = (
        inventory.filter(F.col("store_id") == first_store_id)
        .select("film_id")
        .distinct()
    )
    new_inventory = assign_ids(
        insert_if_absent(stocked_film_ids, copies, ["film_id"]),
        {"inventory_id": max_id(inventory, "inventory_id")},
        ["film_id"],
    )
    load.publish(
        {"inventory": Append(apply_defaults(new_inventory, last_update=house.run_at))},
        log=new_inventory,
    )
    return load.log()


def store_inventory_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add one copy of each requested film to the lowest-id store, unless it already has one."""
    return load_inventory(open_warehouse(spark, data_dir, out_dir))


def validate_new_titles(requests: DataFrame, films: DataFrame) -> DataFrame:
    """Trim each request's text fields, default its year and language, and add its `outcome`."""
    title_key = [F.upper("title")]
    normalized = apply_defaults(
        requests.withColumns(
            {name: F.trim(name) for name in ("title", "language_name")}
        ),
        language_name=DEFAULT_LANGUAGE,
        release_year=F.year(utc_date("received_at")),
    )
    outcome = outcome_from_checks(
        ACCEPTED,
        blank_title=~passes_rules(TITLE_RULES),
        invalid_year=~YEAR_RULE.holds(),
        duplicate_title=F.col("_is_listed"),
    )
    validated = flag_key_exists(normalized, films, "_is_listed", title_key).withColumn(
        "outcome", outcome
    )
    return reject_duplicates(
        validated, title_key, ["request_id"], "duplicate_title", ACCEPTED
    )


def _find_new_languages(house: Warehouse, accepted_requests: DataFrame) -> DataFrame:
    """Return the languages missing from `languages`, with new ids.

    `request_id` is null for a language that an existing film already uses.
    """
    existing_languages = house.read_or_empty(
        "languages", "language_id bigint, language_key string"
    )
    film_languages = house.read("films").select(
        F.trim("language_name").alias("language_name")
    )
    candidates = union_all(
        [film_languages, accepted_requests.select("language_name", "request_id")]
    )
    candidates = candidates.withColumn("language_key", F.upper("language_name"))
    sort_order = ["request_id", "language_name"]
    new_languages = insert_ignore(
        existing_languages, candidates, ["language_key"], sort_order
    )
    return assign_ids(
        new_languages,
        {"language_id": max_id(existing_languages, "language_id")},
        sort_order,
    )


def new_film_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert films by title with default rental terms and search tokens, adding missing languages.

    Requests with a blank or duplicate title or an invalid year are rejected and insert nothing.
    Film ids are assigned consecutively in request order. Returns every request with its outcome.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    load = Load(house, "new_film_ingest")
    films = house.read("films")
    request_columns = ["title", "release_year", "language_name"]
    requests = select_requests(
        house.read("app_requests"),
        "new_film",
        "received_at",
        *(f"film.{name}" for name in request_columns),
    )
    is_accepted = outcome_is(ACCEPTED)
    validated = assign_ids(
        validate_new_titles(load.pending(requests), films),
        {"film_id": max_id(films, "film_id")},
        ["request_id"],
        where=is_accepted,
    )
    new_languages = _find_new_languages(house, validated.filter(is_accepted))

    film_columns = [*request_columns, "film_id", *DEFAULT_TERMS]
    defaults = DEFAULT_TERMS | {"description": None}
    with_defaults = validated.withColumns(
        {
            name: F.lit(value).cast(films.schema[name].dataType)
            for name, value in defaults.items()
        }
    )
    log = flag_key_exists(
        with_defaults, new_languages, "creates_language", ["request_id"]
    ).select(
        "request_id",
        "outcome",
        *null_unless_outcome(ACCEPTED, *film_columns, "creates_language"),
    )
    with house.all_or_nothing():
        if "tokens" not in films.columns:
            house.publish({"films": Replace(with_tokens(house.read_whole("films")))})
        new_films = with_defaults.filter(is_accepted).select(
            *film_columns, "description"
        )
        load.publish(
            {
                **build_film_inserts(house, new_films),
                "languages": Append(new_languages),
            },
            log=log,
            refused=[
                to_quarantine_entries(
                    validated.filter(~is_accepted),
                    "films",
                    "request_id",
                    [*TITLE_RULES, YEAR_RULE],
                )
            ],
        )
    return load.log()
