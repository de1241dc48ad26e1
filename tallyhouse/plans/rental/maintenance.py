"""Resumable maintenance pipeline for the rental tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.outcomes import INSERTED, outcome_is
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.loading import Load
from tallyhouse.plans.rental import catalogue, customers, loans, tagging
from tallyhouse.plans.rental.links import explode_actors, explode_categories
from tallyhouse.plans.stages import run_stages
from tallyhouse.sources.literals import create_literal_df
from tallyhouse.sources.warehouse import Warehouse, open_warehouse

STAGES = {
    "films": catalogue.load_films,
    "actors": tagging.load_actors,
    "cast": tagging.link_cast,
    "categories": tagging.load_categories,
    "inventory": catalogue.load_inventory,
    "profiles": customers.update_profiles,
    "erasures": customers.erase_histories,
    "checkouts": loans.check_out,
}
FINISHED_STAGES = "rental_maintenance_run.finished_stages"


def rental_maintenance_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the catalogue and inventory loads, then process profile updates, erasures and checkouts.

    Each stage reads the output of earlier stages and commits its changes atomically with a
    completion marker. An interrupted run resumes at the first unfinished stage. After a complete
    run, the next one starts from the first stage and processes only new requests. Returns each
    table's input, inserted, updated, deleted and final row counts.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    run_stages(house, FINISHED_STAGES, STAGES)
    return _reconcile_row_counts(house)


def _reconcile_row_counts(house: Warehouse) -> DataFrame:
    """Count rows in the input, stage logs and output independently so they can be reconciled."""

    def read_log(job: str) -> DataFrame:
        return Load(house, job).log()

    films = house.read_input("films")
    film_actor_key = ["film_id", "actor_id"]
    checkouts = read_log("rental_checkout").filter(outcome_is(loans.RENTED))
    deleted = house.read(customers.ERASED_TABLE).filter(outcome_is(customers.DELETED))
    input_tables = {
        "films": films,
        "film_actor": explode_actors(films, "film_id")
        .select(*film_actor_key)
        .distinct(),
        "film_category": films.select(explode_categories()),
    } | {
        name: house.read_input(name)
        for name in ("inventory", "patrons", "rentals", "payments")
    }
    measures = {
        "rows_before": input_tables,
        "rows_inserted": {
            "films": read_log("film_catalog_load").filter(outcome_is(INSERTED)),
            "film_actor": read_log("film_cast_load").select(*film_actor_key).distinct(),
            "film_category": read_log("film_category_link_load"),
            "inventory": read_log("store_inventory_load"),
            "rentals": checkouts,
            "payments": checkouts,
        },
        "rows_updated": {"patrons": customers.read_updated_profiles(house)},
        "rows_deleted": {
            "rentals": deleted.filter(F.col("source_table") == "rental"),
            "payments": deleted.filter(F.col("source_table") == "payment"),
        },
        "rows_after": {name: house.read(name) for name in input_tables},
    }
    tagged_dfs = [
        df.select(F.lit(table).alias("table_name"), F.lit(measure).alias("measure"))
        for measure, tables in measures.items()
        for table, df in tables.items()
    ]
    table_names = create_literal_df(
        house.spark, [(name,) for name in input_tables], "table_name string"
    )
    count_exprs = (
        F.count_if(F.col("measure") == measure).alias(measure) for measure in measures
    )
    return union_all([*tagged_dfs, table_names]).groupBy("table_name").agg(*count_exprs)
