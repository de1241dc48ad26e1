"""The recruitment database: fifteen normalised tables linked by surrogate keys."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_date
from tallyhouse.operators.changes import add_column
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.numbering import assign_ids
from tallyhouse.operators.rules import Rule, passes_rules, required, split
from tallyhouse.plans.databases import publish_database, require_dedicated_warehouse
from tallyhouse.plans.entities import Entity
from tallyhouse.plans.loading import to_quarantine_entries
from tallyhouse.plans.recruitment import forms
from tallyhouse.plans.recruitment.loads import mark_current_status
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import AUDIT_COLUMN, Warehouse, open_warehouse

# Parent tables come before their children. Tables in the same level are built concurrently.
DEPENDENCY_LEVELS = (
    (forms.COUNTRIES, forms.SKILLS, forms.SERVICES, forms.COMPANIES, forms.CANDIDATES),
    (
        forms.CITIES,
        forms.REPRESENTATIVES,
        forms.VACANCIES,
        forms.CANDIDATE_SKILLS,
        forms.WORK_EXPERIENCE,
        forms.CANDIDATE_SERVICES,
    ),
    (forms.APPLICATIONS,),
    (forms.STATUS_HISTORY, forms.INTERVIEWS, forms.PLACEMENTS),
)
# Output columns per table, excluding the audit date column.
TABLE_COLUMNS = {
    "countries": "country_id country_name",
    "cities": "city_id country_id city_name",
    "skills": "skill_id skill_name category",
    "services": "service_id service_name price",
    "companies": "company_id company_name",
    "candidates": """candidate_id city_id first_name last_name full_name email phone date_of_birth
        summary""",
    "company_representatives": "rep_id company_id rep_email",
    "jobs": """job_id company_id city_id job_title salary_min salary_max employment_type work_mode
        posted_at closed_at is_active""",
    "candidate_skills": "candidate_id skill_id proficiency_level acquired_date",
    "work_experience": "candidate_id employer_name job_position start_date end_date is_current",
    "candidate_services": "candidate_id service_id status active_from active_to",
    "applications": "application_id candidate_id job_id applied_at",
    "application_status_history": "application_id status changed_at is_active notes",
    "interviews": "application_id rep_id city_id interview_type scheduled_at meeting_link outcome",
    "placements": "application_id start_date end_date salary_agreed placement_fee",
}
TABLES_WITH_OPTIONAL_CITY = ("candidates", "jobs", "interviews")
FOREIGN_KEYS = {
    entity.table: {parent.id_column: parent.table for parent in entity.parents}
    | ({"city_id": "cities"} if entity.table in TABLES_WITH_OPTIONAL_CITY else {})
    for level in DEPENDENCY_LEVELS
    for entity in level
    if entity.parents or entity.table in TABLES_WITH_OPTIONAL_CITY
}


def _required_parent_rules(entity: Entity) -> list[Rule]:
    return required(*(parent.id_column for parent in entity.parents))


def _assign_entity_ids(
    entity: Entity, intake: DataFrame, built: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve the entity's foreign keys and assign surrogate keys to rows whose parents all exist."""
    df = entity.winners(intake)
    for parent in entity.parents:
        df = lookup(
            df, built[parent.table].select(*parent.keys, parent.id_column), parent.keys
        )
    if not entity.id_column:
        return stage(df)
    return assign_ids(
        df,
        {entity.id_column: 0},
        entity.order,
        passes_rules(_required_parent_rules(entity)),
    )


def _with_city_ids(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add `city_id` to the tables that reference a city, leaving it null if unresolved.

    Interviews have no country, so they match on city name if it is unique and otherwise fall
    back to the city of that name in the vacancy's country.
    """
    cities = tables["cities"].select(*forms.PLACE_KEY, "city_id")
    unambiguous_city_id = F.when(F.count("*") == 1, F.min("city_id")).alias(
        "only_city_id"
    )
    job_countries = tables["jobs"].select(*forms.JOB_KEY, "country_key")
    interviews = tables["interviews"].select("*", *forms.keys("city_key"))
    interviews = lookup(
        interviews, cities.groupBy("city_key").agg(unambiguous_city_id), "city_key"
    )
    interviews = lookup(
        lookup(interviews, job_countries, forms.JOB_KEY), cities, forms.PLACE_KEY
    )
    return {
        "candidates": lookup(tables["candidates"], cities, forms.PLACE_KEY),
        "jobs": lookup(tables["jobs"], cities, forms.PLACE_KEY),
        "interviews": interviews.withColumn(
            "city_id", F.coalesce("only_city_id", "city_id")
        ),
    }


def build_recruitment(
    warehouse: Warehouse, run_date: date | str | None = None
) -> DataFrame:
    """Build the database in an open warehouse. See `recruitment_database_build`."""
    require_dedicated_warehouse(warehouse, TABLE_COLUMNS)
    audit_date = F.lit(parse_date(run_date or warehouse.run_at.date()))
    intake = warehouse.read_input("applications")
    tables, rejected = {}, []
    for level in DEPENDENCY_LEVELS:
        tasks = {
            entity.table: partial(_assign_entity_ids, entity, intake, tables)
            for entity in level
        }
        tables_with_ids = run_concurrently(warehouse.spark, tasks)
        for entity in level:
            parent_rules = _required_parent_rules(entity)
            tables[entity.table], orphans = split(
                tables_with_ids[entity.table], parent_rules
            )
            if entity.rules:
                rejected.append(entity.invalid_entries(intake))
            if parent_rules:
                rejected.append(
                    to_quarantine_entries(
                        orphans, entity.table, "intake_id", parent_rules, "no_parent"
                    )
                )
    tables |= _with_city_ids(tables)
    history_table = forms.STATUS_HISTORY.table
    tables[history_table] = mark_current_status(tables[history_table])
    output_tables = {
        name: add_column(
            tables[name].select(*columns.split()), AUDIT_COLUMN, audit_date
        )
        for name, columns in TABLE_COLUMNS.items()
    }
    return publish_database(
        warehouse, "recruitment_database_build", output_tables, FOREIGN_KEYS, rejected
    )


def recruitment_database_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date | str | None = None,
) -> DataFrame:
    """Normalise the intake forms into the fifteen tables and publish them atomically.

    Invalid and orphaned rows are quarantined. IDs are assigned in intake order, so rebuilds are
    deterministic. Each row's audit date is `run_date`, which defaults to today. Returns per-table
    counts of rows, orphans and rows without an audit date; the last two must be zero.
    """
    return build_recruitment(open_warehouse(spark, data_dir, out_dir), run_date)
