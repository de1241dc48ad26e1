"""Incremental loads of individual recruitment tables from intake forms.

Each load keeps the first valid record per natural key and quarantines invalid records. Existing
rows are never updated, so a load can be rerun as new forms arrive. Loads can run in any order
because rows reference candidates and applications by natural key.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ordinal_position
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.outcomes import INSERTED, outcome_from_checks
from tallyhouse.operators.rules import passes_rules, required
from tallyhouse.plans.entities import Entity
from tallyhouse.plans.loading import Load
from tallyhouse.plans.recruitment import forms, rules
from tallyhouse.plans.recruitment.forms import APPLICATION_KEY, PLACE_KEY
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Append, Replace, Warehouse, open_warehouse


def _load_entity(
    warehouse: Warehouse, job: str, entity: Entity, *output_columns: str
) -> DataFrame:
    df = entity.load(warehouse, job, warehouse.read("applications"))
    return df.select(*entity.keys, "intake_id", *output_columns)


def _load_with_parent(warehouse: Warehouse, job: str, entity: Entity) -> DataFrame:
    """Load an entity together with its single parent, resolving each new row's foreign key."""
    intake = warehouse.read("applications")
    (parent,) = entity.parents
    tasks = {
        target.table: partial(target.new_rows, warehouse, intake)
        for target in (parent, entity)
    }
    new_parents, children = run_concurrently(warehouse.spark, tasks).values()
    parents = warehouse.read_or_empty(parent.table, new_parents.schema).unionByName(
        new_parents
    )
    children = lookup(
        children, parents.select(*parent.keys, parent.id_column), parent.keys
    )
    Load(warehouse, job).publish(
        {parent.table: Append(new_parents), entity.table: Append(children)},
        refused=[entity.invalid_entries(intake)] if entity.rules else [],
    )
    return warehouse.read(entity.table)


def recruitment_city_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `countries` and `cities` from the forms' locations, keeping the first-seen spelling.

    The same city name may occur in several countries. Returns each city with its mention count.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    cities = _load_with_parent(warehouse, "recruitment_city_load", forms.CITIES)
    mention_counts = (
        forms.CITIES.entries(warehouse.read("applications"))
        .groupBy(*PLACE_KEY)
        .agg(F.count_distinct("intake_id", "entry_no").alias("mention_count"))
    )
    countries = warehouse.read("countries").select("country_id", "country_name")
    return (
        lookup(cities.join(mention_counts, PLACE_KEY, "left"), countries, "country_id")
        .fillna(0, "mention_count")
        .select(
            *PLACE_KEY,
            "country_name",
            "city_name",
            "mention_count",
            "country_id",
            "city_id",
        )
    )


def candidate_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `candidates`, one row per email, with a derived full name and optional preferred city."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = [
        "email",
        "full_name",
        "phone",
        "date_of_birth",
        "city_key",
        "country_key",
    ]
    return _load_entity(warehouse, "candidate_load", forms.CANDIDATES, *output_columns)


def job_posting_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `companies` and `jobs`, one job per company and title, validating salaries and dates."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    jobs = _load_with_parent(warehouse, "job_posting_load", forms.VACANCIES)
    output_columns = [
        "salary_min",
        "salary_max",
        "employment_type",
        "work_mode",
        "posted_at",
    ]
    return jobs.select(*forms.JOB_KEY, "intake_id", "city_name", *output_columns)


def candidate_skill_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `candidate_skills`, one row per candidate and skill, keeping the first-seen level."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = ["proficiency_level", "acquired_date"]
    return _load_entity(
        warehouse, "candidate_skill_load", forms.CANDIDATE_SKILLS, *output_columns
    )


def work_experience_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `work_experience`, one row per candidate and employer.

    Rejects jobs that end before they start, or that are marked current but have an end date.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = ["job_position", "start_date", "end_date", "is_current"]
    return _load_entity(
        warehouse, "work_experience_load", forms.WORK_EXPERIENCE, *output_columns
    )


def candidate_service_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `candidate_services`, one row per candidate, service and status (default 'assigned')."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = ["active_from", "active_to"]
    return _load_entity(
        warehouse, "candidate_service_load", forms.CANDIDATE_SERVICES, *output_columns
    )


def application_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `job_applications`, deduplicated by candidate and vacancy.

    Returns each form's load outcome and, for valid forms, the form retained after deduplication.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    intake = warehouse.read("applications")
    # Use a different table name to avoid shadowing the source feed, also named `applications`.
    entity = replace(forms.APPLICATIONS, table="job_applications")
    loaded_applications = entity.load(warehouse, "application_load", intake).select(
        *APPLICATION_KEY,
        F.struct(F.col("intake_id").alias("kept_intake_id"), "applied_at").alias(
            "kept"
        ),
    )
    is_valid = passes_rules(entity.rules)
    outcome = outcome_from_checks(
        INSERTED,
        incomplete=~passes_rules(required(*APPLICATION_KEY)),
        invalid=~is_valid,
        duplicate=F.col("intake_id") != F.col("kept.kept_intake_id"),
    )
    return (
        lookup(entity.entries(intake).distinct(), loaded_applications, APPLICATION_KEY)
        .withColumns({"outcome": outcome, "kept": F.when(is_valid, F.col("kept"))})
        .select("intake_id", "outcome", "kept.*")
    )


def mark_current_status(history: DataFrame) -> DataFrame:
    """Set `is_active` on each application's latest status, breaking ties by the later stage.

    An application has at most one row per status, so window partitions stay small.
    """
    status_window = Window.partitionBy(*APPLICATION_KEY).orderBy(
        F.desc("changed_at"),
        ordinal_position("status", rules.APPLICATION_STATUSES).desc(),
    )
    return history.withColumn("is_active", F.row_number().over(status_window) == 1)


def application_status_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `application_status_history`, one row per application and status.

    `is_active` flags the current status. A new status can clear the flag on an existing row, so
    the table is overwritten.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    entity = forms.STATUS_HISTORY
    intake = warehouse.read("applications")
    new_statuses = entity.new_rows(warehouse, intake)
    history = (
        warehouse.read_or_empty(entity.table, new_statuses.schema)
        .drop("is_active")
        .unionByName(new_statuses)
    )
    Load(warehouse, "application_status_load").publish(
        {entity.table: Replace(mark_current_status(history))},
        refused=[entity.invalid_entries(intake)],
    )
    output_columns = ["intake_id", "changed_at", "notes", "is_active"]
    return warehouse.read(entity.table).select(*entity.keys, *output_columns)


def interview_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `interviews`, one row per application, interview type and scheduled time.

    Each interview requires a company representative and either a city or a meeting link.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = ["rep_key", "city_name", "meeting_link", "outcome"]
    return _load_entity(warehouse, "interview_load", forms.INTERVIEWS, *output_columns)


def placement_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load `placements`, at most one row per application, validating salary, fee and dates."""
    warehouse = open_warehouse(spark, data_dir, out_dir)
    output_columns = ["start_date", "end_date", "salary_agreed", "placement_fee"]
    return _load_entity(warehouse, "placement_load", forms.PLACEMENTS, *output_columns)
