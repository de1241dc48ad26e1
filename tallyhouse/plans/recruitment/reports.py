"""Application, interview and candidate reports computed directly from the intake forms.

An application may appear on several forms at different stages; reports aggregate across them all.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.arguments import require_distinct_values
from tallyhouse.functions.dates import parse_date
from tallyhouse.functions.text import ordinal_position
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.plans.recruitment.forms import (
    APPLICATION_KEY,
    INTERVIEWS,
    keys,
    explode_entries,
)
from tallyhouse.plans.recruitment.rules import (
    APPLICATION_STATUSES,
    INTERVIEW_TYPES,
    PROFICIENCY_LEVELS,
)
from tallyhouse.sources.warehouse import read_table


def application_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's vacancies, applications, and applications that reached each stage."""
    stages = {
        status: F.array_contains("status_history.status", status)
        for status in APPLICATION_STATUSES
    }
    stages["placed"] = F.isnotnull("placement.start_date")
    return (
        read_table(spark, data_dir, "applications")
        .groupBy(*keys(*APPLICATION_KEY))
        .agg(*(F.bool_or(reached).alias(stage) for stage, reached in stages.items()))
        .dropna(subset=APPLICATION_KEY)
        .groupBy("company_key")
        .agg(
            F.count_distinct("title_key").alias("vacancy_count"),
            F.count("*").alias("application_count"),
            *(F.count_if(stage).alias(f"{stage}_count") for stage in stages),
        )
        .withColumn(
            "placement_rate", F.col("placed_count") / F.col("application_count")
        )
    )


def interview_pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interview outcomes by company and type. The pass rate is passed / (passed + failed).

    If forms have conflicting outcomes for an interview, the first one is used.
    """
    entries = (
        INTERVIEWS.entries(read_table(spark, data_dir, "applications"))
        .select(*INTERVIEWS.keys, *INTERVIEWS.order, "outcome")
        .dropna(subset=INTERVIEWS.keys)
        .filter(F.col("interview_type").isin(*INTERVIEW_TYPES))
    )
    outcome_counts = [
        F.count_if(F.col("outcome") == outcome).alias(f"{outcome}_count")
        for outcome in ("passed", "failed", "no_show")
    ]
    completed_count = F.col("passed_count") + F.col("failed_count")
    return (
        first_per_key(entries, INTERVIEWS.keys, INTERVIEWS.order)
        .groupBy("company_key", "interview_type")
        .agg(F.count("*").alias("interview_count"), *outcome_counts)
        .withColumn("pass_rate", F.try_divide("passed_count", completed_count))
    )


def candidate_tenure(
    spark: SparkSession, data_dir: str, as_of: date | str = "2026-01-01"
) -> DataFrame:
    """Compute each candidate's days employed and longest employment gap up to `as_of`.

    Overlapping days count once. Only the longest interval per start date is needed, which limits
    each candidate to one row per calendar day, however many forms repeat their history.
    """
    capped_end_date = F.least("end_date", F.lit(parse_date(as_of)))
    intervals = (
        explode_entries(
            read_table(spark, data_dir, "applications"), "experience", ["email_key"]
        )
        .filter(F.isnotnull("email_key") & (F.col("start_date") <= capped_end_date))
        .groupBy("email_key", "start_date")
        .agg(F.max(capped_end_date).alias("end_date"))
    )
    candidate_window = Window.partitionBy("email_key").orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        candidate_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    non_overlapping_days = F.datediff(
        "end_date", F.greatest(F.date_sub("start_date", 1), "covered_to")
    )
    gap_days = F.datediff("start_date", "covered_to") - 1
    return (
        intervals.withColumn("covered_to", previous_max_end)
        .groupBy("email_key")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max("end_date").alias("last_day"),
            F.sum(F.greatest(non_overlapping_days, F.lit(0)))
            .cast("int")
            .alias("days_worked"),
            F.max(F.greatest(gap_days, F.lit(0))).alias("longest_break_days"),
        )
    )


def candidate_skill_search(
    spark: SparkSession,
    data_dir: str,
    skills: Sequence[str] = ("Ledger Planning", "Freight Planning"),
    min_level: str = "intermediate",
) -> DataFrame:
    """Find candidates with every requested skill at `min_level` or above, across all their forms.

    `weakest_level` is the minimum of the candidate's highest level in each requested skill.
    """
    skills = require_distinct_values("skills", skills)
    if min_level not in PROFICIENCY_LEVELS:
        raise ValueError(
            f"min_level must be one of {PROFICIENCY_LEVELS}, not {min_level!r}"
        )

    def get_max_level(skill_name: str) -> Column:
        matches_skill = F.upper("skill.skill_name") == F.upper(F.lit(skill_name))
        level = F.when(
            matches_skill,
            ordinal_position("skill.proficiency_level", PROFICIENCY_LEVELS),
        )
        return F.coalesce(F.max(level), F.lit(0))

    return (
        read_table(spark, data_dir, "applications")
        .filter(F.isnotnull("email"))
        .select(
            *keys("email_key"), "intake_id", F.explode_outer("skills").alias("skill")
        )
        .groupBy("email_key")
        .agg(
            F.array_min(F.array(*map(get_max_level, skills))).alias("weakest_level"),
            F.max("intake_id").alias("latest_intake_id"),
        )
        .filter(F.col("weakest_level") > PROFICIENCY_LEVELS.index(min_level))
        .withColumn(
            "weakest_level",
            F.element_at(F.lit(list(PROFICIENCY_LEVELS)), F.col("weakest_level")),
        )
    )
