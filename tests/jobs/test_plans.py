"""Tests for physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from tallyhouse.plans import fuel, rental
from tests.support import get_final_plan


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )

    def get_job_plan(job):
        plan = get_final_plan(job(spark, sample_dir))
        assert not re.search("Broadcast|CartesianProduct|Python", plan)
        return plan

    return get_job_plan


def find_table_scans(plan, table):
    return [line for line in plan.splitlines() if f"/{table}.parquet" in line]


@pytest.mark.parametrize(
    "job, table, pushed, unread",
    [
        (
            fuel.latest_quarter_fuel_analytics,
            "fuel_sales",
            "GreaterThanOrEqual(sale_t",
            "sale_id",
        ),
        (
            rental.store_revenue_since,
            "payments",
            "GreaterThanOrEqual(payment_date",
            "staff_id",
        ),
        (
            rental.current_quarter_category_revenue,
            "payments",
            "LessThan(payment_date",
            "staff_id",
        ),
        (rental.most_popular_film_by_country, "patrons", "In(country", "email"),
        (
            rental.top_actors_by_films,
            "films",
            "GreaterThanOrEqual(release_year",
            "description",
        ),
        (
            rental.customer_erasure_preview,
            "app_requests",
            "EqualTo(kind,erase)",
            "person",
        ),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, job, table, pushed, unread
):
    (scan,) = find_table_scans(plan_of(job), table)
    assert pushed in scan.partition("PushedFilters")[2]
    assert unread not in scan
