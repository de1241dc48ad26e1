"""Tests that loads accept incremental feeds and that reprocessing a record is idempotent."""

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plans.loading import QUARANTINE
from tallyhouse.sources.schemas import FEED_SCHEMAS, STORED_SCHEMAS, id_column
from tests.support import (
    bag,
    get_file_stats,
    run_cases_concurrently,
    snapshot_warehouse,
    write_tables,
)

# Loads whose result does not depend on how the feed is split into batches.
INCREMENTAL_JOBS = """
    station_tank_load supplier_load delivery_load fuel_price_load fuel_sale_ingest
    fuel_sale_bulk_load fuel_sale_correction_review fuel_sale_correction_merge
    customer_profile_update rental_checkout new_film_ingest film_category_link_load
    recruitment_city_load candidate_load job_posting_load candidate_skill_load work_experience_load
    candidate_service_load application_load application_status_load interview_load placement_load
    customer_history_erasure rental_return_update agency_billing_run film_edit_merge
""".split()
# Jobs that validate a request against the current stored state, or that have no feed.
IDEMPOTENT_JOBS = """
    station_load employee_load loyalty_customer_load film_catalog_load store_inventory_load
    film_cast_load film_search_tokens
    film_fulltext_lexemes quarterly_summary_refresh payment_monthly_partitions
    fuel_rule_audit fuel_network_run revenue_totals_upkeep fuel_sales_ledger_run
""".split()


@pytest.fixture(scope="module")
def runs(spark, odd, request, tmp_path_factory):
    """Each job's result and warehouse snapshot after a first run and a rerun on the full feeds."""
    base_dir = tmp_path_factory.mktemp("reruns")
    feeds = {
        feed: sorted(odd[feed], key=lambda row: row[id_column(feed)])
        for feed in FEED_SCHEMAS
    }

    def run_twice(name):
        data_dir = base_dir / name / "in"
        out_dir = base_dir / name / "out"

        def run_job():
            input_stats = get_file_stats(data_dir)
            result = bag(JOBS[name](spark, data_dir, out_dir))
            assert get_file_stats(data_dir) == input_stats, "the input was changed"
            return result, snapshot_warehouse(spark, out_dir)

        num_splits = 3 if name in INCREMENTAL_JOBS else 1
        write_tables(data_dir, **{table: odd[table] for table in STORED_SCHEMAS})
        write_tables(
            data_dir,
            **{feed: rows[: len(rows) // num_splits] for feed, rows in feeds.items()}
        )
        first_run = run_job()
        write_tables(data_dir, **feeds)
        return first_run, run_job()

    yield from run_cases_concurrently(request, run_twice, "name")


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_rerun_on_redelivered_feeds_is_idempotent(runs, name):
    (result, tables), second_run = runs[name].result()

    assert set(tables) - {QUARANTINE}
    assert second_run == (result, tables)
