"""Tests for data quality audit output and handling of skewed keys."""

import pytest

from tallyhouse.plans import quality
from tallyhouse.session import ROWS_PER_TASK
from tallyhouse.sources.schemas import id_column
from tallyhouse.sources.warehouse import Warehouse
from tests.support import bag, collect_by_key, compute_expected_result, rows


@pytest.mark.parametrize(
    "job, feed",
    [
        (quality.fuel_rule_audit, "deliveries"),
        (quality.recruitment_rule_audit, "applications"),
    ],
)
def test_each_record_is_stored_once_as_valid_or_invalid(
    spark, odd, odd_dir, out_dir, job, feed
):
    violations_df = job(spark, odd_dir, out_dir)

    warehouse = Warehouse(spark, out_dir)
    invalid_ids = {row[-2] for row in rows(violations_df) if row[:-2] in ((), (feed,))}
    input_ids = {row[id_column(feed)] for row in odd[feed]}
    validity_by_id = collect_by_key(
        warehouse.read(f"screened_{feed}"), id_column(feed), "is_valid"
    )
    assert validity_by_id == {
        record_id: record_id not in invalid_ids for record_id in input_ids
    }
    partitions = [
        path.rpartition("/")[2] for path in warehouse.paths(f"screened_{feed}")
    ]
    assert partitions == ["is_valid=false", "is_valid=true"]


@pytest.mark.parametrize(
    "job", [quality.duplicate_sale_audit, quality.rental_payment_reconciliation]
)
def test_splitting_skewed_keys_does_not_change_audit_results(
    spark, odd_dir, configure, many_partitions, job
):
    configure({ROWS_PER_TASK: 1})
    assert bag(job(spark, odd_dir)) == bag(compute_expected_result(job, odd_dir))
