"""Tests for the cost and correctness of incremental and full refreshes of revenue totals."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.finance import totals
from tallyhouse.plans.fuel.corrections import merge_corrections
from tallyhouse.plans.loading import rewrite_matching_files
from tallyhouse.plans.rental.customers import erase_histories
from tallyhouse.plans.rental.tagging import load_categories
from tallyhouse.plans.summaries import TableVersions
from tallyhouse.sources.scratch import Scratch
from tallyhouse.sources.warehouse import Warehouse
from tests.jobs.test_arrivals import (
    make_erase_request,
    make_sale_fix_request,
    make_rental,
    make_payment,
    sale,
)
from tests.support import rows

COMEDY_RENTAL_IDS = range(100, 200)


@pytest.fixture
def house(spark, inputs, out_dir):
    """Synthetic totals for one sale, a drama rented once and a popular comedy in separate files."""
    inputs(
        films=[{"film_id": 2, "title": "Lantern", "categories": ["Comedy"]}],
        inventory=[{"inventory_id": 2, "film_id": 2, "store_id": 1}],
        rentals=[
            make_rental(rental_id) | {"inventory_id": 2}
            for rental_id in COMEDY_RENTAL_IDS
        ],
        payments=[
            make_payment(rental_id, 1, amount=1, rental_id=rental_id)
            for rental_id in COMEDY_RENTAL_IDS
        ],
    )
    film_payload = {"title": "Harbor", "categories": ["Comedy"]}
    data_dir = inputs(
        patrons=[{"customer_id": 1}, {"customer_id": 2}],
        fuel_sales=[sale(10)],
        films=[{"film_id": 1, "title": "Harbor", "categories": ["Drama"]}],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
        rentals=[make_rental(1)],
        payments=[
            make_payment(1, 2, amount=3),
            make_payment(2, 2, amount=4, rental_id=2),
        ],
        app_requests=[
            {"request_id": 1, "kind": "catalog", "film": film_payload},
            make_erase_request(2, 1),
            make_sale_fix_request(3, 10, "1.503"),
        ],
    )
    totals.refresh_totals(warehouse := Warehouse(spark, out_dir, data_dir))
    return warehouse


def refresh_and_read_totals(warehouse):
    totals.refresh_totals(warehouse)
    totals_df = totals.read_totals(warehouse).withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    return {
        row[:2]: row[2:]
        for row in rows(totals_df, "outlet_id", "product", "count", "revenue")
    }


def test_new_category_link_does_not_reprocess_rentals_of_other_films(
    house, monkeypatch
):
    load_categories(house)
    original_stage, row_counts = Scratch.stage, []

    def stage_and_count(scratch, df):
        staged_df = original_stage(scratch, df)
        row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(Scratch, "stage", stage_and_count)
    assert refresh_and_read_totals(house) == {
        (1, "diesel"): (1, 2),
        (1, "drama"): (1, 3),
        (1, "comedy"): (101, 103),
    }
    assert max(row_counts) == 1


def test_mostly_rewritten_tables_skip_row_level_diff(house, monkeypatch):
    merge_corrections(house)
    erase_histories(house)
    monkeypatch.setattr(
        TableVersions, "exchanged_rows", lambda *_: pytest.fail("read both versions")
    )
    assert refresh_and_read_totals(house) == {
        (1, "diesel"): (1, 3.01),
        (1, "drama"): (1, 3),
    }


def test_simultaneous_rental_table_changes_are_not_double_counted(
    spark, house, inputs, monkeypatch
):
    def update_column(table, key, column, value):
        keys_df = spark.range(1, 2).toDF(key)
        house.publish(
            rewrite_matching_files(
                house, table, keys_df, lambda df: df.withColumn(column, value)
            )
        )

    update_column(
        "payments", "payment_id", "amount", (F.col("amount") + 1).cast("decimal(5,2)")
    )
    update_column("rentals", "rental_id", "inventory_id", F.lit(2).cast("bigint"))
    update_column("inventory", "inventory_id", "store_id", F.lit(7).cast("bigint"))
    update_column(
        "films", "film_id", "categories", F.array(F.lit("Travel"), F.lit("Satire"))
    )
    duplicate_payments = [
        make_payment(payment_id, 2, amount=6, rental_id=2) for payment_id in (3, 4)
    ]
    inputs(rentals=[make_rental(2)], payments=duplicate_payments)

    monkeypatch.setattr(totals, "_rental_afresh", lambda _: pytest.fail("started over"))
    assert refresh_and_read_totals(house.reopened()) == {
        (1, "diesel"): (1, 2),
        (1, "comedy"): (101, 104),
        (7, "travel"): (3, 17),
        (7, "satire"): (3, 17),
    }


def test_correction_in_one_of_several_files_is_merged_incrementally(
    house, inputs, monkeypatch
):
    inputs(fuel_sales=[sale(11), sale(12)])
    totals.refresh_totals(house := house.reopened())
    merge_corrections(house)
    monkeypatch.setattr(totals, "_fuel_afresh", lambda _: pytest.fail("started over"))
    assert refresh_and_read_totals(house)[1, "diesel"] == (3, 7.01)
