"""Tests that column-level and row-level access controls cannot be bypassed."""

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.plans import access
from tallyhouse.plans.access.accounts import read_for_audience
from tallyhouse.plans.access.logins import create_customer_views
from tests.support import rows


@pytest.mark.parametrize("job", [access.staff_column_view, access.password_hash_audit])
def test_restricted_column_cannot_be_selected_filtered_or_sorted(spark, odd_dir, job):
    df = job(spark, odd_dir)
    for operation in (
        df.select,
        df.orderBy,
        lambda column: df.filter(f"{column} LIKE 'a%'"),
    ):
        with pytest.raises(AnalysisException):
            operation("password_hash").collect()


def test_enforces_allow_list_per_audience(spark, odd_dir):
    assert read_for_audience(
        spark, odd_dir, "patrons", "customer_service", ["email"]
    ).columns == ["email"]
    for table, audience, columns in [
        ("staff", "reporting", ["salary"]),
        ("staff", "customer_service", ["email"]),
        ("patrons", "reporting", None),
        ("staff", "stranger", None),
    ]:
        with pytest.raises(PermissionError):
            read_for_audience(spark, odd_dir, table, audience, columns)


def test_customer_views_show_only_the_owners_rows(spark, inputs):
    name = {"first_name": "Éva", "last_name": "Lund"}
    data_dir = inputs(
        patrons=[{"customer_id": 2, **name}, {"customer_id": 1, **name}],
        rentals=[
            {"rental_id": 10, "customer_id": 1},
            {"rental_id": 20, "customer_id": 2},
        ],
        payments=[
            {"payment_id": 11, "customer_id": 1},
            {"payment_id": 21, "customer_id": 2},
        ],
    )
    create_customer_views(spark, data_dir, "client_éva_lund")
    assert rows(spark.table("my_rentals"), "rental_id") == [(10,)]
    assert rows(spark.table("my_payments"), "payment_id") == [(11,)]
    assert spark.sql("SELECT * FROM my_rentals WHERE customer_id = 2").isEmpty()

    create_customer_views(spark, data_dir, "client_no_body")
    assert spark.table("my_payments").isEmpty()
