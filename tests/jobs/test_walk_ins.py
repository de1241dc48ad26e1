"""Most fuel sales have no customer; test that these null join keys do not cause partition skew."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.fuel.booking import Masters, judge_past_sales, judge_till_sales
from tallyhouse.plans.fuel.database import _validate_sales
from tallyhouse.plans.loading import select_requests
from tallyhouse.sources.warehouse import Warehouse
from tests.jobs.test_arrivals import PERSON_FIELDS, sale, sale_request
from tests.support import bag

SALE_COUNT = 700


@pytest.fixture
def house(spark, inputs, configure, many_partitions):
    """Synthetic walk-in sales, plus a customer whose ID and card number collide with a sale ID."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    station = {
        "outlet_id": 1,
        "station_name": "North",
        "tanks": [{"fuel_type_name": "Diesel"}],
    }
    data_dir = inputs(
        outlets=[station],
        staff=[{"staff_id": 1, "outlet_id": 1} | PERSON_FIELDS],
        patrons=[{"customer_id": 1, "loyalty_card_number": "1"} | PERSON_FIELDS],
        fuel_sales=list(map(sale, range(SALE_COUNT))),
        app_requests=list(map(sale_request, range(SALE_COUNT))),
    )
    return Warehouse(spark, data_dir)


def get_max_partition_size(validated_df):
    partition_ids_df = validated_df.select(
        F.spark_partition_id(), "outcome", "customer_id"
    )
    return max(bag(partition_ids_df).values())


@pytest.mark.parametrize("judge", [judge_till_sales, judge_past_sales])
def test_booking_avoids_partition_skew_on_walk_in_sales(house, judge):
    validated_df = judge(
        select_requests(house.read("app_requests"), "sale", "sale.*"), Masters.of(house)
    )
    assert bag(validated_df, "outcome", "customer_id") == {
        ("accepted", None): SALE_COUNT
    }
    assert get_max_partition_size(validated_df) < SALE_COUNT / 4


def test_database_build_avoids_partition_skew_on_walk_in_sales(house):
    validated_df = _validate_sales(
        house.read("fuel_sales"),
        house.read("outlets").withColumnRenamed("outlet_id", "station_id"),
        house.read("staff").withColumnRenamed("staff_id", "employee_id"),
        house.read("patrons"),
    )
    assert bag(validated_df, "outcome", "customer_id") == {
        ("inserted", None): SALE_COUNT
    }
    assert get_max_partition_size(validated_df) < SALE_COUNT / 4
