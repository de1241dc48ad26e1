"""Tests for tables written by the fuel jobs and results that cannot be expressed in SQL."""

import json
from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans import fuel
from tallyhouse.plans.databases import IntegrityError, publish_database
from tallyhouse.plans.fuel import analytics, database
from tallyhouse.plans.loading import to_quarantine_entries
from tallyhouse.sources.views import register_tables
from tallyhouse.sources.warehouse import Warehouse, read_table
from tests.support import (
    SimulatedCrash,
    bag,
    collect_by_key,
    run_duckdb_query,
    rows,
    snapshot_warehouse,
    utc,
)

STATION = {
    "outlet_id": 1,
    "kind": "station",
    "station_name": "North",
    "region_name": "Vale",
    "tanks": [{"fuel_type_name": "Diesel"}],
}


def make_sale(sale_id, timestamp, litres=10):
    return {
        "sale_id": sale_id,
        "station_id": 1,
        "fuel_type_name": "Diesel",
        "sale_timestamp": timestamp,
        "quantity_l": litres,
        "price_per_litre": 2,
    }


@pytest.fixture
def till_dir(inputs):
    sale_payload = {
        "station_name": "NORTH",
        "fuel_type_name": "diesel",
        "employee_first": "ana",
        "employee_last": "ŽAK",
        "sale_timestamp": utc("2026-05-01"),
        "quantity_l": Decimal("10.5"),
        "price_per_litre": Decimal("2.45"),
        "payment_method": "Cash",
    }
    cashier = {"first_name": "Ana", "last_name": "Žak", "is_active": True}
    return inputs(
        outlets=[STATION],
        staff=[{"staff_id": 7, "outlet_id": 1, **cashier}],
        patrons=[],
        fuel_sales=[make_sale(40, utc("2026-01-05"))],
        app_requests=[
            {"request_id": 1, "kind": "sale", "sale": sale_payload | {"quantity_l": 0}},
            {"request_id": 2, "kind": "sale", "sale": sale_payload},
        ],
    )


def test_ingest_inserts_valid_sale_and_quarantines_invalid_sale(
    spark, till_dir, out_dir
):
    result_df = fuel.fuel_sale_ingest(spark, till_dir, out_dir)

    assert collect_by_key(result_df, "request_id", "message") == {
        1: None,
        2: 'SUCCESS: sale_id = 41 | station = "NORTH" | fuel = "diesel" | litres = 10.500 | '
        'total = 25.73 GEL | method = "Cash".',
    }
    sales_df = read_table(spark, out_dir, "fuel_sales")
    assert collect_by_key(sales_df, "sale_id", "fuel_type_name") == {
        40: "Diesel",
        41: "Diesel",
    }
    (entry,) = read_table(spark, out_dir, "quarantine").collect()
    assert (entry.record_id, entry.reason) == (1, "invalid")
    assert entry.broken_rules == ["positive(quantity_l)"]
    assert json.loads(entry.record)["sale_timestamp"] == "2026-05-01T00:00:00.000000Z"


@pytest.mark.parametrize("after", [False, True], ids=["before commit", "after commit"])
def test_restart_does_not_duplicate_sales(
    spark, till_dir, out_dir, stop_at_commit, after
):
    stop_at_commit(1, after)
    with pytest.raises(SimulatedCrash):
        fuel.fuel_sale_ingest(spark, till_dir, out_dir)
    assert len(Warehouse(spark, out_dir).tables) == (3 if after else 0)

    fuel.fuel_sale_ingest(spark, till_dir, out_dir)

    assert sorted(rows(read_table(spark, out_dir, "fuel_sales"), "sale_id")) == [
        (40,),
        (41,),
    ]


@pytest.mark.parametrize(
    "job, table, reported_id",
    [
        (fuel.station_load, "outlets", "station_id"),
        (fuel.employee_load, "staff", "staff_id"),
        (fuel.loyalty_customer_load, "patrons", "customer_id"),
    ],
)
def test_load_appends_exactly_the_rows_reported_as_inserted(
    spark, odd_dir, out_dir, job, table, reported_id
):
    inserted_df = job(spark, odd_dir, out_dir).filter("outcome = 'inserted'")

    before, after = (
        bag(read_table(spark, directory, table)) for directory in (odd_dir, out_dir)
    )
    assert not before - after
    assert (
        sorted(row[:1] for row in after - before)
        == sorted(rows(inserted_df, reported_id))
        != []
    )


def test_stations_resubmitted_with_new_request_ids_are_not_reinserted(
    spark, odd, inputs, out_dir
):
    data_dir = inputs(outlets=odd["outlets"], app_requests=odd["app_requests"])
    inserted = bag(
        fuel.station_load(spark, data_dir, out_dir).filter("outcome = 'inserted'")
    )
    resubmitted = [
        row | {"request_id": row["request_id"] + 2**40} for row in odd["app_requests"]
    ]

    outcomes_df = fuel.station_load(spark, inputs(app_requests=resubmitted), out_dir)

    assert bag(outcomes_df.filter("outcome = 'inserted'")) == inserted


def test_warehouse_used_as_input_must_also_be_the_output(spark, till_dir, out_dir):
    first_result = bag(fuel.fuel_sale_ingest(spark, till_dir, out_dir))
    assert bag(fuel.fuel_sale_ingest(spark, out_dir, out_dir)) == first_result
    with pytest.raises(ValueError, match="name it as out_dir"):
        fuel.fuel_sale_ingest(spark, out_dir)


def test_delivery_items_reference_their_headers(spark, odd_dir, out_dir):
    report_df = fuel.delivery_load(spark, odd_dir, out_dir)

    warehouse = Warehouse(spark, out_dir)
    items_df = warehouse.read("delivery_items").join(
        warehouse.read("delivery_headers"), "delivery_id", "left"
    )
    item_counts = collect_by_key(
        items_df.groupBy("note_id").count(), "note_id", "count"
    )
    assert item_counts == collect_by_key(
        report_df.filter("item_count > 0"), "note_id", "item_count"
    )


def test_build_is_atomic_and_idempotent(spark, odd_dir, tmp_path, stop_at_commit):
    fuel.fuel_network_build(spark, odd_dir, tmp_path)
    snapshot = snapshot_warehouse(spark, tmp_path)
    paths = Warehouse(spark, tmp_path).paths("stations")

    stop_at_commit(1)
    with pytest.raises(SimulatedCrash):
        fuel.fuel_network_build(spark, odd_dir, tmp_path)
    assert Warehouse(spark, tmp_path).paths("stations") == paths
    fuel.fuel_network_build(spark, odd_dir, tmp_path)

    assert snapshot_warehouse(spark, tmp_path) == snapshot
    assert set(snapshot) == {*database.TABLE_COLUMNS, "quarantine"}
    quarantined_count = sum(
        entry[1] == "fuel_sales" for entry in snapshot["quarantine"]
    )
    assert (
        len(snapshot["fuel_sales"]) + quarantined_count
        == read_table(spark, odd_dir, "fuel_sales").count()
    )


def test_build_rejects_directory_containing_other_tables(spark, till_dir, out_dir):
    fuel.fuel_sale_ingest(spark, till_dir, out_dir)
    for shared_dir in (till_dir, out_dir):
        with pytest.raises(ValueError, match="own folder"):
            fuel.fuel_network_build(spark, till_dir, shared_dir)


def test_foreign_key_violation_prevents_publish(spark, out_dir):
    warehouse = Warehouse(spark, out_dir)
    tables = {"parents": spark.range(2), "children": spark.range(3)}
    empty_quarantine_df = to_quarantine_entries(
        spark.range(0), "children", "id", reason="none"
    )

    with pytest.raises(IntegrityError, match="orphan_count=1"):
        publish_database(
            warehouse,
            "test",
            tables,
            {"children": {"id": "parents"}},
            [empty_quarantine_df],
        )

    assert warehouse.reopened().tables == []


def test_adversarial_corrections_do_not_fail_the_job(spark, inputs):
    # Synthetic values chosen to exercise parser edge cases.
    expected_outcomes = {
        ("quantity_l", "1e999999999"): "malformed",
        ("quantity_l", "1e-999999999"): "malformed",
        ("quantity_l", "9" * 5000): "overflow",
        ("quantity_l", "1." + "0" * 5000): "applied",
        ("payment_method", "1e-999999999"): "rule_violation",
        ("sale_timestamp", "2026-01-01 00:00:00+99"): "malformed",
        ("sale_timestamp", "9999-12-31 23:59:59"): "applied",
        ("quantity_l; --", "1"): "column_not_allowed",
    }
    fixes = [
        {"column_name": column, "new_value": value}
        for column, value in expected_outcomes
    ]
    data_dir = inputs(
        fuel_sales=[make_sale(1, utc("2026-02-01"))],
        app_requests=[
            {"request_id": request_id, "kind": "sale_fix", "sale_id": 1, "fix": fix}
            for request_id, fix in enumerate(fixes)
        ],
    )
    reviewed_df = fuel.fuel_sale_correction_review(spark, data_dir)

    assert collect_by_key(reviewed_df, "request_id", "outcome") == dict(
        enumerate(expected_outcomes.values())
    )
    assert rows(fuel.fuel_sale_correction_merge(spark, data_dir), "total_amount") == [
        (2,)
    ]


def test_average_price_is_not_weighted_by_volume(spark, inputs):
    april = utc("2026-04-02")
    sales = [
        make_sale(1, utc("2026-03-31 23:59:59")),
        make_sale(2, april, litres=55)
        | {"price_per_litre": Decimal("2.65"), "payment_method": "Card"},
        make_sale(3, april, litres=10)
        | {"price_per_litre": Decimal("2.451"), "payment_method": "Cash"},
    ]
    report_df = fuel.latest_quarter_fuel_analytics(
        spark, inputs(outlets=[STATION], fuel_sales=sales)
    )

    metric_columns = (
        "total_litres_sold",
        "total_revenue",
        "avg_price_per_litre",
        "card_sales",
    )
    assert rows(report_df, *metric_columns) == [
        (65, Decimal("170.26"), Decimal("2.551"), 1)
    ]


def test_latest_quarter_view_reflects_new_sales(spark, inputs):
    data_dir = inputs(
        outlets=[STATION], fuel_sales=[make_sale(1, utc("2026-03-31 23:59"))]
    )
    register_tables(spark, data_dir, "fuel_sales", "outlets")
    analytics.create_latest_quarter_view(spark, "latest")
    query = "SELECT quarter_end, total_revenue FROM latest"
    assert rows(spark.sql(query)) == [(date(2026, 3, 31), 20)]

    inputs(fuel_sales=[make_sale(2, utc("2026-04-01"), litres=3)])

    assert rows(spark.sql(query)) == [(date(2026, 6, 30), 6)]


def test_late_sale_rewrites_only_its_quarter_partition_and_is_counted_once(
    spark, inputs, out_dir
):
    data_dir = inputs(
        fuel_sales=[make_sale(1, utc("2026-02-01")), make_sale(2, utc("2026-05-01"))]
    )
    fuel.quarterly_summary_refresh(spark, data_dir, out_dir)
    paths_before = set(Warehouse(spark, out_dir).paths(analytics.SUMMARY))
    inputs(fuel_sales=[make_sale(3, utc("2026-01-15"))])

    fuel.quarterly_summary_refresh(spark, data_dir, out_dir)
    warehouse = Warehouse(spark, out_dir)
    analytics.merge_into_summary(warehouse, warehouse.read("fuel_sales"), up_to=3)

    sale_counts = collect_by_key(
        warehouse.read(analytics.SUMMARY), "quarter_start", "sale_count"
    )
    assert sale_counts == {date(2026, 1, 1): 2, date(2026, 4, 1): 1}
    assert [
        path[-10:] for path in paths_before & set(warehouse.paths(analytics.SUMMARY))
    ] == ["2026-04-01"]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_customer_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_duckdb_query(
        data_dir,
        """SELECT coalesce(region_name, 'ALL'), coalesce(period, 'ALL') AS label, count(*),
                  count(DISTINCT customer_id)
           FROM (SELECT *, year(sale_timestamp) || '-Q' || quarter(sale_timestamp) AS period
                 FROM fuel_sales JOIN outlets ON outlet_id = station_id)
           WHERE customer_id IS NOT NULL AND region_name IS NOT NULL
           GROUP BY CUBE (region_name, period)""",
    )
    approx_df = fuel.approx_active_customers(spark, data_dir)

    for actual, expected in zip(
        sorted(rows(approx_df)), sorted(rows(exact)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3] == pytest.approx(expected[3], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = run_duckdb_query(
        data_dir,
        """SELECT region_name, fuel_type_name, count(*), list(quantity_l ORDER BY quantity_l)
           FROM fuel_sales JOIN outlets ON outlet_id = station_id
           WHERE region_name IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = sorted(rows(fuel.approx_fill_size_quantiles(spark, data_dir)))

    for actual, (*group_key, count, litres) in zip(
        approx_rows, sorted(rows(exact)), strict=True
    ):
        assert actual[:3] == (*group_key, count)
        tolerance = 0.005 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            min_rank = bisect_left(litres, value) + 1
            max_rank = bisect_right(litres, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_forecast_outperforms_mean_baseline_on_holdout(spark, data_root, out_dir):
    forecast_df = fuel.fuel_demand_forecast(spark, data_root / "sf0.1", out_dir)

    metrics = read_table(spark, out_dir, "demand_forecast_error").first()
    assert metrics.forecast_count == forecast_df.count() > 0
    assert metrics.model_squared_error < metrics.mean_day_squared_error / 2


def test_forecast_learns_weekly_seasonality_without_holdout_leakage(spark, inputs):
    monday = utc("2026-01-05 12:00")
    weekly_pattern = [10, 10, 0, 10, 30, 10, 10]
    sales = [
        make_sale(day, monday + timedelta(day), litres)
        for day, litres in enumerate(weekly_pattern * 12)
        if litres
    ]
    data_dir = inputs(outlets=[STATION], fuel_sales=sales)
    first_forecast = collect_by_key(
        fuel.fuel_demand_forecast(spark, data_dir), "forecast_date", "forecast_litres"
    )
    assert [first_forecast[day] for day in sorted(first_forecast)] == pytest.approx(
        weekly_pattern * 4
    )

    inputs(fuel_sales=[make_sale(99, monday + timedelta(56), 5000)])

    second_forecast = collect_by_key(
        fuel.fuel_demand_forecast(spark, data_dir), "forecast_date", "forecast_litres"
    )
    assert second_forecast == first_forecast


def test_forecasts_are_finite_and_non_negative_on_edge_case_data(spark, odd_dir):
    forecasts = rows(fuel.fuel_demand_forecast(spark, odd_dir), "forecast_litres")
    assert forecasts and all(0 <= litres < float("inf") for (litres,) in forecasts)
