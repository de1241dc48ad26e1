"""Tests for incremental processing: late files, live views, partial rewrites and stored totals."""

from datetime import date
from pathlib import Path

import pytest

from tallyhouse import streaming
from tallyhouse.plans import finance, fuel, recruitment, rental, storage
from tallyhouse.plans.access.logins import create_customer_views
from tallyhouse.plans.finance import totals
from tallyhouse.plans.fuel.analytics import create_latest_quarter_view
from tallyhouse.plans.rental.revenue import create_current_quarter_view
from tallyhouse.sources.inputs import InputConflictError
from tallyhouse.sources.schemas import FEED_SCHEMAS, STORED_SCHEMAS
from tallyhouse.sources.views import register_tables
from tallyhouse.sources.warehouse import Append, Warehouse, read_table
from tests.support import (
    bag,
    collect_by_key,
    compute_expected_result,
    get_file_stats,
    rows,
    utc,
)

MAY_TIMESTAMP = utc("2017-05-02")
PERSON_FIELDS = {"first_name": "Éva", "last_name": "Lund", "is_active": True}
SALE_FIELDS = {
    "fuel_type_name": "Diesel",
    "quantity_l": 1,
    "price_per_litre": 2,
    "payment_method": "Cash",
}


def sale(sale_id, day="2026-02-01"):
    ids = {"sale_id": sale_id, "station_id": 1, "employee_id": 1}
    return ids | SALE_FIELDS | {"sale_timestamp": utc(day)}


def sale_request(request_id, day="2026-02-01"):
    names = {"station_name": "North", "employee_first": "Éva", "employee_last": "Lund"}
    return {
        "request_id": request_id,
        "kind": "sale",
        "sale": {"sale_timestamp": utc(day)} | names | SALE_FIELDS,
    }


def make_sale_fix_request(request_id, sale_id, value, column="quantity_l"):
    correction = {"column_name": column, "new_value": value}
    return {
        "request_id": request_id,
        "kind": "sale_fix",
        "sale_id": sale_id,
        "fix": correction,
    }


def make_erase_request(request_id, customer_id):
    return {"request_id": request_id, "kind": "erase", "customer_id": customer_id}


def make_payment(payment_id, customer_id, amount, rental_id=1):
    ids = {"payment_id": payment_id, "customer_id": customer_id, "rental_id": rental_id}
    return ids | {"amount": amount, "payment_date": MAY_TIMESTAMP}


def make_rental(rental_id):
    return {
        "rental_id": rental_id,
        "inventory_id": 1,
        "customer_id": 1,
        "rental_date": MAY_TIMESTAMP,
    }


def get_parquet_file_stats(directory):
    return {
        path: stats
        for path, stats in get_file_stats(directory).items()
        if path.suffix == ".parquet"
    }


@pytest.fixture
def shop(inputs):
    """Create input data for one outlet with one fuel sale and one paid film rental."""
    station = {"kind": "station", "station_name": "North", "region_name": "Vale"}
    inputs(**dict.fromkeys(FEED_SCHEMAS, []))
    return inputs(
        outlets=[{"outlet_id": 1, "tanks": [{"fuel_type_name": "Diesel"}]} | station],
        staff=[{"staff_id": 1, "outlet_id": 1, "role_name": "Cashier"} | PERSON_FIELDS],
        patrons=[{"customer_id": 1} | PERSON_FIELDS, {"customer_id": 2}],
        fuel_sales=[sale(10)],
        films=[
            {"film_id": 1, "title": "Harbor", "rental_rate": 5, "categories": ["Drama"]}
        ],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
        rentals=[make_rental(1)],
        payments=[make_payment(1, 2, amount=3)],
    )


@pytest.mark.parametrize(
    "rewrite, arguments, feed, load",
    [
        (storage.audit_column_backfill, {}, "applications", recruitment.candidate_load),
        (
            storage.table_compaction,
            {"table": "deliveries"},
            "deliveries",
            fuel.supplier_load,
        ),
    ],
)
def test_rewritten_feed_picks_up_new_files(
    spark, odd, inputs, out_dir, rewrite, arguments, feed, load
):
    data_dir = inputs(**dict.fromkeys(STORED_SCHEMAS, []), **{feed: odd[feed][:3]})
    rewrite(spark, data_dir, out_dir, **arguments)
    inputs(**{feed: odd[feed][3:]})

    assert bag(load(spark, data_dir, out_dir)) == bag(
        compute_expected_result(load, data_dir)
    )


def test_late_row_reusing_assigned_id_raises_conflict(spark, shop, inputs, out_dir):
    fuel.fuel_sale_ingest(spark, inputs(app_requests=[sale_request(1)]), out_dir)
    fuel.fuel_sale_ingest(
        spark, inputs(fuel_sales=[sale(20)], app_requests=[sale_request(2)]), out_dir
    )
    sales_df = read_table(spark, out_dir, "fuel_sales")
    assert sorted(rows(sales_df, "sale_id")) == [(10,), (11,), (20,), (21,)]

    inputs(fuel_sales=[sale(11)])

    with pytest.raises(InputConflictError, match="sale_id 11"):
        read_table(spark, out_dir, "fuel_sales")


def test_replacing_ingested_file_raises_conflict(spark, tmp_path, out_dir):
    def write_inventory(row_count):
        inventory_pdf = spark.range(row_count).toDF("inventory_id").toPandas()
        inventory_pdf.to_parquet(tmp_path / "inventory.parquet")

    write_inventory(1)
    storage.table_compaction(spark, tmp_path, out_dir, table="inventory")
    write_inventory(50)

    with pytest.raises(InputConflictError, match="replaced"):
        read_table(spark, out_dir, "inventory")


@pytest.mark.parametrize("dated_name", ["0.parquet", "z.parquet"])
def test_backfill_preserves_existing_audit_dates(spark, inputs, out_dir, dated_name):
    data_dir = inputs(staff=[{"staff_id": 1}])
    dated_pdf = spark.sql(
        "SELECT 2L AS staff_id, DATE '2020-02-02' AS record_ts"
    ).toPandas()
    dated_pdf.to_parquet(Path(data_dir, "staff.parquet", dated_name))

    storage.audit_column_backfill(spark, data_dir, out_dir, ["2026-10-07"], ["staff"])
    inputs(staff=[{"staff_id": 3}])
    storage.audit_column_backfill(spark, data_dir, out_dir, ["2026-11-01"], ["staff"])

    audit_dates = collect_by_key(
        read_table(spark, out_dir, "staff"), "staff_id", "record_ts"
    )
    assert audit_dates == {
        1: date(2026, 10, 7),
        2: date(2020, 2, 2),
        3: date(2026, 11, 1),
    }


def test_rewrites_preserve_undeclared_columns(
    spark, data_root, shop, inputs, tmp_path, out_dir
):
    storage.table_compaction(
        spark, data_root / "sf0.001", tmp_path / "star", table="lineitem"
    )
    source_df = spark.read.parquet(str(data_root / "sf0.001" / "lineitem.parquet"))
    compacted_df = read_table(spark, tmp_path / "star", "lineitem")
    assert compacted_df.dtypes == source_df.dtypes and bag(compacted_df) == bag(
        source_df
    )

    spark.sql("SELECT 30L AS sale_id, 4 AS pump").write.parquet(
        f"{shop}/fuel_sales.parquet", "append"
    )
    fuel.fuel_sale_correction_merge(
        spark, inputs(app_requests=[make_sale_fix_request(1, 30, "9")]), out_dir
    )
    sales_df = read_table(spark, out_dir, "fuel_sales")
    assert collect_by_key(sales_df, "sale_id", "quantity_l", "pump") == {
        10: (1, None),
        30: (9, 4),
    }


def test_correction_rewrites_only_affected_file_and_is_not_overwritten_by_older_request(
    spark, shop, inputs, out_dir
):
    inputs(fuel_sales=[sale(20)], app_requests=[make_sale_fix_request(5, 10, "7")])
    fuel.fuel_sale_correction_merge(spark, shop, out_dir)
    files_before = set(Warehouse(spark, out_dir).files("fuel_sales"))

    fuel.fuel_sale_correction_merge(
        spark, inputs(app_requests=[make_sale_fix_request(6, 20, "8")]), out_dir
    )
    (unchanged_file,) = files_before & set(
        Warehouse(spark, out_dir).files("fuel_sales")
    )
    result_df = fuel.fuel_sale_correction_merge(
        spark, inputs(app_requests=[make_sale_fix_request(4, 10, "3")]), out_dir
    )

    assert out_dir in unchanged_file
    assert collect_by_key(result_df, "sale_id", "quantity_l", "fix_count") == {
        10: (7, 2),
        20: (8, 1),
    }


@pytest.mark.parametrize(
    "job",
    [
        fuel.fuel_sale_ingest,
        fuel.fuel_sale_correction_merge,
        rental.rental_return_update,
        rental.customer_history_erasure,
        rental.customer_profile_update,
        storage.audit_column_backfill,
    ],
)
def test_rerun_without_new_requests_writes_nothing(spark, odd_dir, out_dir, job):
    job(spark, odd_dir, out_dir)
    stats_before = get_file_stats(out_dir)
    job(spark, odd_dir, out_dir)
    assert get_file_stats(out_dir) == stats_before


def test_blocked_rental_is_deleted_after_payer_is_erased(spark, shop, inputs, out_dir):
    first_run_df = rental.customer_history_erasure(
        spark, inputs(app_requests=[make_erase_request(1, 1)]), out_dir
    )
    assert rows(first_run_df) == [("rental", 1, 1, "blocked")]

    second_run_df = rental.customer_history_erasure(
        spark, inputs(app_requests=[make_erase_request(2, 2)]), out_dir
    )

    assert sorted(rows(second_run_df)) == [
        ("payment", 1, 2, "deleted"),
        ("rental", 1, 1, "deleted"),
    ]
    assert read_table(spark, out_dir, "rentals").isEmpty()


def test_earlier_return_request_reports_final_return_date(spark, shop, inputs, out_dir):
    for request_id, day in enumerate(["2017-05-01", "2017-05-09"]):
        request = {"request_id": request_id, "kind": "return", "rental_id": 1}
        inputs(app_requests=[request | {"loan": {"return_date": utc(day)}}])
        result_df = rental.rental_return_update(spark, shop, out_dir)

    return_date = utc("2017-05-09")
    assert sorted(rows(result_df)) == [
        (0, 1, "invalid", return_date),
        (1, 1, "closed", return_date),
    ]


def test_views_reflect_new_files_and_commits_without_being_recreated(
    spark, shop, inputs, tmp_path
):
    out_dir = str(tmp_path / "ware house+")
    Warehouse(spark, out_dir, shop).publish({}, marks={"opened": True})
    register_tables(spark, out_dir, "fuel_sales", "outlets")
    create_latest_quarter_view(spark, "fuel_now")
    create_current_quarter_view(spark, out_dir, "films_now", today="2017-05-15")
    create_customer_views(spark, out_dir, "client_éva_lund")
    checkout = {"request_id": 3, "kind": "checkout", "customer_id": 1, "store_id": 1}
    checkout["loan"] = {"film_title": "Harbor", "rental_date": utc("2017-06-01")}

    def query_views():
        litres = rows(
            spark.sql("SELECT quarter(quarter_start), total_litres_sold FROM fuel_now")
        )
        return (
            *litres,
            *rows(spark.table("films_now")),
            spark.table("my_payments").count(),
        )

    assert query_views() == ((1, 1), ("drama", 3), 0)
    inputs(fuel_sales=[sale(11)], payments=[make_payment(2, 1, amount=4)])
    assert query_views() == ((1, 2), ("drama", 7), 1)
    inputs(
        app_requests=[
            make_sale_fix_request(1, 10, "9"),
            sale_request(2, "2026-10-01"),
            checkout,
            make_erase_request(4, 1),
        ]
    )
    fuel.fuel_sale_correction_merge(spark, shop, out_dir)
    rental.rental_checkout(spark, shop, out_dir)
    assert query_views() == ((1, 10), ("drama", 12), 2)
    fuel.fuel_sale_ingest(spark, shop, out_dir)
    rental.customer_history_erasure(spark, shop, out_dir)
    assert query_views() == ((4, 1), ("drama", 3), 0)


def test_summary_counts_sales_from_each_ingest_path_once(spark, shop, inputs, out_dir):
    def refresh_summary():
        summary_df = fuel.quarterly_summary_refresh(spark, shop, out_dir)
        return sorted(rows(summary_df, "quarter_start", "sale_count", "total_litres"))

    ingest_jobs = [
        fuel.fuel_sale_bulk_load,
        fuel.fuel_sale_ingest,
        streaming.fuel_sale_ingest_stream,
    ]
    for request_id, job in enumerate(ingest_jobs):
        job(spark, inputs(app_requests=[sale_request(request_id)]), out_dir)
    assert refresh_summary() == [(date(2026, 1, 1), 4, 4)]

    timestamp_fix = make_sale_fix_request(
        8, 13, "2026-04-01 00:00:00", "sale_timestamp"
    )
    inputs(
        fuel_sales=[sale(5)],
        app_requests=[make_sale_fix_request(7, 10, "9"), timestamp_fix],
    )
    fuel.fuel_sale_correction_merge(spark, shop, out_dir)

    assert refresh_summary() == [(date(2026, 1, 1), 4, 12), (date(2026, 4, 1), 1, 1)]


def test_totals_include_late_files_and_tolerate_deleted_superseded_files(
    spark, shop, inputs, out_dir
):
    def refresh_and_collect_totals():
        totals.refresh_totals(warehouse := Warehouse(spark, out_dir))
        return collect_by_key(
            totals.read_totals(warehouse), "product", "count", "revenue"
        )

    inputs(
        payments=[make_payment(2, 1, amount=4, rental_id=2)],
        app_requests=[make_sale_fix_request(1, 10, "2")],
    )
    finance.revenue_totals_upkeep(spark, shop, out_dir)
    inputs(rentals=[make_rental(2)], app_requests=[make_sale_fix_request(2, 10, "3")])
    assert refresh_and_collect_totals() == {"diesel": (1, 4), "drama": (2, 7)}

    (superseded_file,) = Warehouse(spark, out_dir).files("fuel_sales")
    fuel.fuel_sale_correction_merge(spark, shop, out_dir)
    Path(superseded_file.removeprefix("file:")).unlink()
    assert refresh_and_collect_totals() == {"diesel": (1, 6), "drama": (2, 7)}


def test_built_database_reflects_new_requests_and_extracts(
    spark, shop, inputs, out_dir
):
    def run_pipeline():
        return rows(
            fuel.fuel_network_run(spark, shop, out_dir, "built"),
            "is_latest",
            "sale_count",
        )

    inputs(app_requests=[sale_request(1)])
    assert run_pipeline() == [(True, 2)]
    fuel.fuel_sale_ingest(
        spark, inputs(app_requests=[sale_request(2, "2026-07-01")]), out_dir
    )
    assert rows(spark.table("built")) == rows(
        fuel.latest_quarter_fuel_analytics(spark, out_dir)
    )
    assert rows(spark.table("built"), "quarter_start") == [(date(2026, 7, 1),)]

    inputs(fuel_sales=[sale(11)], app_requests=[make_sale_fix_request(3, 11, "4")])
    assert run_pipeline() == [(False, 3), (True, 1)]
    amounts_by_sale = collect_by_key(
        read_table(spark, out_dir, "fuel_sales"), "sale_id", "total_amount"
    )
    assert len(amounts_by_sale) == 4 and amounts_by_sale[11] == 8


def test_search_finds_unindexed_films(spark, shop, inputs, out_dir):
    rental.film_fulltext_lexemes(spark, shop, out_dir)
    inputs(films=[{"film_id": 2, "title": "Harbors", "description": "Of a harbor"}])
    matches_df = rental.film_text_search(spark, out_dir, "harbor")
    assert rows(matches_df) == [(2, "Harbors", 2), (1, "Harbor", 1)]


def test_film_edit_updates_search_index_in_same_commit(spark, shop, inputs, out_dir):
    rental.film_search_tokens(spark, shop, out_dir)
    rental.film_fulltext_lexemes(spark, shop, out_dir)

    inputs(film_edits=[{"edit_id": 1, "film_id": 1, "description": "The ferries"}])
    rental.film_edit_merge(spark, shop, out_dir)

    warehouse = Warehouse(spark, out_dir)
    assert rows(warehouse.read("films"), "tokens") == [(("ferries", "harbor"),)]
    assert rows(warehouse.read("film_fulltext"), "lexemes") == [
        ((("ferri", (3,)), ("harbor", (1,))),)
    ]


def test_micro_batch_skips_state_files_for_unrelated_ids(spark, shop, inputs, out_dir):
    jobs = streaming.fuel_sale_ingest_stream, streaming.checkout_payment_match_stream
    state_tables = (
        "fuel_sale_ingest_stream_log",
        "seen_rentals",
        "waiting_payments",
        "quarantine",
    )

    def run_batch(request_ids, rental_id, paid_rental_id):
        payments = [make_payment(100 + rental_id, 1, 1, paid_rental_id)]
        inputs(
            app_requests=list(map(sale_request, request_ids)),
            rentals=[make_rental(rental_id)],
            payments=payments,
        )
        return [job(spark, shop, out_dir) for job in jobs]

    run_batch([1], 2, paid_rental_id=3)
    first_batch_files = {
        path: path.read_bytes()
        for table in state_tables
        for path in get_parquet_file_stats(Path(out_dir, table))
    }
    # Corrupt the first batch's state files so that any batch that reads them fails.
    for path in first_batch_files:
        path.write_text("not parquet")
    run_batch([50], 50, paid_rental_id=60)
    run_batch([50, 60], 60, paid_rental_id=50)
    for path, content in first_batch_files.items():
        path.write_bytes(content)
    ingested_df, matched_df = run_batch([1], 3, paid_rental_id=2)

    assert sorted(rows(ingested_df, "request_id")) == [(1,), (50,), (60,)]
    assert sorted(rows(matched_df, "rental_id")) == [(1,), (2,), (3,), (50,), (60,)]


def test_read_and_publish_do_not_modify_session_config(spark, shop, out_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    warehouse = Warehouse(session, out_dir, shop)
    warehouse.publish({"copy": Append(warehouse.read("films"))})
    assert session.conf.getAll == conf_before
