"""Tests that streams produce the same tables regardless of batching, input order and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse import streaming
from tallyhouse.plans import fuel, rental, storage
from tallyhouse.sources.schemas import STORED_SCHEMAS
from tallyhouse.sources.warehouse import Replace, Warehouse
from tests.support import bag, compute_expected_result

STREAMED_TABLES = {
    streaming.fuel_sale_ingest_stream: ["app_requests"],
    streaming.current_fuel_price_stream: ["fuel_prices"],
    streaming.daily_fuel_sales_stream: ["fuel_sales"],
    streaming.category_revenue_stream: ["payments"],
    streaming.checkout_payment_match_stream: ["rentals", "payments"],
}


UPSTREAM_JOBS_BY_STREAM = {
    streaming.daily_fuel_sales_stream: [
        [fuel.fuel_sale_ingest],
        [fuel.fuel_sale_correction_merge, storage.fuel_sales_compaction],
    ],
    streaming.category_revenue_stream: [
        [rental.rental_checkout],
        [rental.film_category_link_load, rental.customer_history_erasure],
    ],
}


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    Path(tmp_path, "fuel_sales.parquet").mkdir()
    assert streaming.daily_fuel_sales_stream(spark, tmp_path).isEmpty()


def test_stream_restart_fails_when_checkpoint_is_missing(spark, odd_dir, out_dir):
    job = streaming.daily_fuel_sales_stream
    Warehouse(spark, out_dir).publish({}, marks={f"{job.__name__}.last_batch": 3})
    with pytest.raises(FileNotFoundError):
        job(spark, odd_dir, out_dir)


def test_category_totals_are_not_overwritten_when_per_film_sums_are_missing(
    spark, odd_dir, out_dir
):
    Warehouse(spark, out_dir).publish({"category_revenue": Replace(spark.range(1))})
    with pytest.raises(ValueError, match="sums per film"):
        streaming.category_revenue_stream(spark, odd_dir, out_dir)


def test_running_stream_processes_new_files(spark, odd, inputs, out_dir):
    job = streaming.daily_fuel_sales_stream
    data_dir = inputs(fuel_sales=odd["fuel_sales"][::2])

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while Warehouse(spark, out_dir).mark(f"{job.__name__}.last_batch") != batch_id:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, out_dir, every="200 milliseconds")
        try:
            wait_for_batch(0)
            inputs(fuel_sales=odd["fuel_sales"][1::2])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()

    assert bag(future.result()) == bag(compute_expected_result(job, data_dir))
