"""Test multi-stage jobs against the reference SQL of their stages, applied in sequence."""

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import expected_sql
from tallyhouse.plans import finance, fuel, rental
from tests.support import SimulatedCrash, bag, database, rows

CORRECTABLE_COLUMNS = "sale_timestamp, quantity_l, price_per_litre, payment_method"
QUARTER_START_SQL = "date_trunc('quarter', {} AT TIME ZONE 'UTC')::DATE"
REVENUE_TOTALS_SQL = f"""
    SELECT 'fuel' AS business, {QUARTER_START_SQL.format("sale_timestamp")} AS quarter_start,
           station_id AS outlet_id, lower(fuel_type_name) AS product, count(*) AS n,
           sum(round(quantity_l * price_per_litre, 2)) AS revenue
    FROM fuel_sales GROUP BY ALL
    UNION ALL
    SELECT 'rental', {QUARTER_START_SQL.format("payment_date")}, store_id, category, count(*), sum(amount)
    FROM payments JOIN rentals USING (rental_id) JOIN inventory USING (inventory_id)
    JOIN links USING (film_id) GROUP BY ALL"""


class ReferenceDatabase:
    """DuckDB copy of the input tables, updated one stage at a time."""

    def __init__(self, connection):
        self.sql, self.steps = connection.sql, 0

    def put(self, name, query):
        self.steps += 1
        self.sql(f"CREATE TABLE step_{self.steps} AS {query}")
        self.sql(f"CREATE OR REPLACE VIEW {name} AS FROM step_{self.steps}")

    def add(self, name, query):
        self.put(name, f"FROM {name} UNION ALL BY NAME {query}")

    def correct(self):
        self.put("result", expected_sql(fuel.fuel_sale_correction_merge))
        unchanged_columns_sql = (
            f"SELECT * EXCLUDE ({CORRECTABLE_COLUMNS}) FROM fuel_sales"
        )
        self.put(
            "fuel_sales", f"FROM ({unchanged_columns_sql}) JOIN result USING (sale_id)"
        )

    def book(self, job, origin, condition="true"):
        self.put("result", expected_sql(job))
        self.add(
            "fuel_sales",
            f"""SELECT DISTINCT '{origin}' AS origin, request_id, station_id, employee_id,
                    result.customer_id, total_amount, sale.* EXCLUDE (station_name)
                FROM result JOIN app_requests USING (request_id)
                WHERE total_amount IS NOT NULL AND {condition}""",
        )

    def bag(self, query):
        return bag(self.sql(query).to_arrow_table())


def ledger(tables):
    tables.correct()
    tables.book(fuel.fuel_sale_bulk_load, "bulk", "received_at < '2026-09-01'")
    tables.book(
        fuel.fuel_sale_ingest,
        "ingest",
        "received_at::DATE BETWEEN '2026-09-01' AND '2026-09-19'",
    )
    tables.book(fuel.fuel_sale_ingest, "stream", "received_at >= '2026-09-20'")
    return tables.bag(
        f"""SELECT coalesce(origin, 'stored') AS origin, coalesce(request_id, sale_id), station_id,
                lower(fuel_type_name), employee_id, customer_id, {CORRECTABLE_COLUMNS}, total_amount
            FROM fuel_sales"""
    )


def network(tables):
    tables.put(
        "outlets",
        "FROM outlets WHERE kind = 'station' AND station_name || region_name NOTNULL",
    )
    tables.put(
        "staff",
        "FROM staff SEMI JOIN outlets USING (outlet_id) WHERE role_name NOTNULL",
    )
    tables.put(
        "fuel_sales",
        """FROM fuel_sales
           WHERE quantity_l > 0 AND price_per_litre > 0 AND sale_timestamp >= '2026-01-01'
             AND station_id IN (SELECT outlet_id FROM outlets)
             AND lower(fuel_type_name) IN (SELECT lower(unnest(tanks).fuel_type_name) FROM outlets)
             AND employee_id IN (SELECT staff_id FROM staff)
             AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM patrons))""",
    )
    tables.correct()
    tables.book(fuel.fuel_sale_ingest, "ingest")
    report_sql = expected_sql(fuel.latest_quarter_fuel_analytics).replace(
        "QUALIFY", "QUALIFY true OR"
    )
    for column in ("region_name", "fuel_type_name"):
        report_sql = report_sql.replace(column, f"lower({column})")
    return tables.bag(
        f"""SELECT quarter_start, quarter_end, quarter_start = max(quarter_start) OVER (),
                * EXCLUDE (quarter_start, quarter_end)
            FROM ({report_sql})"""
    )


def revenue_totals(tables):
    categories_sql = (
        "SELECT DISTINCT film_id, lower(unnest(categories)) AS category FROM films"
    )
    tables.put("links", f"FROM ({categories_sql}) WHERE category NOTNULL")
    tables.put("opening", REVENUE_TOTALS_SQL)
    tables.put("result", expected_sql(fuel.fuel_sale_ingest))
    tables.add(
        "fuel_sales",
        """SELECT DISTINCT result.sale_id, station_id, sale.*
           FROM result JOIN app_requests USING (request_id) WHERE outcome = 'accepted'""",
    )
    tables.correct()
    tables.add("links", f"({expected_sql(rental.film_category_link_load)})")
    tables.put(
        "erased",
        f"FROM ({expected_sql(rental.customer_history_erasure)}) WHERE outcome = 'deleted'",
    )
    for entity in ("payment", "rental"):
        tables.put(
            f"{entity}s",
            f"FROM {entity}s ANTI JOIN erased ON (source_table, record_id) = ('{entity}', {entity}_id)",
        )
    tables.put(
        "rented",
        f"FROM ({expected_sql(rental.rental_checkout)}) WHERE outcome = 'rented'",
    )
    tables.add("rentals", "SELECT rental_id, inventory_id FROM rented")
    tables.add("payments", "SELECT rental_id, amount, payment_date FROM rented")
    return tables.bag(f"""SELECT business, quarter_start, outlet_id, product,
                sum(n * early), sum(revenue * early),
                sum(n * (1 - early)), sum(revenue * (1 - early))
            FROM (SELECT *, 1 AS early FROM opening UNION ALL SELECT *, 0 FROM ({REVENUE_TOTALS_SQL}))
            GROUP BY ALL""")


REFERENCE_RUNS = {
    finance.fuel_sales_ledger_run: ledger,
    fuel.fuel_network_run: network,
    finance.revenue_totals_upkeep: revenue_totals,
}


def assert_matches_reference(job, result_df, data_dir):
    with database(data_dir) as connection:
        expected = REFERENCE_RUNS[job](ReferenceDatabase(connection))
    assert expected and bag(result_df.drop("sale_id")) == expected
    if "sale_id" in result_df.columns:
        ids = rows(result_df.orderBy("sale_id"), "origin", "source_id", "sale_id")
        stored_ids = [
            (origin, source_id, source_id)
            for origin, source_id, _ in ids
            if origin == "stored"
        ]
        assert ids[: len(stored_ids)] == stored_ids and len(
            {row[2] for row in ids}
        ) == len(ids)


@pytest.mark.parametrize("job", REFERENCE_RUNS)
def test_multi_stage_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_reference(job, job(spark, sample_dir), sample_dir)


@pytest.mark.parametrize("job", REFERENCE_RUNS)
def test_multi_stage_job_recovers_from_two_crashes(
    spark, odd_dir, out_dir, stop_at_commit, job
):
    for commit_number, after_commit in [(2, False), (1, True)]:
        stop_at_commit(commit_number, after_commit)
        with pytest.raises((SimulatedCrash, StreamingQueryException)):
            job(spark, odd_dir, out_dir)

    assert_matches_reference(job, job(spark, odd_dir, out_dir), odd_dir)
