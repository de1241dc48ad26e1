"""Row-level security for customer logins, which are named client_<first>_<last>."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.operators.visibility import apply_row_grants
from tallyhouse.plans.loading import select_requests
from tallyhouse.plans.rental.links import count_customer_activity
from tallyhouse.sources.views import register_live_view, sql_text, table_sql
from tallyhouse.sources.warehouse import Warehouse, read_tables

LOGIN_PREFIX = "client"

_OWN_ROWS_VIEW = """
SELECT * FROM {rows}
WHERE customer_id = (
    SELECT min(customer_id) FROM {patrons}
    WHERE lower(first_name) = lower(split_part({login}, '_', 2))
      AND lower(last_name) = lower(split_part({login}, '_', 3))
)
"""


def client_role_proposals(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Propose login names for the most active customers who have both rentals and payments."""
    patrons_df, rentals_df, payments_df = read_tables(
        spark, data_dir, "patrons", "rentals", "payments"
    )
    login = F.concat_ws(
        "_", F.lit(LOGIN_PREFIX), *lowercase_columns("first_name", "last_name")
    )
    return (
        patrons_df.filter("is_active")
        .select("customer_id", login.alias("proposed_role_name"))
        .join(count_customer_activity(rentals_df, payments_df), "customer_id")
        .filter((F.col("rental_count") > 0) & (F.col("payment_count") > 0))
        .orderBy(F.desc("rental_count"), F.desc("payment_count"), "customer_id")
        .limit(top)
    )


def resolve_owners(principals_df: DataFrame, patrons_df: DataFrame) -> DataFrame:
    """Resolve each `principal_name` to a `customer_id` and count the customers with that name."""
    first_name, last_name = lowercase_columns("first_name", "last_name")
    owners_df = patrons_df.groupBy(
        first_name.alias("first"), last_name.alias("last")
    ).agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("match_count"))
    join_keys = {
        name: F.lower(F.split_part("principal_name", F.lit("_"), F.lit(position)))
        for name, position in (("first", 2), ("last", 3))
    }
    return lookup(principals_df, owners_df, join_keys).fillna(0, "match_count")


def _read_grants(warehouse: Warehouse) -> DataFrame:
    requests_df = select_requests(
        warehouse.read("app_requests"), "access", "principal_name"
    )
    principals_df = requests_df.select("principal_name").dropna().distinct()
    return resolve_owners(principals_df, warehouse.read("patrons"))


def _read_protected_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    rentals_df = warehouse.read("rentals").select(
        "rental_id", "customer_id", "rental_date", "return_date"
    )
    payments_df = warehouse.read("payments").select(
        "payment_id", "customer_id", "payment_date", "amount"
    )
    common_columns = ("record_id", "customer_id", "happened_at")
    return {
        "rental": rentals_df.toDF(*common_columns, "return_date"),
        "payment": payments_df.toDF(*common_columns, "amount"),
    }


def principal_owner_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each login that requested access to the lowest customer ID with a matching name.

    A `match_count` of 0 means the login has no visible rows. A count above 1 means it may have
    access to the rows of another customer with the same name.
    """
    return _read_grants(Warehouse(spark, data_dir))


def customer_row_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals and payments visible to each login. Logins without an owner get no rows.

    `create_customer_views` exposes the same row filter as views for a single login.
    """
    warehouse = Warehouse(spark, data_dir)
    protected_df = union_with_source("source_table", _read_protected_tables(warehouse))
    visible_df = apply_row_grants(protected_df, _read_grants(warehouse), "customer_id")
    return visible_df.select("principal_name", *protected_df.columns)


def row_visibility_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visible row count and the minimum and maximum customer ID per login and table.

    The row filter works if the two IDs are equal. Rows are aggregated by owner before grants are
    applied, which avoids duplicating a customer's rows for each of their logins.
    """
    warehouse = Warehouse(spark, data_dir)
    tables = _read_protected_tables(warehouse)
    grants_df = _read_grants(warehouse)
    counts_df = (
        union_with_source("source_table", tables)
        .groupBy("source_table", "customer_id")
        .count()
    )
    login_tables_df = grants_df.select(
        "principal_name", F.explode(F.lit(list(tables))).alias("source_table")
    )
    return (
        apply_row_grants(counts_df, grants_df, "customer_id")
        .unionByName(login_tables_df, allowMissingColumns=True)
        .groupBy("principal_name", "source_table")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("visible_rows"),
            F.min("customer_id").alias("min_customer_id"),
            F.max("customer_id").alias("max_customer_id"),
        )
    )


def create_customer_views(
    spark: SparkSession, data_dir: str, principal_name: str, prefix: str = "my_"
) -> None:
    """Register `my_rentals` and `my_payments` as live views filtered to one login's rows."""

    def build_view_sql(warehouse: Warehouse, table: str) -> str:
        source_sql = table_sql(warehouse, table)
        patrons_sql = table_sql(warehouse, "patrons")
        return _OWN_ROWS_VIEW.format(
            rows=source_sql, patrons=patrons_sql, login=sql_text(principal_name)
        )

    warehouse = Warehouse(spark, data_dir)
    for table in ("rentals", "payments"):
        register_live_view(
            warehouse, prefix + table, partial(build_view_sql, table=table)
        )
