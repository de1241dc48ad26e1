"""Exclude sensitive columns from reports and audit password hashes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.visibility import select_allowed_columns
from tallyhouse.sources.warehouse import read_table

# Allowlist of tables and columns for each audience.
COLUMNS_BY_AUDIENCE = {
    "reporting": {
        "staff": "staff_id first_name last_name email outlet_id is_active username last_update",
    },
    "customer_service": {
        "patrons": "customer_id first_name last_name email",
        "staff": "staff_id first_name last_name outlet_id",
    },
}
# Matches an unsalted SHA-1 digest, which is vulnerable to dictionary attacks.
WEAK_HASH_REGEX = r"\A[0-9a-fA-F]{40}\z"


def read_for_audience(
    spark: SparkSession,
    data_dir: str,
    table: str,
    audience: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table's allowed columns. Raise `PermissionError` for a disallowed table or column."""
    if table not in COLUMNS_BY_AUDIENCE.get(audience, {}):
        raise PermissionError(f"audience {audience!r} may not read {table}")
    allowed_columns = COLUMNS_BY_AUDIENCE[audience][table].split()
    return select_allowed_columns(
        read_table(spark, data_dir, table), allowed_columns, columns
    )


def staff_column_view(
    spark: SparkSession,
    data_dir: str,
    audience: str = "reporting",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the staff columns on the audience's allowlist, which excludes password hashes."""
    return read_for_audience(spark, data_dir, "staff", audience, columns)


def customer_column_view(
    spark: SparkSession,
    data_dir: str,
    audience: str = "customer_service",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the customer columns on the audience's allowlist, excluding address and card data."""
    return read_for_audience(spark, data_dir, "patrons", audience, columns)


def password_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff accounts whose password hash has a weak format or matches another account's.

    Identical hashes imply identical passwords and no salt. Hashes are excluded from the result.
    """
    is_weak = F.col("password_hash").rlike(WEAK_HASH_REGEX)
    normalized_hash = F.when(is_weak, F.lower("password_hash")).otherwise(
        F.col("password_hash")
    )
    accounts_df = (
        read_table(spark, data_dir, "staff")
        .filter(F.isnotnull("password_hash"))
        .select(
            "staff_id",
            "username",
            is_weak.alias("is_weak_form"),
            normalized_hash.alias("secret"),
        )
    )
    counts_df = accounts_df.groupBy("secret").agg(
        F.count("*").alias("shared_by"), F.min("staff_id").alias("first_staff_id")
    )
    is_flagged = F.col("is_weak_form") | (F.col("shared_by") > 1)
    return (
        lookup(accounts_df, counts_df, "secret")
        .filter(is_flagged)
        .drop("secret")
        .alias("audit")
    )
