"""Payments partitioned by month."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import sum_money
from tallyhouse.functions.dates import utc_midnight, month_label, utc_date
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

TABLE = "payments_by_month"
MONTH_COLUMN = "payment_month"


def read_payments_between(
    warehouse: Warehouse, start_date: date | str, end_date: date | str
) -> DataFrame:
    """Read the payments in an inclusive date range, using partition pruning to skip other months."""
    start = utc_midnight(start_date)
    end = utc_midnight(end_date)
    payment_date = F.col("payment_date")
    return (
        warehouse.read(TABLE)
        .filter(F.col(MONTH_COLUMN).between(f"{start:%Y-%m}", f"{end:%Y-%m}"))
        .filter((payment_date >= start) & (payment_date < end + timedelta(days=1)))
        .drop(MONTH_COLUMN)
    )


def payment_monthly_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Write payments to `payments_by_month`, partitioned by month, and summarise each partition.

    If `months` is given, e.g. ['2017-03'], only those partitions are overwritten. Use
    `read_payments_between` to read a date range with partition pruning.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    payments = warehouse.read("payments").withColumn(
        MONTH_COLUMN, month_label(utc_date("payment_date"))
    )
    if months is not None:
        payments = payments.filter(F.col(MONTH_COLUMN).isin(list(months)))
    # Rebalancing writes few files per month while still splitting skewed months across tasks.
    warehouse.publish(
        {
            TABLE: Replace(
                payments.hint("rebalance", MONTH_COLUMN), MONTH_COLUMN, only=months
            )
        }
    )
    return (
        warehouse.read(TABLE)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("payment_count"),
            sum_money("amount").alias("total_amount"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )
