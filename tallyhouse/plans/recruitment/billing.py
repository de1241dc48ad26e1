"""Monthly billing statements for companies and candidates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import MONEY, sum_money
from tallyhouse.functions.dates import month_label, utc_date
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.plans.recruitment.database import build_recruitment
from tallyhouse.sources.warehouse import Replace, Warehouse, open_warehouse

STATEMENTS = "statements"


def _read_charges(warehouse: Warehouse) -> DataFrame:
    """Return payer_type, payer_key, day and amount for each placement and completed service."""

    def join_column(df: DataFrame, table: str, join_key: str, column: str) -> DataFrame:
        return lookup(
            df, warehouse.read(table).select(join_key, column), join_key, "inner"
        )

    placements = join_column(
        warehouse.read("placements"), "applications", "application_id", "job_id"
    )
    placements = join_column(placements, "jobs", "job_id", "company_id")
    placements = join_column(placements, "companies", "company_id", "company_name")
    services = warehouse.read("candidate_services").filter(
        F.col("status") == "completed"
    )
    services = join_column(services, "services", "service_id", "price")
    services = join_column(services, "candidates", "candidate_id", "email")
    completion_date = utc_date(F.coalesce("active_to", "active_from"))
    charge_columns = ("payer_key", "day", "amount")
    charges_by_type = {
        "company": placements.select(
            F.upper("company_name"), "start_date", "placement_fee"
        ),
        "candidate": services.select(F.upper("email"), completion_date, "price"),
    }
    return union_with_source(
        "payer_type",
        {
            payer_type: df.toDF(*charge_columns)
            for payer_type, df in charges_by_type.items()
        },
    )


def agency_billing_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the recruitment database and generate monthly `statements` for each payer.

    Companies are billed in the month a placement starts, and candidates in the month a service
    is completed. `amount_to_date` is the running total per payer. Tables and statements are
    overwritten atomically, so reruns never double-bill.
    """
    warehouse = open_warehouse(spark, data_dir, out_dir)
    payer_window = Window.partitionBy("payer_type", "payer_key").orderBy("bill_month")
    with warehouse.all_or_nothing():
        build_recruitment(warehouse)
        statements = (
            _read_charges(warehouse)
            .groupBy("payer_type", "payer_key", month_label("day").alias("bill_month"))
            .agg(
                F.count("*").alias("charge_count"), sum_money("amount").alias("amount")
            )
            .withColumn(
                "amount_to_date", F.sum("amount").over(payer_window).cast(MONEY)
            )
        )
        warehouse.publish({STATEMENTS: Replace(statements)})
    return warehouse.read(STATEMENTS)
