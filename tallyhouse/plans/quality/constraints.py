"""Audits of database-style constraints: not null, unique keys, foreign keys and formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import lowercase_columns
from tallyhouse.operators.reshape import union_with_source, union_all
from tallyhouse.operators.rules import (
    find_duplicate_keys,
    count_missing_values,
    find_orphans,
    find_violations,
)
from tallyhouse.plans.fuel import rules
from tallyhouse.sources.schemas import FEED_SCHEMAS, id_column
from tallyhouse.sources.warehouse import Warehouse

# Feed -> fields required by its target tables.
REQUIRED_FIELDS = {
    "fuel_prices": "station_name fuel_type_name regular_price effective_from",
    "deliveries": "station_name supplier_name delivery_date",
    "applications": """applied_at email first_name last_name company_name job_title
        job.employment_type job.work_mode job.posted_at""",
    "app_requests": """sale.station_name sale.fuel_type_name sale.employee_first sale.employee_last
        sale.sale_timestamp sale.quantity_l sale.price_per_litre sale.payment_method""",
}
# Unique key name -> (table, case-sensitive columns, case-insensitive columns).
UNIQUE_KEYS = {
    "waybill": ("deliveries", ["reference_no"], []),
    "loyalty_card": ("patrons", ["loyalty_card_number"], []),
    "patron_email": ("patrons", [], ["email"]),
    "station_name": ("outlets", [], ["station_name"]),
    "film_title": ("films", [], ["title"]),
    "employee_name": ("staff", ["outlet_id"], ["first_name", "last_name"]),
    "price_moment": (
        "fuel_prices",
        ["effective_from"],
        ["station_name", "fuel_type_name"],
    ),
}
# Parent table -> {child table: foreign key column}.
CHILD_FOREIGN_KEYS = {
    "outlets": {
        "staff": "outlet_id",
        "fuel_sales": "station_id",
        "inventory": "store_id",
    },
    "staff": {
        "fuel_sales": "employee_id",
        "rentals": "staff_id",
        "payments": "staff_id",
    },
    "patrons": {
        "fuel_sales": "customer_id",
        "rentals": "customer_id",
        "payments": "customer_id",
    },
    "films": {"inventory": "film_id"},
    "inventory": {"rentals": "inventory_id"},
    "rentals": {"payments": "rental_id"},
}
CONTACT_RULES = {
    "patrons": [*rules.CONTACT, *rules.CARD_RULES],
    "staff": rules.CONTACT,
    "outlets": rules.PHONE_RULES,
}


def missing_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records missing each required feed field. Blank strings do not count as missing."""
    warehouse = Warehouse(spark, data_dir)
    feeds = {name: warehouse.read(name) for name in REQUIRED_FIELDS}
    feeds["app_requests"] = feeds["app_requests"].filter(F.col("kind") == "sale")
    counts = {
        name: count_missing_values(feeds[name], id_column(name), fields.split())
        for name, fields in REQUIRED_FIELDS.items()
    }
    return union_with_source("table_name", counts)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that violate a unique key. Redelivered feed records are not duplicates."""
    warehouse = Warehouse(spark, data_dir)

    def audit_key(
        table: str, case_sensitive: list[str], case_insensitive: list[str]
    ) -> DataFrame:
        df = warehouse.read(table).select(
            id_column(table), *case_sensitive, *case_insensitive
        )
        records = df.distinct() if table in FEED_SCHEMAS else df
        return find_duplicate_keys(
            records,
            id_column(table),
            [*case_sensitive, *lowercase_columns(*case_insensitive)],
        )

    return union_with_source(
        "rule_name", {name: audit_key(*key) for name, key in UNIQUE_KEYS.items()}
    )


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys with no matching parent row. Each parent table is read once."""
    warehouse = Warehouse(spark, data_dir)

    def read_foreign_keys(table: str, column: str) -> DataFrame:
        df = warehouse.read(table).select(
            F.lit(table), F.lit(column), id_column(table), column
        )
        return df.toDF("table_name", "column_name", "record_id", "missing_id")

    def audit_references(parent: str) -> DataFrame:
        children = union_all(
            read_foreign_keys(*child) for child in CHILD_FOREIGN_KEYS[parent].items()
        )
        return find_orphans(
            children, "missing_id", warehouse.read(parent), id_column(parent)
        )

    return union_all(map(audit_references, CHILD_FOREIGN_KEYS))


def contact_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names, emails, phones and loyalty cards that violate a pattern or length rule."""
    warehouse = Warehouse(spark, data_dir)
    violations = {
        table: find_violations(warehouse.read(table), id_column(table), table_rules)
        for table, table_rules in CONTACT_RULES.items()
    }
    return union_with_source("table_name", violations)
