"""Table maintenance: size reports, file compaction, partitioning and audit dates."""

from tallyhouse.plans.storage.audit_dates import audit_column_backfill
from tallyhouse.plans.storage.compaction import fuel_sales_compaction, table_compaction
from tallyhouse.plans.storage.partitions import payment_monthly_partitions
from tallyhouse.plans.storage.sizes import bulk_table_lifecycle, table_storage_report

JOBS = (
    table_storage_report,
    bulk_table_lifecycle,
    payment_monthly_partitions,
    fuel_sales_compaction,
    table_compaction,
    audit_column_backfill,
)
