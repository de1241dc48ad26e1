"""Rental customer jobs: find active customers, update profiles and erase histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import (
    add_column,
    delete_by_key,
    insert_if_absent,
    update_from,
)
from tallyhouse.operators.lookup import (
    flag_key_exists,
    flag_parent_exists,
    filter_to_matching_keys,
)
from tallyhouse.operators.outcomes import ACCEPTED, outcome_from_checks, outcome_is
from tallyhouse.operators.reshape import union_with_source
from tallyhouse.plans.databases import IntegrityError
from tallyhouse.plans.loading import (
    Load,
    rewrite_matching_files,
    latest_non_null_values,
    to_quarantine_entries,
    select_requests,
)
from tallyhouse.plans.rental.links import count_customer_activity
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.warehouse import (
    Append,
    Changes,
    Warehouse,
    open_warehouse,
    read_tables,
)

PROFILE_COLUMNS = ["first_name", "last_name", "email", "phone", "address"]
PROFILE_JOB = "customer_profile_update"
ERASED_TABLE = "erased_records"
DELETED = "deleted"

_ERASED_SCHEMA = (
    "source_table string, record_id bigint, customer_id bigint, outcome string"
)


def active_customer_candidates(
    spark: SparkSession, data_dir: str, min_rentals: int = 43, min_payments: int = 43
) -> DataFrame:
    """Return customers meeting both thresholds; `is_target` flags the one with the most rentals."""
    patrons, rentals, payments = read_tables(
        spark, data_dir, "patrons", "rentals", "payments"
    )
    active_customers = count_customer_activity(rentals, payments).filter(
        (F.col("rental_count") >= min_rentals)
        & (F.col("payment_count") >= min_payments)
    )
    customer_details = patrons.select("customer_id", "first_name", "last_name", "email")
    candidates = customer_details.join(active_customers, "customer_id")
    sort_order = [F.desc("rental_count"), "customer_id"]
    target_id = candidates.orderBy(*sort_order).limit(1).select("customer_id").scalar()
    flagged = candidates.withColumn("is_target", F.col("customer_id") == target_id)
    return flagged.orderBy(*sort_order)


def _validate_customer_exists(requests: DataFrame, patrons: DataFrame) -> DataFrame:
    outcome = outcome_from_checks(ACCEPTED, unknown_customer=~F.col("_is_patron"))
    flagged = flag_parent_exists(requests, patrons, "_is_patron", "customer_id")
    return flagged.withColumn("outcome", outcome).drop("_is_patron")


def _quarantine_unknown_customers(validated: DataFrame) -> DataFrame:
    return to_quarantine_entries(
        validated.filter(~outcome_is(ACCEPTED)), "patrons", "request_id"
    )


def _build_profile_patches(requests: DataFrame) -> DataFrame:
    """Aggregate the accepted profile requests into one patch per customer."""
    return (
        requests.filter(outcome_is(ACCEPTED))
        .groupBy("customer_id")
        .agg(
            *latest_non_null_values(PROFILE_COLUMNS),
            F.lit(True).alias("is_active"),
            F.max_by("received_at", "request_id").alias("last_update"),
        )
    )


def update_profiles(house: Warehouse) -> None:
    """Run `customer_profile_update` against an open warehouse."""
    load = Load(house, PROFILE_JOB)
    request_columns = [
        "customer_id",
        "received_at",
        *(f"person.{name}" for name in PROFILE_COLUMNS),
    ]
    requests = load.pending(
        select_requests(house.read("app_requests"), "profile", *request_columns)
    )
    validated = stage(_validate_customer_exists(requests, house.read("patrons")))
    # Include previously processed requests, since requests can arrive out of id order.
    patches = _build_profile_patches(load.with_history(validated, "customer_id"))

    def apply_patches(patrons: DataFrame) -> DataFrame:
        with_last_update = add_column(
            patrons, "last_update", F.lit(None).cast("timestamp")
        )
        return update_from(with_last_update, patches, "customer_id").table

    affected_ids = validated.filter(outcome_is(ACCEPTED)).select("customer_id")
    load.publish(
        rewrite_matching_files(house, "patrons", affected_ids, apply_patches),
        validated,
        [_quarantine_unknown_customers(validated)],
    )


def read_updated_profiles(house: Warehouse) -> DataFrame:
    """Return the stored profile and accepted request count of each updated customer."""
    accepted_requests = Load(house, PROFILE_JOB).log().filter(outcome_is(ACCEPTED))
    request_counts = accepted_requests.groupBy("customer_id").agg(
        F.count("*").alias("request_count")
    )
    patrons = add_column(
        house.read("patrons"), "last_update", F.lit(None).cast("timestamp")
    )
    profiles = patrons.select(
        "customer_id", *PROFILE_COLUMNS, "is_active", "last_update"
    )
    return profiles.join(request_counts, "customer_id")


def customer_profile_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply profile requests to `patrons`, reactivating each customer and setting `last_update`.

    Each field takes the latest non-null requested value. Returns the updated customers.
    """
    house = open_warehouse(spark, data_dir, out_dir)
    update_profiles(house)
    return read_updated_profiles(house)


def customer_erasure_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments and rentals in scope for each requested erasure, without deleting them."""
    requests, patrons, payments, rentals = read_tables(
        spark, data_dir, "app_requests", "patrons", "payments", "rentals"
    )
    requested_ids = (
        select_requests(requests, "erase", "customer_id")
        .select("customer_id")
        .distinct()
    )
    counts = (
        requested_ids.join(patrons, "customer_id", "semi")
        .join(count_customer_activity(rentals, payments), "customer_id", "left")
        .withColumnsRenamed({"payment_count": "payment", "rental_count": "rental"})
        .fillna(0)
    )
    return counts.unpivot(
        "customer_id", ["payment", "rental"], "source_table", "records_to_delete"
    )


def read_erased_records(house: Warehouse) -> DataFrame:
    """Return one row per record targeted by an erasure, with its latest outcome."""
    records = house.read_or_empty(ERASED_TABLE, _ERASED_SCHEMA)
    deleted = records.filter(outcome_is(DELETED))
    blocked = records.filter(~outcome_is(DELETED))
    record_key = ["source_table", "record_id"]
    return deleted.union(
        insert_if_absent(
            filter_to_matching_keys(blocked, deleted, record_key), blocked, record_key
        )
    )


def erase_histories(house: Warehouse) -> DataFrame:
    """Run `customer_history_erasure` against an open warehouse."""
    load = Load(house, "customer_history_erasure")
    requests = load.pending(
        select_requests(house.read("app_requests"), "erase", "customer_id")
    )
    validated = stage(_validate_customer_exists(requests, house.read("patrons")))
    customer_ids = validated.filter(outcome_is(ACCEPTED)).select("customer_id")

    payment_deletion = delete_by_key(
        house.read("payments"), customer_ids, "customer_id"
    )
    rental_key = ["rental_id", "customer_id"]
    previously_blocked = (
        read_erased_records(house)
        .filter(~outcome_is(DELETED))
        .select("record_id", "customer_id")
    )
    customer_rentals = delete_by_key(
        house.read("rentals"), customer_ids, "customer_id"
    ).affected
    candidates = (
        customer_rentals.select(rental_key).union(previously_blocked).distinct()
    )
    blocking_payments = filter_to_matching_keys(
        candidates, payment_deletion.table, ["rental_id"]
    )
    outcome = outcome_from_checks(DELETED, blocked=F.col("is_paid")).alias("outcome")
    rental_outcomes = stage(
        flag_key_exists(candidates, blocking_payments, "is_paid", ["rental_id"]).select(
            *rental_key, outcome
        )
    )
    rentals_to_delete = rental_outcomes.filter(outcome_is(DELETED))
    newly_blocked = insert_if_absent(
        previously_blocked.toDF(*rental_key),
        rental_outcomes.filter(~outcome_is(DELETED)),
        rental_key,
    )
    audit_columns = ("record_id", "customer_id", "outcome")
    payments_to_delete = payment_deletion.affected.select(
        "payment_id", "customer_id", F.lit(DELETED)
    )
    audit_records = {
        "payment": payments_to_delete.toDF(*audit_columns),
        "rental": rentals_to_delete.union(newly_blocked).toDF(*audit_columns),
    }

    def build_deletes(table: str, to_delete: DataFrame, key: str) -> Changes:
        return rewrite_matching_files(
            house,
            table,
            to_delete.select(key),
            lambda df: delete_by_key(df, to_delete, key).table,
        )

    with house.all_or_nothing():
        changes = {
            **build_deletes("payments", customer_ids, "customer_id"),
            **build_deletes("rentals", rentals_to_delete, "rental_id"),
            ERASED_TABLE: Append(union_with_source("source_table", audit_records)),
        }
        load.publish(
            changes, log=validated, refused=[_quarantine_unknown_customers(validated)]
        )
        if not filter_to_matching_keys(
            rentals_to_delete, house.read("payments"), ["rental_id"]
        ).isEmpty():
            raise IntegrityError(
                "the erasure would leave payments without their rental"
            )
    return read_erased_records(house)


def customer_history_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically delete the requested customers' payments and rentals.

    To avoid orphaned payments, a rental paid for by another customer is kept and marked 'blocked'.
    It is deleted in the first run in which no payment references it. Returns every deleted or
    blocked record. Deleted rows remain in the input files, and in the warehouse's `unused_paths`
    until those paths are removed.
    """
    return erase_histories(open_warehouse(spark, data_dir, out_dir))
