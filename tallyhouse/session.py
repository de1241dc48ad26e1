"""Spark session settings that the jobs rely on."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tallyhouse.arguments import require_positive

T = TypeVar("T")

ROWS_PER_TASK = "spark.tallyhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
BROADCAST_BYTES = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if doing so requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress so well that the 256 MB default leads to straggler tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Spark's default INT96 timestamps have no statistics, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. `master` defaults to the one set by spark-submit."""
    builder = (
        SparkSession.builder.appName("tallyhouse")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Above 2000 partitions Spark averages shuffle block sizes, which hides data skew.
        .config("spark.shuffle.accurateBlockSkewedFactor", "5")
        # A database build generates far more than the 100 classes that Spark caches by default.
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_conf(spark)
    return spark


def apply_default_conf(spark: SparkSession) -> None:
    """Apply `DEFAULT_SPARK_CONF` without overriding keys that are already set."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings` without overriding keys that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have before it is split across tasks."""
    max_rows = int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    require_positive(ROWS_PER_TASK, max_rows)
    return max_rows


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so that short jobs don't leave executors idle."""
    if len(actions) < 2:
        return {name: action() for name, action in actions.items()}
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
