"""Corpus table reader, the document join key, and shared column expressions."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.session import default_settings
from tallyhouse.sources import files
from tallyhouse.sources.scratch import Scratch

DOC_KEY = "doc_key struct<doc_id: bigint, text_hash: bigint>"

_STAGED_EXECUTION_CONF = {
    # Every step materialises its output, so its shuffle files will never be read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_SMALL_FILE_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning a single small file so it doesn't run as one task."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Scratch]:
    """Provide scratch space for a multi-step operator that frees disk space between steps."""
    with default_settings(spark, _STAGED_EXECUTION_CONF), Scratch(spark) as scratch:
        yield scratch


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD so Python can decode it."""
    return F.make_valid_utf8(text_or_empty(column)).alias(column)


def doc_key() -> Column:
    """Build the document key: a struct of the document id and a hash of its text.

    The struct is never null, so it works as a join key even when the id is null. Rows with the same
    id but different text get different keys; rows that match on both are duplicates.
    """
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("doc_key")


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join `docs` against the staged `exclusions` on `doc_key`, preserving all columns."""
    keys = broadcast_if_small(exclusions.select("doc_key"))
    return lookup(docs, keys, {"doc_key": doc_key()}, "anti")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass the result to `body`.

    Referencing it directly in a higher-order function's lambda would evaluate it once per element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def one_based_range(end: Column) -> Column:
    """Return the array of integers from 1 to `end` inclusive; empty if `end` is less than 1."""
    return F.when(end >= 1, F.sequence(F.lit(1), end)).otherwise(
        F.array().cast("array<int>")
    )
