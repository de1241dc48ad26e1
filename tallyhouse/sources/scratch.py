"""Stage intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_dirs:
        _scratch_dirs[cache_key] = files.create_temporary_folder(spark, checkpoint_dir)
    return f"{_scratch_dirs[cache_key]}/{uuid.uuid4().hex}"


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet in scratch storage or at a new `path`, and read it back.

    This truncates lineage like a reliable checkpoint, but also allows column pruning and gives
    Spark accurate size statistics when it decides whether to broadcast.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for short-lived staged DataFrames, such as per-iteration results.

    Any staged data that has not already been freed is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._staged: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        self.free(*(df for df, _ in self._staged))

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage `rows` in a scratch directory and track it for cleanup."""
        path = new_scratch_path(self._spark)
        self._staged.append((staged_df := stage(rows, path), path))
        return staged_df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing `dfs`, ignoring DataFrames not returned by `self.stage`."""
        for staged_df, path in list(self._staged):
            if any(staged_df is df for df in dfs):
                fs, hadoop_path = files.get_fs_and_path(self._spark, path)
                fs.delete(hadoop_path, True)
                self._staged = [entry for entry in self._staged if entry[1] != path]


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` and clean up on exit, so long-running streams don't accumulate files."""
    with Scratch(rows.sparkSession) as scratch:
        yield scratch.stage(rows)
