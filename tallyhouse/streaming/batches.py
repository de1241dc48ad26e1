"""File streams whose micro-batches are applied to a warehouse exactly once.

Records may arrive arbitrarily late and must not be dropped, so no watermark could ever evict
Spark's streaming state. Warehouse tables hold the state instead: each micro-batch is merged into
them by a regular batch job, which can split hot keys, and is committed with its batch id.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.sources import files, schemas
from tallyhouse.sources.literals import create_empty_df
from tallyhouse.sources.warehouse import Warehouse

FILES_PER_BATCH = "spark.tallyhouse.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000


def read_stream(warehouse: Warehouse, name: str) -> DataFrame:
    """Read an input table as a stream of the files that land in its directory."""
    spark = warehouse.spark
    path = warehouse.input_table(name).path
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        .option(
            "maxFilesPerTrigger",
            spark.conf.get(FILES_PER_BATCH, str(DEFAULT_FILES_PER_BATCH)),
        )
        # By default Spark ignores files more than a week older than the latest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job: str,
    merge: Callable[[Warehouse, DataFrame], None],
    every: str | None,
) -> Warehouse:
    """Call `merge` on each micro-batch until the stream stops, then return the updated warehouse.

    `every` is the trigger interval, such as '30 seconds'. Without it, the stream processes the
    available files and stops.

    On restart, Spark replays the last batch if the checkpoint does not record it as complete.
    If that batch was already published, its id is in the manifest and it is skipped.
    """
    marker_key = f"{job}.last_batch"
    checkpoint = f"{warehouse.folder}/_streams/{job}"
    if warehouse.mark(marker_key) is not None and not files.list_names(
        warehouse.spark, checkpoint
    ):
        raise FileNotFoundError(
            f"{checkpoint} is gone; starting over would count rows twice"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.reopened()
        if batch_id > snapshot.mark(marker_key, -1):
            with snapshot.all_or_nothing():
                merge(snapshot, batch_df)
                snapshot.publish({}, marks={marker_key: batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    warehouse = warehouse.reopened()
    if warehouse.mark(marker_key) is None:
        # No files have arrived yet. Merge an empty batch so the output tables exist for readers.
        merge(warehouse, create_empty_df(warehouse.spark, stream_df.schema))
    return warehouse
