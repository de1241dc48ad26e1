"""Input tables, stored as plain Parquet directories where new files may arrive at any time."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files, schemas


class InputConflictError(RuntimeError):
    """Raised when late-arriving input conflicts with data that has already been published."""


class InputTable:
    """An input table whose file listing is cached on first access."""

    def __init__(self, spark: SparkSession, input_dir: str, name: str):
        self.spark = spark
        self.name = name
        self.path = f"{input_dir}/{name}.parquet"
        self._files: dict[str, str] | None = None

    @property
    def schema(self) -> StructType:
        """The table's declared schema."""
        return StructType.fromDDL(schemas.INPUT_SCHEMAS[self.name])

    @property
    def files(self) -> dict[str, str]:
        """File fingerprints (`size:relative_path`) by path. Moving the table preserves them."""
        if self._files is None:
            sizes = files.list_data_files(self.spark, self.path)
            self._files = {
                path: f"{sizes[path]}:{path[len(self.path):]}" for path in sizes
            }
        return self._files

    def read(self) -> DataFrame:
        """Read the whole table using its declared schema."""
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[self.name]).parquet(
            self.path
        )

    def scan(self, paths: Collection[str], schema: StructType) -> DataFrame:
        """Read the given files using `schema`. Columns missing from a file are null."""
        options = {} if self.path in paths else {"basePath": self.path}
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def widened(self, schema: StructType, paths: Collection[str]) -> StructType:
        """Merge `schema` with any extra columns in the files, keeping the files' column order."""
        if not paths:
            return schema
        options = {} if self.path in paths else {"basePath": self.path}
        file_schema = (
            self.spark.read.options(mergeSchema=True, **options).parquet(*paths).schema
        )
        fields = {field.name.lower(): field for field in (*file_schema, *schema)}
        return StructType(list(fields.values()))

    def other_than(self, ingested: Collection[str]) -> list[str]:
        """Return the paths of files whose fingerprints are not in `ingested`."""
        ingested = set(ingested)
        new_paths = [
            path
            for path, fingerprint in self.files.items()
            if fingerprint not in ingested
        ]
        ingested_names = {fingerprint.partition(":")[2] for fingerprint in ingested}
        replaced = [
            path for path in new_paths if path[len(self.path) :] in ingested_names
        ]
        # Feeds tolerate duplicate records, so re-ingesting a feed file is safe.
        if replaced and self.name not in schemas.FEED_SCHEMAS:
            raise InputConflictError(
                f"{replaced[0]} was replaced after its rows had been taken over"
            )
        return new_paths
