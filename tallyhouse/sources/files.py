"""File utilities that use the Hadoop API to work on any file system Spark supports."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path that includes the file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Normalize a file URI reported by Spark to the format returned by `qualify_path`."""
    return unquote(uri).replace(":///", ":/", 1)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match by name, or None. Only that match is fetched from the JVM."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, excluding marker and checksum files.

    Returns an empty list if the directory does not exist.
    """
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising `FileExistsError` if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def create_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique directory in `parent`. Only that directory is deleted on application exit."""
    temp_dir = f"{parent}/tallyhouse-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def get_file_sizes(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the `length` in bytes of each data file under `paths`, reading only metadata."""
    return _read_file_metadata(spark, paths).select("length")


def list_data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each data file at or under a fully qualified `path` to its size in bytes.

    Returns an empty dict if the path does not exist.
    """
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        return {path: fs.getFileStatus(hadoop_path).getLen()}
    return (
        dict(sorted(_read_file_metadata(spark, [path]).collect()))
        if fs.exists(hadoop_path)
        else {}
    )


def _read_file_metadata(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(list(paths)).select("path", "length")
