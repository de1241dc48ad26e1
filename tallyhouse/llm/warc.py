"""Write WARC archives, make them seekable, and read their records through an offset index.

A file gzipped as a single stream is not splittable: one task must read it from the start.
Normalisation decompresses the stream once and rewrites each record as a separate gzip member, with
a sidecar offset index. This allows random access to records and parallel reads of a single file.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Rows, map_rows
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.warc_format import (
    END_OF_RECORD,
    CorruptArchiveError,
    Header,
    read_block,
    read_header,
    serialise_record,
    resolve_filesystem,
    target_uri,
)
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.sources import files
from tallyhouse.sources.scratch import stage

INDEX_SUFFIX = ".idx.jsonl"
INDEX_SCHEMA = """
    file string, offset bigint, length bigint, record_id string, record_type string, url string"""
RECORD_SCHEMA = """
    record_id string, record_type string, page_id bigint, url string, refers_to_record string,
    payload_bytes bigint, payload_digest string, payload binary"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `pages` (page_id, url, html) to a new `output_dir`.

    Each file is a single gzip stream of about `archive_bytes` uncompressed. Identical payloads of
    at least `min_revisit_bytes` are deduplicated: the smallest page_id stores the payload and the
    others become revisit records. Returns the `path` of every file. Use these paths rather than
    listing the directory, which may contain orphaned files from attempts on lost executors.

    Null html becomes an empty payload and a null url becomes about:blank. Null page_ids rank last.
    Duplicate rows produce identical records, and extra columns are ignored.
    """
    output_dir = _prepare_output_folder(pages.sparkSession, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(rows: Rows) -> Rows:
        records = (_build_page_record(*row, warc_date) for row in rows)
        for first_record in records:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with _open_output_stream(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written += stream.write(record)
                    if bytes_written >= archive_bytes:
                        break
            yield (path,)

    return stage(
        map_rows(
            _with_revisit_targets(pages, min_revisit_bytes),
            write_partition,
            "path string",
        )
    )


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the `path` of every .warc.gz file under `archive_dir`, recursively."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    return reader.load(archive_dir).select("path")


def normalise_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each archive in the `path` column to a new `output_dir`, one gzip member per record.

    Record bytes are preserved, and each task holds one compressed record in memory at a time.
    Returns source, path, n_records and damage for each archive. For a corrupt archive, the records
    before the error are kept and `damage` holds the error message; otherwise it is null. Input
    paths are deduplicated.

    Task retries are idempotent: output names are derived from the source path, and files are
    committed by rename, with the index last.
    """
    output_dir = _prepare_output_folder(archives.sparkSession, output_dir)

    def normalise_partition(rows: Rows) -> Rows:
        for (source,) in rows:
            stem = source.rpartition("/")[2].removesuffix(".warc.gz")
            path = f"{output_dir}/{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
            yield source, path, *_normalise_archive(source, path, compression_level)

    sources = archives.select("path").dropna().distinct()
    repartitioned_df = sources.repartition(max(sources.count(), 1))
    schema = "source string, path string, n_records bigint, damage string"
    return stage(map_rows(repartitioned_df, normalise_partition, schema))


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the offset index of a normalised directory. Filter it to fetch a subset of records."""
    index = (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(archive_dir)
    )
    path = F.concat(F.lit(f"{files.qualify_path(spark, archive_dir)}/"), "file")
    return index.withColumn("path", path).drop("file")


def read_records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the indexed records by offset. Size and SHA-256 are computed from the payload read."""

    def fetch_records(rows: Rows) -> Rows:
        for path, entries in groupby(rows, itemgetter(0)):
            file_system, fs_path = resolve_filesystem(path)
            with io.BufferedReader(
                file_system.open_input_file(fs_path), _BUFFER_BYTES
            ) as file:
                for _, offset, length in entries:
                    file.seek(offset)
                    record = zlib.decompress(file.read(length), _GZIP_WBITS)
                    *metadata, payload = _parse_record(record)
                    yield *metadata, payload if with_payload else None

    return map_rows(
        index.select("path", "offset", "length"), fetch_records, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit record's payload columns from the response it references.

    Adds the response's page_id as `refers_to`. These columns are null if the response is not in
    `records`.
    """
    payload_columns = ["payload_bytes", "payload_digest", "payload"]
    records = stage(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop(*payload_columns)
    referenced_ids = revisits.select(
        F.col("refers_to_record").alias("record_id")
    ).distinct()
    responses = (
        lookup(records.filter(~is_revisit), referenced_ids, "record_id", "semi")
        .select("record_id", F.col("page_id").alias("refers_to"), *payload_columns)
        .dropDuplicates(["record_id"])
    )
    resolved_df = lookup(revisits, responses, {"record_id": "refers_to_record"})
    return records.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _prepare_output_folder(spark: SparkSession, output_dir: str) -> str:
    if files.list_names(spark, output_dir):
        raise FileExistsError(output_dir)
    file_system, fs_path = files.get_fs_and_path(spark, output_dir)
    file_system.mkdirs(fs_path)
    return files.qualify_path(spark, output_dir)


def _open_output_stream(path: str) -> BinaryIO:
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return page_id, url, payload, digest and `original`, the revisit target's page_id or null."""
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicates = (
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
    )
    joined_df = lookup(
        hashed_df, broadcast_if_small(stage(duplicates.drop("pages")), 64), "digest"
    )
    return joined_df.withColumn("original", F.nullif("original", "page_id"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER.format(len(payload)).encode()
    if original_id is None:
        return serialise_record(fields, http_header + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return serialise_record(fields, http_header)


def _iter_gzip_members(
    source: str, compression_level: int
) -> Iterator[tuple[Header, bytes]]:
    """Yield (header, gzip member) for each record of a gzipped archive."""
    file_system, fs_path = resolve_filesystem(source)
    with file_system.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        stream = gzip.GzipFile("", "rb", fileobj=file)
        while header := read_header(stream):
            compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
            chunks = chain([header.raw], read_block(stream, header), [END_OF_RECORD])
            yield header, b"".join(
                [*map(compressor.compress, chunks), compressor.flush()]
            )


def _normalise_archive(
    source: str, output_path: str, compression_level: int
) -> tuple[int, str | None]:
    output_dir, _, file_name = output_path.rpartition("/")
    temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    n_records = 0
    offset = 0
    error = None
    with _open_output_stream(temp_path) as archive, _open_output_stream(
        temp_path + INDEX_SUFFIX
    ) as index:
        try:
            for header, member in _iter_gzip_members(source, compression_level):
                entry = {
                    "file": file_name,
                    "offset": offset,
                    "length": len(member),
                    "record_id": header.fields.get("warc-record-id"),
                    "record_type": header.fields.get("warc-type"),
                    "url": header.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    file_system, target_path = resolve_filesystem(output_path)
    for suffix in ("", INDEX_SUFFIX):
        file_system.move(
            resolve_filesystem(temp_path)[1] + suffix, target_path + suffix
        )
    return n_records, error


def _parse_record(record: bytes) -> tuple:
    """Parse a record into a `RECORD_SCHEMA` row. For HTTP messages, the payload is the body."""
    stream = io.BytesIO(record)
    header = read_header(stream)
    get_field = header.fields.get
    payload = b"".join(read_block(stream, header))
    if get_field("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    return (
        get_field("warc-record-id"),
        get_field("warc-type"),
        int(get_field("page-id")) if get_field("page-id") else None,
        get_field("warc-target-uri"),
        get_field("warc-refers-to"),
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        payload,
    )
