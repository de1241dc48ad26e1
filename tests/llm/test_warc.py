"""Tests for lossless WARC round trips and normalisation of third-party and corrupt archives."""

import gzip
import json
from collections import Counter
from pathlib import Path

import pytest

from tallyhouse.llm import warc
from tests.llm.samples import PAGES_SCHEMA, generate_text, table
from tests.support import bag, collect_by_key


def record(record_id, payload):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_round_trip_preserves_payloads_and_stores_duplicates_as_revisits(
    spark, tmp_path
):
    duplicate_html = "é" * 50
    warc_like_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    cases = [
        (7, "http://a.example/b c\r\nWARC-Type: é", duplicate_html, 5),
        (5, "http://a.example/", duplicate_html, None),
        (5, "http://a.example/", duplicate_html, None),
        (None, None, duplicate_html, 5),
        (8, "", "x" * 99, None),
        (9, "", "x" * 99, None),
        (10, None, None, None),
        (11, None, warc_like_html, None),
        (12, None, generate_text(1, 400_000), None),
    ]
    solid_dir = str(tmp_path / "so lid")
    indexed_dir = str(tmp_path / "in dexed")

    archives_df = warc.write_archives(
        table(spark, cases, PAGES_SCHEMA), solid_dir, archive_bytes=600
    )
    warc.normalise_archives(archives_df, indexed_dir)
    records_df = warc.resolve_revisits(
        warc.read_records(warc.read_index(spark, indexed_dir))
    )

    assert archives_df.count() > 3
    assert bag(records_df, "page_id", "payload", "record_type", "refers_to") == Counter(
        (
            page_id,
            (html or "").encode(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, _, html, original_id in cases
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(archives_df, indexed_dir)


def test_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path, out_dir):
    records = [record(n, generate_text(n, 3000).encode()) for n in range(6)] + [
        record(6, b"")
    ]
    solid_archive = gzip.compress(b"".join(records))
    # The last three files are intentionally corrupt.
    contents = {
        "solid": solid_archive,
        "members": b"".join(map(gzip.compress, records)),
        "cut": solid_archive[: len(solid_archive) * 7 // 12],
        "foreign": gzip.compress(records[0] + b"not a record"),
        "plain": b"not gzip",
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    summary_df = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "in")), out_dir
    )

    actual = {}
    for path, (count, error) in collect_by_key(
        summary_df, "path", "n_records", "damage"
    ).items():
        data = Path(path.removeprefix("file:")).read_bytes()
        index = (
            Path(path.removeprefix("file:") + warc.INDEX_SUFFIX)
            .read_text()
            .splitlines()
        )
        members = [
            data[entry["offset"] :][: entry["length"]]
            for entry in map(json.loads, index)
        ]
        assert (
            list(map(gzip.decompress, members)) == records[:count]
            and b"".join(members) == data
        )
        actual[path.rpartition("-")[2].removesuffix(".warc.gz")] = (
            count,
            error is not None,
        )
    assert actual == {
        "solid": (7, False),
        "members": (7, False),
        "cut": (3, True),
        "foreign": (1, True),
        "plain": (0, True),
    }
    selected_df = warc.read_records(
        warc.read_index(spark, out_dir).filter("record_id = '<urn:x:5>'")
    )
    assert bag(selected_df, "payload") == {(generate_text(5, 3000).encode(),): 2}
