"""WARC 1.1 (ISO 28500) record serialisation and parsing, and executor-side file access."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

END_OF_RECORD = b"\r\n\r\n"

_MAX_HEADER_BYTES = 1 << 24
_CHUNK_BYTES = 1 << 20
_URI_PUNCTUATION = "%/:=&?~#+!$,;'@()*[]"


class CorruptArchiveError(Exception):
    """Raised when a WARC record is malformed or truncated."""


@dataclass(frozen=True)
class Header:
    """A record header's raw bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def serialise_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    field_lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(field_lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + END_OF_RECORD


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, or return about:blank if it is None or empty."""
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def read_header(stream: BinaryIO) -> Header | None:
    """Read the next record's header, or return None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"a record starts with {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        raw += line
        if not line or len(raw) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a header lacks its Content-Length")
    return Header(bytes(raw + line), fields)


def read_block(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the content block that follows `header`, in chunks."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise CorruptArchiveError("a record is cut short")
        remaining_bytes -= len(chunk)
        yield chunk


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
