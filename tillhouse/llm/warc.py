"""Parse and serialize individual WARC 1.1 records (ISO 28500), and resolve WARC file paths."""

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple

from pyarrow import fs

GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:[ \t]*chunked", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEAD = re.compile(rb"(?:\r\n)?([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")


class Record(NamedTuple):
    """A parsed WARC record: its fields keyed by lowercase name, the HTTP headers if present, and the payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path to a PyArrow filesystem and a path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def payload_digest(payload: bytes) -> str:
    """The value of the field ``WARC-Payload-Digest``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member so that it can be read independently. Null fields are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(level, wbits=GZIP_WINDOW)
    return (
        compressor.compress(header + _BLANK_LINE + block + _BLANK_LINE)
        + compressor.flush()
    )


def parse_record(data: bytes) -> Record:
    """Parse a gzipped or uncompressed WARC record. Raises ``ValueError`` if it is corrupt or truncated."""
    if data.startswith(_GZIP_MAGIC):
        try:
            data = zlib.decompress(data, GZIP_WINDOW)
        except zlib.error as error:
            raise ValueError(f"damaged gzip member: {error}") from error
    header, _, rest = data.partition(_BLANK_LINE)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("not a WARC record")
    if (length := int(fields["content-length"])) > len(rest):
        raise ValueError("the record is cut short")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, b"", rest[:length])
    http_head, _, payload = rest[:length].partition(_BLANK_LINE)
    return Record(
        fields,
        http_head,
        (
            _decode_chunked_body(payload)
            if _CHUNKED_ENCODING_PATTERN.search(http_head)
            else payload
        ),
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding. A body that the crawler already decoded is returned unchanged."""
    chunks, offset = [], 0
    while header := _CHUNK_HEAD.match(body, offset):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        offset = min(header.end() + size, len(body))
        chunks.append(body[header.end() : offset])
    return body
