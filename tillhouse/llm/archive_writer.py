"""Write pages as WACZ packages: ZIP files containing a WARC file, its CDXJ index and a page list."""

import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.warc import format_record, locate, payload_digest
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Capped because each package's index is sorted in memory.
_MAX_PACKAGE_RECORDS = 200_000


def write_packages(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the ``package`` paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written as a
    response and the others as revisits of it. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and fully duplicated rows are written as identical records.

    Only the returned packages are valid. A failed task leaves an orphaned file, and its retry writes a new one.

    Args:
        folder: Output directory shared by all executors, on a filesystem that pyarrow can access.
        captured_at: Capture timestamp of the records, in UTC.
    """
    prepare_workers(pages_df.sparkSession)
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", F.sha2("payload", 256))))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records_df = pages_df.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    records_df = records_df.withColumns(
        {"record_id": record_id, "sha256": F.sha2("payload", 256)}
    )

    eligible_df = records_df.filter(F.length("payload") >= min_revisit_bytes)
    digests_df = materialize(eligible_df.select("sha256", "page_id", "record_id"))
    response_id = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id")).record_id
    groups_df = digests_df.groupBy("sha256").agg(
        response_id.alias("response_id"), F.count("*").alias("pages")
    )
    duplicates_df = materialize(groups_df.filter(F.col("pages") > 1).drop("pages"))
    output_df = lookup(
        records_df, duplicates_df, "sha256", keys_from=digests_df
    ).select(
        "page_id",
        "url",
        "payload",
        "record_id",
        F.nullif("response_id", "record_id").alias("refers_to"),
    )
    write_partition = partial(
        _write_partition,
        folder=folder,
        time=captured_at,
        package_bytes=package_bytes,
        level=level,
    )
    return materialize(output_df.mapInArrow(write_partition, "package string"))


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    time: datetime,
    package_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.wacz"
        filesystem, dir_path = locate(folder)
        filesystem.create_dir(dir_path)
        with filesystem.open_output_stream(
            f"{dir_path}/{filename}", buffer_size=2**20
        ) as stream:
            with zipfile.ZipFile(stream, "w") as package:
                _fill_package(
                    package, chain([first_page], pages), time, package_bytes, level
                )
        yield pa.record_batch({"package": [f"{folder}/{filename}"]})


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    time: datetime,
    package_bytes: int,
    level: int,
) -> None:
    """Write pages up to the package's size or record limit, then add its index, page list and manifest."""
    date = f"{time:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{time:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;=")
            digest = payload_digest(page["payload"])
            yield (record := _build_record(page, url, digest, date, level))
            mime = "warc/revisit" if page["refers_to"] else "text/html"
            location = {"filename": _WARC_NAME, "offset": offset, "length": len(record)}
            entry = json.dumps(
                {"url": url, "mime": mime, "status": 200, "digest": digest, **location}
            )
            index_lines.append(f"{_sort_key(url)} {timestamp} {entry}")
            page_lines.append(json.dumps({"url": url, "ts": date}))
            offset += len(record)
            if offset >= package_bytes or len(index_lines) == _MAX_PACKAGE_RECORDS:
                return

    resources = [
        _write_stored_member(package, f"archive/{_WARC_NAME}", generate_records())
    ]
    for path, lines in (
        ("indexes/index.cdxj", sorted(index_lines)),
        ("pages/pages.jsonl", page_lines),
    ):
        resources.append(
            _write_stored_member(package, path, ["\n".join([*lines, ""]).encode()])
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    _write_stored_member(package, "datapackage.json", [json.dumps(manifest).encode()])


def _build_record(page: dict, url: str, digest: str, date: str, level: int) -> bytes:
    payload = page["payload"]
    refers_to = page["refers_to"]
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Profile": refers_to and _REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        fields, http_head.encode() + (b"" if refers_to else payload), level
    )


def _write_stored_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member, uncompressed to allow range reads, and return its manifest entry."""
    checksum, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _sort_key(url: str) -> str:
    """Return a SURT-style key (the URL with its host reversed) so a site's pages sort together in the index."""
    match = re.match(r"\w+://(?:www\.)?([^/?#]*)([^#]*)", url.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}" if match else url
    )
