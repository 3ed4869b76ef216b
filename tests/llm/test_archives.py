"""Tests for web archives. The pages defined here are synthetic, and some archives are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    collect_row_counts,
)
from tillhouse.definitions import build_definition_sql
from tillhouse.llm.archive_reader import (
    read_index_entries,
    list_packages,
    read_records,
    resolve_revisits,
)
from tillhouse.llm.archive_writer import write_packages
from tillhouse.llm.jobs import archived_pages
from tillhouse.llm.warc import format_record
from tillhouse.llm.zip_directory import read_members

SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2026, 9, 1, 12)
PAGES = [
    (5, "https://a.example/1", "<p>same</p>"),
    (3, "https://a.example/2 é\r\nWARC-Type: forged", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "https://b.example", None),
    (2, "https://b.example", ""),
    (4, "", "\r\n\r\nWARC/1.1\r\n\r\n😀\0PK\x05\x06"),
    (6, "https://c.example", generate_prose(1, words=400_000)),
]


def build_third_party_package(
    index_name: str = "indexes/index.cdxj",
    index_compression: int = zipfile.ZIP_STORED,
    gzipped: bool = True,
) -> bytes:
    """Build a package of 40 resource records, as a third-party tool might write it."""
    archive, index_lines = b"", [b"!meta 0 {}\n"]
    for i in range(40):
        record = f"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 7\r\n\r\npage {i:02}\r\n\r\n".encode()
        record = gzip.compress(record) if gzipped else record
        entry = {
            "url": f"http://example/{i}",
            "filename": "ü.warc",
            "offset": str(len(archive)),
            "length": str(len(record)),
        }
        index_lines.append(
            f"example)/{i} 20260901120000 {json.dumps(entry)}\n".encode()
        )
        archive += record
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr(
            index_name,
            b"".join(
                map(gzip.compress, index_lines)
                if index_name.endswith(".gz")
                else index_lines
            ),
            index_compression,
        )
        package.writestr("archive/ü.warc", archive)
        package.comment = b"PK\x05\x06 in a comment that is longer than an end record"
    return buffer.getvalue()


def build_crawler_package(
    captures: list[tuple[str, str, bytes]], extra_index_lines: bytes = b""
) -> bytes:
    """Build a package with a deflated index from (record type, payload digest, HTTP message) tuples."""
    archive, index = b"", extra_index_lines
    for record_type, digest, message in captures:
        headers = {
            "WARC-Type": record_type,
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http",
        }
        record = format_record(headers, message, level=1)
        entry = {"filename": "a.warc.gz", "offset": len(archive), "length": len(record)}
        archive = archive + record
        index = index + f"example)/ 20260901120000 {json.dumps(entry)}\n".encode()
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.writestr("archive/a.warc.gz", archive)
        package.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


@pytest.mark.parametrize("pages", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_archived_pages_match_reference_sql(
    shuffling_spark, corpus_dir, tmp_path, pages
):
    pq.write_table(create_arrow_table(SCHEMA, pages or []), tmp_path / "pages.parquet")
    input_dir = corpus_dir if pages is None else str(tmp_path)
    assert_matches_sql(
        archived_pages(shuffling_spark, input_dir),
        build_definition_sql("archived_pages"),
        input_dir,
    )


def test_payloads_round_trip_and_packages_open_with_standard_tools(spark, tmp_path):
    rows = [
        *PAGES,
        PAGES[1],
        (None, None, "<p>same</p>"),
        (None, None, "no id"),
        (3, None, "a shared id"),
    ]
    packages_df = write_packages(
        with_conflicting_columns(create_df(spark, SCHEMA, rows)),
        str(tmp_path),
        CAPTURED_AT,
        package_bytes=600,
    )
    records_df = resolve_revisits(read_records(read_index_entries(packages_df)))
    actual_df = records_df.selectExpr(
        "CAST(page AS BIGINT)", "CAST(coalesce(response.payload, payload) AS STRING)"
    )
    assert collect_row_counts(actual_df) == Counter(
        (page_id, html or "") for page_id, _, html in rows
    )
    assert packages_df.count() > 2
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )


def test_writes_no_revisit_records_below_min_payload_size(spark, tmp_path):
    packages_df = write_packages(
        create_df(spark, SCHEMA, PAGES[:5]),
        str(tmp_path),
        CAPTURED_AT,
        min_revisit_bytes=1,
    )
    assert collect_row_counts(
        read_records(read_index_entries(packages_df)).filter("record_type = 'revisit'"),
        "page",
    ) == {("5",): 1, ("9",): 1}


def test_reads_zip64_directories_and_all_index_formats(spark, tmp_path, monkeypatch):
    (tmp_path / "plain.wacz").write_bytes(build_third_party_package(gzipped=False))
    (tmp_path / "deflated index.zip").write_bytes(
        build_third_party_package("indexes/index.cdx", zipfile.ZIP_DEFLATED)
    )
    (tmp_path / "blocks.wacz").write_bytes(
        build_third_party_package("indexes/index.cdx.gz")
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    (tmp_path / "wide.wacz").write_bytes(zip64_package := build_third_party_package())
    assert b"PK\x06\x06" in zip64_package
    entries_df = read_index_entries(list_packages(spark, str(tmp_path)), slice_bytes=37)
    assert collect_row_counts(read_records(entries_df), "payload") == {
        (b"page %02d" % i,): 4 for i in range(40)
    }
    assert collect_row_counts(
        read_records(entries_df.filter("url = 'http://example/7'")), "payload"
    ) == {(b"page 07",): 4}


def test_flags_corrupt_record_and_reads_valid_records(spark, tmp_path):
    (tmp_path / "damaged.wacz").write_bytes(
        build_third_party_package(gzipped=False).replace(b"WARC/1.0", b"????????", 1)
    )
    records_df = read_records(read_index_entries(list_packages(spark, str(tmp_path))))
    assert collect_row_counts(records_df, "error") == {
        (None,): 39,
        ("not a WARC record",): 1,
    }


def test_decodes_chunked_bodies_and_resolves_revisits_by_digest(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    captures = [
        (
            "response",
            "sha1:A",
            http_headers
            + b"4\r\nab\r\n\r\nA;note=1\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n",
        ),
        ("response", "sha1:B", http_headers + b"face\r\nalready joined"),
        ("revisit", "sha1:A", http_headers),
        ("revisit", "sha1:C", http_headers),
    ]
    (tmp_path / "crawl.wacz").write_bytes(build_crawler_package(captures))
    records_df = resolve_revisits(
        read_records(read_index_entries(list_packages(spark, str(tmp_path)))),
        by_digest=True,
    )
    decoded_body = b"ab\r\n0123456789"
    expected = [
        (decoded_body, None),
        (b"face\r\nalready joined", None),
        (b"", decoded_body),
        (b"", None),
    ]
    assert collect_row_counts(records_df, "payload", "response.payload") == Counter(
        expected
    )


def test_flags_corrupt_and_null_index_entries_and_reads_valid_entries(spark, tmp_path):
    out_of_bounds_entry = b'a 1 {"filename": "a.warc.gz", "offset": 9999, "length": 5}'
    corrupt_lines = b"\n".join(
        [
            b"torn",
            b"a 1 {}",
            b"a 1 []",
            b"\xff 1 {",
            out_of_bounds_entry,
            b" " * 3_000_000,
            b"",
        ]
    )
    (tmp_path / "crawl.wacz").write_bytes(
        build_crawler_package([("response", "sha1:A", b"\r\n\r\nfine")], corrupt_lines)
    )
    entries_df = read_index_entries(list_packages(spark, str(tmp_path))).select(
        "package", "offset", "length"
    )
    null_entries_df = create_df(
        spark,
        "package string, offset bigint, length bigint",
        [(None, 0, 5), ("gone.wacz", 0, None)],
    )
    actual = collect_row_counts(
        read_records(entries_df.union(null_entries_df)), "payload", "error"
    )
    assert actual == {(b"fine", None): 1, (None, "damaged index entry"): 7}


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-80],
        lambda data: b"",
        lambda data: data.replace(b"PK\1\2", b"????"),
    ],
)
def test_rejects_corrupt_central_directory(damage):
    with pytest.raises(ValueError):
        list(read_members(pa.BufferReader(damage(build_third_party_package()))))
