"""Read WARC records from ZIP packages such as WACZ files without extracting them.

Reading has three distributed stages: locate archives and indexes from each package's ZIP directory,
parse the indexes for record offsets, and fetch the records with range reads. Filtering the index entries
before the last stage skips unneeded records, and a large package is split across many tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.warc import GZIP_WINDOW, locate, parse_record
from tillhouse.llm.workers import prepare_workers
from tillhouse.llm.zip_directory import DEFLATED, STORED, Member, read_members
from tillhouse.operators.lookup import lookup
from tillhouse.session import get_shuffle_partitions

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_READ_BYTES = 2**20
_BATCH_ROWS = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Maps output columns to WARC header fields.
_WARC_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page": "warc-page-id",
    "payload_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = pa.schema(
    {"package": pa.string(), "offset": pa.int64()}
    | dict.fromkeys(_WARC_FIELDS, pa.string())
    | {"http_head": pa.string(), "payload": pa.binary(), "error": pa.string()}
)


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return the path of each package in ``folder`` as a ``package`` column."""
    return spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).select(
        F.col("path").alias("package")
    )


def read_index_entries(
    packages_df: DataFrame, slice_bytes: int = 16 * 2**20
) -> DataFrame:
    """Return ``package``, ``url``, ``timestamp``, ``offset`` and ``length`` for every indexed record.

    Offsets are relative to the package. Indexes must be CDXJ: uncompressed ones are read in slices of
    ``slice_bytes``, and gzipped or deflated ones are streamed. A malformed line, or one that points outside
    its archive, produces an entry with only ``package`` set. Null paths are skipped. The job fails if a
    package is not a ZIP file, has no index, or has ZIP-compressed archives, which prevent range reads.
    """
    prepare_workers(packages_df.sparkSession)
    num_partitions = get_shuffle_partitions(packages_df.sparkSession)
    paths_df = (
        packages_df.select("package")
        .where(F.isnotnull("package"))
        .repartition(num_partitions, "package")
    )
    slices_df = paths_df.mapInArrow(
        partial(_plan_index_slices, size=slice_bytes),
        "package string, index string, start long",
    )
    partitioned_df = slices_df.repartition(num_partitions, "package", "index", "start")
    return partitioned_df.mapInArrow(
        partial(_read_entries, size=slice_bytes), from_arrow_schema(_ENTRY_SCHEMA)
    )


def read_records(entries_df: DataFrame) -> DataFrame:
    """Read the record for each index entry: its location, main WARC fields, ``http_head`` and ``payload``.

    Nearby records are coalesced into one range read. A corrupt record, or an entry with a null package, offset
    or length, produces a row with ``error`` set. Revisit records have an empty payload; see ``resolve_revisits``.
    """
    prepare_workers(entries_df.sparkSession)
    has_location = (
        F.isnotnull("package") & (F.col("offset") >= 0) & (F.col("length") >= 0)
    )
    block_id = F.when(has_location, F.floor(F.col("offset") / _READ_BYTES))
    ranges_df = entries_df.select(
        "package", "offset", "length", block_id.alias("stretch")
    )
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(entries_df.sparkSession), "package", "stretch"
    )
    return partitioned_df.sortWithinPartitions("package", "offset").mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records_df: DataFrame,
    columns: Sequence[str] = ("payload",),
    by_digest: bool = False,
) -> DataFrame:
    """Add a ``response`` struct with ``columns`` from the record each revisit refers to, or null for other rows.

    Args:
        by_digest: Join on the payload digest, for crawlers that omit the response's record ID.
    """
    join_key, response_key = (
        ("payload_digest", "payload_digest")
        if by_digest
        else ("refers_to", "record_id")
    )
    grouped_responses = records_df.where(F.col("record_type") == "response").groupBy(
        F.col(response_key).alias(join_key)
    )
    responses_df = grouped_responses.agg(F.min(F.struct(*columns)).alias("response"))
    is_keyed_revisit = F.col("record_type").eqNullSafe("revisit") & F.isnotnull(
        join_key
    )
    revisits_df = lookup(records_df.where(is_keyed_revisit), responses_df, join_key)
    return revisits_df.unionByName(
        records_df.where(~is_keyed_revisit), allowMissingColumns=True
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _open(package: str) -> pa.NativeFile:
    filesystem, path = locate(package)
    return filesystem.open_input_file(path)


def _is_uncompressed(member: Member) -> bool:
    return member.method == STORED and not member.name.endswith(".gz")


def _plan_index_slices(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open(row["package"]) as file:
            try:
                indexes = [
                    member
                    for member in read_members(file)
                    if member.name.endswith(_INDEX_SUFFIXES)
                ]
            except ValueError as error:
                raise ValueError(f"{row['package']}: {error}") from error
        if not indexes:
            raise ValueError(f"{row['package']} has no index")
        for index in indexes:
            if index.method not in (STORED, DEFLATED):
                raise ValueError(
                    f"{row['package']} holds {index.name} neither stored nor deflated"
                )
            starts = (
                range(0, index.stored_size + 1, size)
                if _is_uncompressed(index)
                else [0]
            )
            yield pa.RecordBatch.from_pylist(
                [{**row, "index": index.name, "start": start} for start in starts]
            )


def _read_entries(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        with _open(row["package"]) as file:
            members = {member.name: member for member in read_members(file)}
            for lines in _read_index_lines(
                file, members[row["index"]], row["start"], size
            ):
                # Lines starting with "!" are index metadata.
                entry_lines = (
                    line for line in lines if line.strip() and not line.startswith(b"!")
                )
                yield pa.RecordBatch.from_pylist(
                    [
                        _parse_entry(line, row["package"], members)
                        for line in entry_lines
                    ],
                    _ENTRY_SCHEMA,
                )


def _parse_entry(line: bytes, package: str, members: dict[str, Member]) -> dict:
    try:
        _, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        filename = str(entry["filename"])
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (ValueError, KeyError, TypeError):
        return {"package": package}
    archive = members.get(f"archive/{filename}") or members.get(filename)
    if archive is None or archive.method != STORED:
        raise ValueError(f"{package} does not hold {filename} as a stored member")
    if not 0 <= offset <= offset + length <= archive.stored_size:
        return {"package": package}
    location = {"offset": archive.offset + offset, "length": length}
    return {
        "package": package,
        "url": entry.get("url"),
        "timestamp": timestamp,
        **location,
    }


def _read_index_lines(
    file: pa.NativeFile, index: Member, start: int, size: int
) -> Iterator[list[bytes]]:
    """Yield an index slice's lines in batches. A line belongs to the slice containing the preceding newline."""

    def read_chunks(range_start: int, range_end: int) -> Iterator[bytes]:
        for offset in range(range_start, range_end, _READ_BYTES):
            yield file.read_at(
                min(_READ_BYTES, range_end - offset), index.offset + offset
            )

    if _is_uncompressed(index):
        stop = min(start + size, index.stored_size)
        rest_of_line = next(_split_lines(read_chunks(stop, index.stored_size)))[0]
        yield b"".join([*read_chunks(start, stop), rest_of_line]).split(b"\n")[
            1 if start else 0 :
        ]
        return
    stream = read_chunks(0, index.stored_size)
    if index.method == DEFLATED:
        stream = _decompress_chunks(stream, -zlib.MAX_WBITS)
    yield from _split_lines(
        _decompress_chunks(stream, GZIP_WINDOW)
        if index.name.endswith(".gz")
        else stream
    )


def _decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk, _READ_BYTES)
            chunk = decompressor.unconsumed_tail
            if decompressor.eof:
                chunk = decompressor.unused_data
                decompressor = zlib.decompressobj(wbits)
    yield decompressor.flush()


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        if lines:
            yield lines
    yield [partial_line]


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entry_groups = groupby(
        _iter_rows(batches),
        lambda entry: (entry["package"], entry["stretch"] is not None),
    )
    for (package, has_location), entries in entry_groups:
        if not has_location:
            while error_rows := [
                {**entry, "error": "damaged index entry"}
                for entry in islice(entries, _BATCH_ROWS)
            ]:
                yield pa.RecordBatch.from_pylist(error_rows, _RECORD_SCHEMA)
            continue
        with _open(package) as file:
            for _, block_entries in groupby(entries, itemgetter("stretch")):
                ranges = [
                    (entry["offset"], entry["offset"] + entry["length"])
                    for entry in block_entries
                ]
                read_start, read_end = (
                    min(offset, file.size())
                    for offset in (ranges[0][0], max(end for _, end in ranges))
                )
                data = file.read_at(read_end - read_start, read_start)
                records = [
                    _parse_record_row(
                        package, start, data[start - read_start : end - read_start]
                    )
                    for start, end in ranges
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record_row(package: str, offset: int, data: bytes) -> dict:
    row = {"package": package, "offset": offset}
    try:
        record = parse_record(data)
    except ValueError as error:
        return {**row, "error": str(error)}
    fields = {column: record.fields.get(name) for column, name in _WARC_FIELDS.items()}
    return {
        **row,
        **fields,
        "http_head": record.http_head.decode("latin-1"),
        "payload": record.payload,
    }
