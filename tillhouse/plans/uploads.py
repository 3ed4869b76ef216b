"""Validate and load uploaded CSV files. Each input row holds the full content of one file.

Files are split and parsed within their input partition to avoid shuffling their content.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.csv_text import (
    NUMBER_PATTERNS,
    fields_of,
    extract_header,
    is_bad_number,
    lines_of,
)
from tillhouse.functions.dates import parse_datetime
from tillhouse.operators.frames import add_pushdown_barrier
from tillhouse.plans.bronze import INGESTED_AT, to_bronze
from tillhouse.plans.run import now
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import read_uploads
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import CUSTOMERS, SOURCE_TABLES, SourceTable

EXPECTED_FILES = tuple(table.file_name for table in SOURCE_TABLES)

_FILE_COLUMNS = ("file_id", "file_name", "landed_at")
_NUMBER_TYPES = {
    name: data_type
    for t in SOURCE_TABLES
    for name, data_type in t.columns.items()
    if data_type in NUMBER_PATTERNS
}
# Ordered from narrowest to widest. Inference picks the first type compatible with all of a column's values.
_INFERRED_TYPES = ("unknown", "integer", "double", "date", "timestamp", "string")


def data_lines(uploads: DataFrame) -> DataFrame:
    """Return the non-empty data lines with their header ``names``, parsed ``fields`` and rejection ``reason``.

    ``reason`` is bad_quoting, field_count or bad_number for a malformed line, and null otherwise.
    """
    fields = F.col("fields")
    reason = (
        F.when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != F.size("names"), "field_count")
        .when(
            F.array_contains(F.zip_with(fields, "types", is_bad_number), True),
            "bad_number",
        )
    )
    return add_pushdown_barrier(
        _split_lines(uploads).filter(F.col("line_no") > 1).withColumn("reason", reason),
        "reason",
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed rows from ``data_lines`` in the quarantine table's schema."""
    return lines.filter(F.isnotnull("reason")).select(
        "file_id", "line_no", "file_name", "line", "reason"
    )


def has_required_columns(table: SourceTable) -> Column:
    """Return a predicate that checks that an upload's header contains each of the table's columns exactly once."""
    matched_columns = F.filter(
        F.split(extract_header(F.col("content")), ","),
        lambda name: name.isin(*table.columns),
    )
    return F.sort_array(matched_columns).eqNullSafe(F.lit(sorted(table.columns)))


def load_uploads(
    uploads: DataFrame,
    table: SourceTable,
    ingested_at: datetime,
    origin: Iterable[str] = ("file_id", "line_no", "landed_at"),
) -> dict[tuple[str, str], DataFrame]:
    """Split a table's uploads into bronze rows, malformed lines and rejected files, keyed by layer and table name.

    Fields are resolved by header name, so column order and extra columns are ignored. A file with a missing or
    duplicate source column is rejected entirely. Each bronze row keeps the lineage columns listed in ``origin``.
    """
    header = extract_header(F.col("content"))
    is_accepted = has_required_columns(table)
    lines = data_lines(uploads.filter(is_accepted))

    def parse_field(name: str) -> Column:
        text = F.try_element_at("fields", F.array_position("names", name).cast("int"))
        return F.nullif(text, F.lit("")).try_cast(table.columns[name]).alias(name)

    records = lines.filter(F.isnull("reason")).select(
        *origin, *map(parse_field, table.columns)
    )
    rejected_files = uploads.filter(~is_accepted).select(
        *_FILE_COLUMNS, "drop_id", header.alias("header")
    )
    return {
        ("bronze", f"uploaded_{table.name}"): to_bronze(records, table, ingested_at),
        ("quarantine", f"uploaded_{table.name}_lines"): get_malformed_lines(lines),
        ("quarantine", f"uploaded_{table.name}_files"): rejected_files,
    }


def landing_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload folder contains all seven files, each with the expected header and data rows.

    Returns one row per folder and expected file with the status of its latest upload: missing, empty, bad_header,
    no_rows or ok. A run should only start on a folder that is ``drop_ready``.
    """
    content = F.col("content")
    file_name = F.col("file_name")
    files = read_uploads(spark, data_dir).select(
        "drop_id",
        "file_id",
        "file_name",
        extract_header(content).alias("header"),
        F.coalesce(F.array_size(F.array_remove(lines_of(content), "")), F.lit(0)).alias(
            "filled_lines"
        ),
    )
    data_line_count = F.col("filled_lines") - F.when(
        F.col("header") != "", 1
    ).otherwise(0)
    expected_header = _string_map_literal(
        (table.file_name, ",".join(table.columns)) for table in SOURCE_TABLES
    )[file_name]
    status = (
        F.when(F.col("filled_lines") == 0, "empty")
        .when(F.col("header") != expected_header, "bad_header")
        .when(data_line_count == 0, "no_rows")
        .otherwise("ok")
    )
    result_schema = (
        "struct<file_name:string,file_id:bigint,data_lines:bigint,status:string>"
    )
    results = files.withColumn(
        "finding",
        F.struct(file_name, "file_id", data_line_count, status).cast(result_schema),
    )

    def get_latest_result(expected_file: str) -> Column:
        missing_result = F.struct(
            *map(F.lit, (expected_file, None, 0, "missing"))
        ).cast(result_schema)
        return F.coalesce(
            F.max_by("finding", F.when(file_name == expected_file, F.col("file_id"))),
            missing_result,
        )

    folders = results.groupBy("drop_id").agg(
        F.array(*map(get_latest_result, EXPECTED_FILES)).alias("files")
    )
    is_ready = F.forall("files", lambda result: result["status"] == "ok")
    return folders.withColumn("drop_ready", is_ready).select(
        "drop_id", F.inline("files"), "drop_ready"
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every expected upload against the declared types and quarantine malformed lines with a reason.

    A line is malformed if it has invalid quoting, the wrong field count or a number that does not fit its type.
    Invalid dates and negative amounts count as well-formed and are handled by downstream layers.
    """
    uploads = read_uploads(spark, data_dir).filter(
        F.col("file_name").isin(*EXPECTED_FILES)
    )
    return (
        Lake(spark, output)
        .table("quarantine", "uploaded_lines")
        .overwrite(get_malformed_lines(data_lines(uploads)))
        .read()
    )


def landing_customers_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each folder's latest customer file into bronze, quarantining rejected files and malformed lines.

    Each row keeps its source file ID and line number. Empty fields become null, and values are not trimmed.
    """
    uploads = read_uploads(spark, data_dir).filter(
        F.col("file_name") == CUSTOMERS.file_name
    )
    latest_ids = uploads.groupBy("drop_id").agg(F.max("file_id").alias("file_id"))
    lake = Lake(spark, output)
    outputs = load_uploads(
        uploads.join(latest_ids, "file_id", "left_semi"), CUSTOMERS, now()
    )
    bronze_table, *_ = run_concurrently(
        spark,
        (partial(lake.table(*name).overwrite, df) for name, df in outputs.items()),
    )
    return bronze_table.read().drop("landed_at", INGESTED_AT)


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from all of its values to detect schema drift.

    Returns one row per file name, column name and narrowest compatible type, with the file count and landing
    time range. A column with multiple rows would be typed inconsistently by a reader using schema inference.
    """
    lines = _split_lines(
        read_uploads(spark, data_dir).filter(F.col("file_name").isin(*EXPECTED_FILES))
    )
    # Keep headers and malformed lines, with null fields, so that columns with no values are still reported.
    is_record = (F.col("line_no") > 1) & (F.size("fields") == F.size("names"))
    cells = (
        lines.filter(F.col("names") != F.array(F.lit("")))
        .withColumn("fields", F.when(is_record, F.col("fields")))
        .select(
            *_FILE_COLUMNS,
            "fields",
            F.posexplode("names").alias("position", "column_name"),
        )
        .withColumn("value", F.get("fields", "position"))
    )
    type_masks = cells.groupBy(*_FILE_COLUMNS, "position", "column_name").agg(
        F.bit_and(_compatible_types_mask("value")).alias("fits")
    )
    narrowest_type = F.coalesce(
        *(
            F.when(F.col("fits").bitwiseAND(_bits(name)) != 0, name)
            for name in _INFERRED_TYPES
        )
    )
    return type_masks.groupBy(
        "file_name", "column_name", narrowest_type.alias("inferred_type")
    ).agg(
        F.count_distinct("file_id").alias("file_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def _split_lines(uploads: DataFrame) -> DataFrame:
    """Explode each upload into one row per non-empty line, including the header."""
    declared_types = _string_map_literal(_NUMBER_TYPES.items())
    content = F.col("content")
    files = uploads.withColumn(
        "names", F.split(extract_header(content), ",")
    ).withColumn(
        "types",
        F.transform(
            "names",
            lambda name: F.when(name.endswith("_id"), "bigint").otherwise(
                declared_types[name]
            ),
        ),
    )
    lines = (
        files.select("*", F.posexplode(lines_of(content)).alias("index", "line"))
        .drop("content")
        .filter(F.col("line") != "")
        .withColumns(
            {
                "line_no": F.col("index").cast("bigint") + 1,
                "fields": fields_of(F.col("line")),
            }
        )
    )
    return add_pushdown_barrier(lines, "fields")


def _string_map_literal(entries: Iterable[tuple[str, str]]) -> Column:
    return F.create_map(*(F.lit(text) for entry in entries for text in entry))


def _bits(*type_names: str) -> int:
    return sum(1 << _INFERRED_TYPES.index(name) for name in type_names)


def _compatible_types_mask(column: str) -> Column:
    """Return a bitmask of each value's compatible types; aggregate with ``bit_and`` to get the column's mask."""
    value = F.col(column)
    is_iso_datetime = parse_datetime(column).isNotNull() & ~value.contains("/")
    return (
        F.when(value.isNull() | (value == ""), _bits(*_INFERRED_TYPES))
        .when(value.rlike(r"\A-?\d++\z"), _bits("integer", "double", "string"))
        .when(value.rlike(r"\A-?\d++\.\d++\z"), _bits("double", "string"))
        .when(~is_iso_datetime, _bits("string"))
        .when(value.contains(":"), _bits("timestamp", "string"))
        .otherwise(_bits("date", "timestamp", "string"))
    )
