"""Landing zone I/O: CSV files whose columns are matched by header name and parsed with declared types.

A table is delivered in one of two layouts:

* ``<table>/``, a folder of files with the source columns and the ingestion metadata columns.
* ``<table>.csv``, a plain export with only the source columns. Ingestion metadata is added on read,
  using today as the load or snapshot date.

Spark can split a file across tasks only if each record is a single line. Multiline parsing is configured
per table. A delivery can override it with an empty marker file, ``<table>.single_line`` or ``<table>.multi_line``.
"""

import csv
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_by_name
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.schemas import SOURCE_TABLES, SourceTable, to_ddl

MALFORMED_RECORD_COLUMN = "_malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_COLUMN_NAME_PATTERN = re.compile(r"[A-Za-z][\w -]*")
_COMPRESSED_FILE_ROWS = 1_000_000


class InvalidLandingError(ValueError):
    """Raised when a landed table has an empty file or an invalid header, before any records are read."""


def write_landing(
    spark: SparkSession,
    exports: Mapping[str, DataFrame],
    landing: str,
    compressed: bool = False,
) -> str:
    """Write tables with ingestion metadata, keyed by name, to a new landing folder and return its path.

    Nulls are written as empty fields and empty strings as ``""``. Each table gets a single-line or multiline
    marker based on whether its data contains line breaks, so all values round-trip unchanged.

    Args:
        compressed: Write ``.csv.gz`` files. Gzip is not splittable, so the number of rows per file is capped.
    """
    compression_options = (
        {"compression": "gzip", "maxRecordsPerFile": _COMPRESSED_FILE_ROWS}
        if compressed
        else {}
    )

    def write_table(name: str, df: DataFrame) -> None:
        observation = Observation()
        text = F.concat_ws(
            "", *(column for column, data_type in df.dtypes if data_type == "string")
        )
        multiline_count = F.count_if(text.contains("\n") | text.contains("\r")).alias(
            "breaks"
        )
        df.observe(observation, multiline_count).write.options(
            **compression_options
        ).csv(f"{landing}/{name}", **_CSV_OPTIONS)
        Folder(spark, landing).create(
            f"{name}.{'multi' if observation.get['breaks'] else 'single'}_line", b""
        )

    run_concurrently(
        spark, (partial(write_table, name, df) for name, df in exports.items())
    )
    return landing


class LandedTable:
    """A source table in a landing folder. The constructor reads only the header of each file."""

    def __init__(self, spark: SparkSession, landing: str, table: SourceTable):
        self._spark = spark
        self._folder = Folder(spark, landing)
        self.table = table
        self._is_stamped = has_ingest_metadata(spark, landing, table.name)
        self._declared = table.stamped_columns if self._is_stamped else table.columns
        files = self._folder.matching(
            f"{table.name}/[^_.]*" if self._is_stamped else table.file_name
        )
        self._files_by_header = defaultdict(list)
        for file, header in zip(
            files,
            run_concurrently(
                spark, (partial(self._folder.first_line, f) for f in files)
            ),
        ):
            self._files_by_header[header].append(f"{landing}/{file}")

    @property
    def fault(self) -> str | None:
        """The validation error, if any: ``missing`` (no files), ``empty`` (an empty file) or ``bad_header``.

        A valid header contains every declared column, in any order, with no duplicates. Extra columns are allowed.
        """
        if not self._files_by_header:
            return "missing"
        if "" in self._files_by_header:
            return "empty"
        return (
            None
            if all(
                self._fits(_parse_header(header)) for header in self._files_by_header
            )
            else "bad_header"
        )

    def status(self) -> str:
        """Return ``fault`` if set, otherwise ``no_rows`` or ``ok``. Only the first rows of the table are read."""
        record_dfs = (
            self._spark.read.text(files).filter(~F.col("value").isin("", header))
            for header, files in self._files_by_header.items()
        )
        return self.fault or (
            "no_rows" if all(df.isEmpty() for df in record_dfs) else "ok"
        )

    def read(self, today: date) -> DataFrame:
        """Read the table with ingestion metadata, followed by undeclared columns as strings and ``MALFORMED_RECORD_COLUMN``.

        Records that do not match the declared types are kept, with unparseable fields set to null and the raw
        text in ``MALFORMED_RECORD_COLUMN``. A column present in only some files is null for rows from the others.
        """
        require_loadable([self])
        df = union_by_name(
            self._read_files(_parse_header(header), files)
            for header, files in self._files_by_header.items()
        )
        if not self._is_stamped:
            ingest_date = F.lit(today)
            ingest_metadata = {
                "row_id": F.monotonically_increasing_id(),
                "snapshot_date": ingest_date,
                "load_date": ingest_date,
            }
            df = df.withColumns(
                {name: ingest_metadata[name] for name in self.table.stamps}
            )
        extra_columns = sorted(
            set(df.columns) - {*self.table.stamped_columns, MALFORMED_RECORD_COLUMN}
        )
        return df.select(
            *self.table.stamped_columns, *extra_columns, MALFORMED_RECORD_COLUMN
        )

    def _fits(self, column_names: Sequence[str]) -> bool:
        normalized_names = [
            name.lower()
            for name in (
                *column_names,
                *(() if self._is_stamped else self.table.stamps),
            )
        ]
        has_valid_names = len(set(normalized_names)) == len(normalized_names) and all(
            map(_COLUMN_NAME_PATTERN.fullmatch, column_names)
        )
        return has_valid_names and set(self._declared) <= set(column_names)

    def _read_files(self, column_names: Sequence[str], files: list[str]) -> DataFrame:
        has_multi_line_marker, has_single_line_marker = (
            self._folder.holds(f"{self.table.name}.{mode}_line")
            for mode in ("multi", "single")
        )
        return self._spark.read.csv(
            files,
            schema=to_ddl(
                {
                    f"`{name}`": self._declared.get(name, "string")
                    for name in (*column_names, MALFORMED_RECORD_COLUMN)
                }
            ),
            multiLine=has_multi_line_marker
            or (self.table.multi_line and not has_single_line_marker),
            columnNameOfCorruptRecord=MALFORMED_RECORD_COLUMN,
            # Unquoted empty fields are always null. A sentinel that appears in no file stops "" from being read as null too.
            nullValue=uuid.uuid4().hex,
            **_CSV_OPTIONS,
        )


def open_landing(
    spark: SparkSession, landing: str, tables: Iterable[SourceTable] = SOURCE_TABLES
) -> list[LandedTable]:
    """Open the given source tables in a landing folder."""
    return run_concurrently(
        spark, (partial(LandedTable, spark, landing, table) for table in tables)
    )


def require_loadable(tables: Sequence[LandedTable]) -> None:
    """Raise ``FileNotFoundError`` for missing tables and ``InvalidLandingError`` for any other validation error."""
    if missing := [landed.table.name for landed in tables if landed.fault == "missing"]:
        raise FileNotFoundError(f"the landing folder lacks {', '.join(missing)}")
    if errors := [
        f"{landed.table.name}: {landed.fault}" for landed in tables if landed.fault
    ]:
        raise InvalidLandingError(", ".join(errors))


def landing_status(spark: SparkSession, landing: str) -> dict[str, str]:
    """Return each source table's status: ``missing``, ``empty``, ``bad_header``, ``no_rows`` or ``ok``."""
    return {
        landed.table.name: landed.status() for landed in open_landing(spark, landing)
    }


def has_ingest_metadata(spark: SparkSession, landing: str, table_name: str) -> bool:
    """Return whether a table was delivered with ingestion metadata columns rather than as a plain export."""
    return Folder(spark, landing).holds(table_name)


def _parse_header(header: str) -> list[str]:
    return next(csv.reader([header]))
