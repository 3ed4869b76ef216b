"""Helpers for comparing Spark results with SQL definitions and for writing small exports."""

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.definitions import build_definition_sql
from tillhouse.sources.schemas import ORDER_CHANGES, SOURCE_TABLES, UPLOADS_SCHEMA

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}
_FILES = {
    **{
        table.name: (f"raw_{table.name}", table.schema)
        for table in (*SOURCE_TABLES, ORDER_CHANGES)
    },
    "uploads": ("landing_files", UPLOADS_SCHEMA),
}


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session that shares the SparkContext but has its own configuration."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_session_with_checkpoint_dir(
    spark: SparkSession, folder: Path
) -> SparkSession:
    """Create a session with its own checkpoint directory. Setting this per session requires a legacy Spark flag."""
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        "spark.checkpoint.dir": str(folder),
    }
    return create_session(spark, conf)


def prefetch_fixture_results(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected test that uses the fixture, and yield a result getter.

    A single job leaves most cores idle on exports this small, so the cases run concurrently.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Create an Arrow table from tuples or mappings. Omitted columns are null."""
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write each table's rows to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, (stem, schema) in _FILES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{stem}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with each table in ``folder`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def run_sql(query: str, folder: str) -> pa.Table:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).to_arrow_table()


def run_sql_definition(name: str, folder: str) -> pd.DataFrame:
    """Run the named SQL definition in DuckDB and return the result as a pandas DataFrame."""
    return run_sql(build_definition_sql(name), folder).to_pandas(
        integer_object_nulls=True
    )


def copy_with_overrides(source: str, target: Path, **overrides: str) -> str:
    """Copy an export directory, replacing each table named in ``overrides`` with the result of its SQL query."""
    with connect_duckdb(source) as connection:
        for stem, _ in _FILES.values():
            connection.sql(overrides.get(stem, f"FROM {stem}")).write_parquet(
                str(target / f"{stem}.parquet")
            )
    return str(target)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, selecting only ``columns`` if given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    assert_same_table(df.toArrow(), run_sql(query, folder))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(_iter_tuples(actual), _iter_tuples(expected))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sorted((actual - expected).elements(), key=_non_float_key)
    missing_rows = sorted((expected - actual).elements(), key=_non_float_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus rows {extra_rows[:3]}, lacking rows {missing_rows[:3]}"
    for actual_row, expected_row in zip(extra_rows, missing_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"


def _iter_tuples(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
