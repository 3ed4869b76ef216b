"""Bronze layer: typed raw exports with parsed dates and null flags. No rows are dropped."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.flags import flag_nulls, parse_dates
from tillhouse.plans.run import PipelineRun
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Table
from tillhouse.sources.landing import MALFORMED_RECORD_COLUMN
from tillhouse.sources.schemas import SOURCE_TABLES, SourceTable

INGESTED_AT = "_ingested_at"


def to_bronze(
    export: DataFrame, table: SourceTable, ingested_at: datetime | None = None
) -> DataFrame:
    """Parse dates and flag nulls as configured for ``table``. All rows share the same ingestion timestamp."""
    df = flag_nulls(parse_dates(export, table.date_columns), table.optional_columns)
    return df if ingested_at is None else df.withColumn(INGESTED_AT, F.lit(ingested_at))


def to_export(bronze: DataFrame, table: SourceTable) -> DataFrame:
    """Reconstruct the source export from a bronze table."""
    return bronze.select(
        *(
            F.col(f"{name}_raw").alias(name) if name in table.date_columns else name
            for name in table.stamped_columns
        )
    )


def publish_table(run: PipelineRun, table: SourceTable, export: DataFrame) -> Table:
    """Overwrite one bronze table, collecting data quality metrics during the write."""
    metrics = {
        "unparsed_dates": _sum_condition_counts(
            [F.isnotnull(f"{name}_raw") & F.isnull(name) for name in table.date_columns]
        ),
        "null_flags": _sum_condition_counts(
            [F.col(f"{name}_is_null") for name in table.optional_columns]
        ),
        "malformed_records": _sum_condition_counts(
            [F.isnotnull(MALFORMED_RECORD_COLUMN)]
            if MALFORMED_RECORD_COLUMN in export.columns
            else []
        ),
    }
    return run.overwrite(
        "bronze", table.name, to_bronze(export, table, run.time), metrics
    )


def publish_bronze(
    run: PipelineRun,
    exports: Mapping[str, DataFrame],
    tables: Sequence[SourceTable] = SOURCE_TABLES,
) -> list[Table]:
    """Overwrite the bronze tables concurrently (all seven by default)."""
    return run_concurrently(
        run.lake.spark,
        (partial(publish_table, run, t, exports[t.name]) for t in tables),
    )


def _sum_condition_counts(conditions: list[Column]) -> Column:
    return sum((F.count_if(condition) for condition in conditions), F.lit(0))
