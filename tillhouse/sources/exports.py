"""A folder of Parquet exports: ``raw_<table>.parquet`` and ``landing_files.parquet``."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.schemas import SOURCE_TABLES, UPLOADS_SCHEMA, SourceTable


def read_export(spark: SparkSession, folder: str, table: SourceTable) -> DataFrame:
    """Read one table's raw export, including its ingestion metadata columns."""
    return spark.read.schema(table.schema).parquet(f"{folder}/raw_{table.name}.parquet")


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all seven source tables, keyed by table name."""
    return {table.name: read_export(spark, folder, table) for table in SOURCE_TABLES}


def write_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], folder: str
) -> str:
    """Write DataFrames, keyed by table name, in the layout ``read_export`` expects and return the folder."""
    run_concurrently(
        spark,
        (
            partial(df.write.parquet, f"{folder}/raw_{name}.parquet")
            for name, df in exports.items()
        ),
    )
    return folder


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of uploaded files pending ingestion."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(f"{folder}/landing_files.parquet")
