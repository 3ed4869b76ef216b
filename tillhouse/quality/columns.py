"""Column-level data quality checks: nulls and blanks, accepted values and date formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import detect_date_format
from tillhouse.functions.money import safe_divide
from tillhouse.functions.text import normalize_ascii
from tillhouse.operators.frames import (
    literal_columns,
    share_of_group_total,
    union_by_name,
)
from tillhouse.plans.retail import open_retail
from tillhouse.sources import schemas
from tillhouse.sources.schemas import SOURCE_TABLES, SourceTable

ACCEPTED_VALUES = (
    (schemas.CUSTOMERS, "loyalty_tier", schemas.LOYALTY_TIERS),
    (schemas.ORDERS, "status", schemas.ORDER_STATUSES),
    (schemas.ORDERS, "channel", schemas.CHANNELS),
    (schemas.STORES, "channel", schemas.CHANNELS),
    (schemas.PAYMENTS, "payment_method", schemas.PAYMENT_METHODS),
)


def compute_null_rates(df: DataFrame, table: SourceTable) -> DataFrame:
    """Profile an export's nulls and blanks in a single scan, returning one row per source column."""

    def profile_column(name: str) -> Column:
        is_blank = (
            F.trim(name) == "" if table.columns[name] == "string" else F.lit(False)
        )
        return F.struct(
            *literal_columns(table_name=table.name, column_name=name),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(is_blank).alias("blank_count"),
        )

    profiles = df.agg(
        F.array(*map(profile_column, table.columns)).alias("profiles")
    ).select(F.inline("profiles"))
    passes_null_check = F.col("column_name").isin(*table.optional_columns) | (
        F.col("null_count") == 0
    )
    return profiles.withColumns(
        {
            "null_rate": safe_divide("null_count", "row_count"),
            "passed": (F.col("row_count") > 0) & passes_null_check,
        }
    )


def dq_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and blank counts for every source column. A required column fails if it has any nulls.

    Checks run on raw values, so an unparseable date does not count as null. Every column of an empty table fails.
    """
    retail = open_retail(spark, data_dir)
    return union_by_name(
        compute_null_rates(retail.raw(table), table) for table in SOURCE_TABLES
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categorical values outside each column's accepted values, with suggested corrections.

    Nulls are ignored. A correction is suggested when a value differs only in case or surrounding spaces.
    """
    retail = open_retail(spark, data_dir)

    def find_invalid_values(
        table: SourceTable, name: str, accepted_values: tuple[str, ...]
    ) -> DataFrame:
        normalized = normalize_ascii(F.col(name))
        invalid_counts = (
            retail.raw(table)
            .filter(~F.col(name).isin(*accepted_values))
            .groupBy(name)
            .count()
        )
        return invalid_counts.select(
            *literal_columns(table_name=table.name, column_name=name),
            F.col(name).alias("value"),
            F.col("count").alias("row_count"),
            F.when(normalized.isin(*accepted_values), normalized).alias(
                "suggested_value"
            ),
        )

    return union_by_name(find_invalid_values(*rule) for rule in ACCEPTED_VALUES)


def dq_datetime_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats and parse failures of every date string column, with the time range per format.

    A new source format shows up as a rise in unparseable values, and placeholder dates as extreme range bounds.
    """
    retail = open_retail(spark, data_dir)
    values = union_by_name(
        retail.bronze(table).select(
            *literal_columns(table_name=table.name, column_name=name),
            detect_date_format(F.col(f"{name}_raw"), F.col(name)).alias("date_format"),
            F.col(name).alias("parsed"),
        )
        for table in SOURCE_TABLES
        for name in table.date_columns
    )
    group_keys = ("table_name", "column_name", "date_format")
    format_stats = values.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.min("parsed").alias("earliest"),
        F.max("parsed").alias("latest"),
    )
    share = share_of_group_total("row_count", "table_name", "column_name")
    return format_stats.select(
        *group_keys, "row_count", share.alias("share"), "earliest", "latest"
    )
