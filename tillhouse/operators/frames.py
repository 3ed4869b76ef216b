"""Helpers for building and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.sources.schemas import to_ddl


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def literal_columns(**values: Any) -> list[Column]:
    """Return a named literal column for each keyword argument."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` without changing the data.

    Spark pushes a filter below a projection by inlining the projected expression, which repeats an
    expensive parse once per reference. It does not push a filter below a generator that produces its column.
    """
    other_cols = [name for name in df.columns if name not in columns]
    return df.select(*other_cols, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def share_of_group_total(column: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for data already aggregated to a few rows per group."""
    return safe_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def collect_distinct_periods(df: DataFrame, period: Column) -> list:
    """Collect the sorted, distinct, non-null values of a day or month expression. The calendar bounds their number."""
    return sorted(
        value
        for (value,) in df.select(period).distinct().collect()
        if value is not None
    )


def create_summary_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with the given schema from a few rows of metrics collected on the driver."""
    array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(F.inline(array))
