"""Data quality checks that flag suspect rows instead of dropping them."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_datetime
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import flag_bloom_matches, is_broadcastable, lookup
from tillhouse.sources.scratch import materialize


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename each date string column ``X`` to ``X_raw`` and append the parsed timestamp as ``X``."""
    renamed = df.withColumnsRenamed({name: f"{name}_raw" for name in columns})
    return renamed.withColumns(
        {name: parse_datetime(f"{name}_raw") for name in columns}
    )


def flag_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``X_is_null`` for each column ``X``. Empty or blank strings do not count as null."""
    return df.withColumns({f"{name}_is_null": F.isnull(name) for name in columns})


def flag_orphans(
    df: DataFrame,
    parents: DataFrame,
    key: str,
    flag_col: str,
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add the parent columns and ``flag_col``, true where ``key`` is null or unmatched. Parent keys must be unique.

    If both sides are large and ``parents`` has only the key column, the orphan keys are found first
    with an anti join on that column alone. They are usually few enough to broadcast, which avoids
    shuffling ``df`` and preserves any clustering that benefits a later aggregation.
    If there are too many to broadcast, ``df`` is scanned twice and only likely orphans are shuffled.

    Args:
        keys_from: A DataFrame that is cheaper to scan than ``df`` and contains all of its keys. If given,
            ``df`` is never scanned twice.
    """
    if parents.columns != [key] or is_broadcastable(parents) or is_broadcastable(df):
        return lookup(
            df, parents.withColumn(flag_col, F.lit(False)), key, keys_from=keys_from
        ).fillna({flag_col: True})
    child_keys = (df if keys_from is None else keys_from).select(key).distinct()
    orphan_keys = materialize(child_keys.join(parents, key, "left_anti")).withColumn(
        flag_col, F.lit(True)
    )
    if keys_from is not None or is_broadcastable(orphan_keys):
        joined = lookup(df, orphan_keys, key, keys_from=keys_from)
    else:
        flagged = flag_bloom_matches(df, orphan_keys, [key], flag_col)
        candidates, matched = (
            flagged.filter(F.col(flag_col) == value).drop(flag_col)
            for value in (True, False)
        )
        joined = union_by_name([lookup(candidates, orphan_keys, key), matched])
    return joined.withColumn(flag_col, F.isnull(key) | F.isnotnull(flag_col))


def no_flags_set(*flags: str) -> Column:
    """Return false if any flag is true, otherwise null if any flag is null, otherwise true."""
    return ~reduce(operator.or_, map(F.col, flags))


def explode_true_flags(*flags: str) -> Column:
    """Explode the names of the true flags into one row each."""
    return F.explode(
        F.array_remove(
            F.array(*(F.when(F.col(flag), flag).otherwise("") for flag in flags)), ""
        )
    )
