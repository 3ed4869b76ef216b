"""Skew-aware joins from fact tables to dimensions with few rows per key.

A walk-in account, a carry bag or a placeholder id can appear in a large share of all rows. A plain
shuffle join sends those rows to one task, and adaptive query execution cannot split that task when
the other side comes directly from an aggregation, as most dimensions here do.
"""

import math
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.files import estimated_bytes, input_bytes

# Input bytes to sample per shuffle partition: hundreds to thousands of rows.
_PROBE_BYTES = 32 * 2**10
# Above this dimension-to-fact size ratio, most dimension rows cannot match any fact.
_SIZE_RATIO_THRESHOLD = 20
# Input file bytes per aggregation task: a few hundred thousand rows.
_GROUPING_BYTES = 2 * 2**20
# Bloom filter size in 64-bit words, about 10 MB when broadcast. A million keys set 6% of its bits.
_FILTER_WORDS = 2**18
_SALT = "_salt"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to ``dimension`` without sending all rows of a hot key to one task.

    The join strategy depends on the input sizes and does not affect the result:

    * A small dimension is broadcast.
    * For a small fact input, such as a micro-batch, a much larger dimension is first pruned
      with a broadcast semi join on the fact keys.
    * Otherwise a short Spark job detects hot keys, once per table and column. Hot keys are salted,
      and all others shuffle as usual.

    Args:
        dimension: Should have few rows per key, and no more rows than its inputs.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        condition: An additional join predicate, such as a time range.
        keys_from: A DataFrame that is cheaper to scan than ``facts`` and has the same hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(dimension):
        return plain_join(facts, F.broadcast(dimension), keys, how, condition)
    if (fact_bytes := input_bytes(facts)) <= _get_broadcast_threshold(facts):
        if input_bytes(dimension) > _SIZE_RATIO_THRESHOLD * fact_bytes:
            dimension = dimension.join(
                F.broadcast(facts.select(*keys).distinct()), keys, "left_semi"
            )
        return plain_join(facts, dimension, keys, how, condition)

    key_source = facts if keys_from is None else keys_from
    if not find_hot_keys(key_source, keys):
        return plain_join(facts, dimension, keys, how, condition)
    num_salts = _salt_count(key_source, keys)
    salted = _with_salt(facts, num_salts), _replicate_per_salt(dimension, num_salts)
    return plain_join(*salted, [*keys, _SALT], how, condition).drop(_SALT)


@contextmanager
def repeated_lookups(
    facts: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``facts`` to a given dimension, for reuse across iterations.

    The facts are salted, shuffled and sorted once, and cached until the context exits. Partitions
    lost with an executor are recomputed from lineage.
    """
    num_salts = _salt_count(facts, [key])
    keys = [key, _SALT]
    partitioned = _with_salt(facts, num_salts).repartition(
        get_shuffle_partitions(facts.sparkSession), *keys
    )
    cached = partitioned.sortWithinPartitions(*keys).persist()
    try:
        yield lambda dimension: cached.join(
            _replicate_per_salt(dimension, num_salts), keys
        ).drop(_SALT)
    finally:
        cached.unpersist()


def repartition_for_aggregation(
    df: DataFrame, key: str, keys_from: DataFrame
) -> DataFrame:
    """Drop rows with a null ``key`` and repartition for a high-cardinality aggregation on it.

    With nearly unique keys, partial aggregation fills task memory and barely reduces the shuffle. The rows
    are repartitioned first instead, with a partition count that scales with their source table, ``keys_from``.
    This is skipped if a key is hot, since only partial aggregation keeps its rows from all reaching one task.
    """
    non_null_df = df.filter(F.isnotnull(key))
    if find_hot_keys(keys_from.filter(F.isnotnull(key)), [key]):
        return non_null_df
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        input_bytes(keys_from) // _GROUPING_BYTES,
    )
    return non_null_df.repartition(num_partitions, key)


def repartition_for_join(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null ``key`` and repartition by it, unless the input is small or skewed.

    Unlike ``repartition_for_aggregation``, this uses the session's shuffle partition count, so a join
    after the aggregation does not shuffle the rows again.
    """
    non_null_df = df.filter(F.isnotnull(key))
    return (
        non_null_df
        if is_broadcastable(df) or find_hot_keys(non_null_df, [key])
        else non_null_df.repartition(key)
    )


def flag_bloom_matches(
    df: DataFrame, other: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if no row of ``other`` has the same ``keys``.

    Rows are checked against a broadcast Bloom filter of bounded size, so a later exact join only needs to
    shuffle the flagged ones. If either side is small or the key types differ, all rows are flagged.
    """
    if (
        is_broadcastable(df)
        or is_broadcastable(other)
        or df.select(*keys).dtypes != other.select(*keys).dtypes
    ):
        return df.withColumn(flag_col, F.lit(True))
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), _FILTER_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, 64).cast("int")
    )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    return joined.withColumn(
        flag_col, F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def is_broadcastable(dimension: DataFrame) -> bool:
    """Return whether the input files, or the columns read from them, fit within Spark's broadcast threshold."""
    threshold = _get_broadcast_threshold(dimension)
    return (
        input_bytes(dimension) <= threshold or estimated_bytes(dimension) <= threshold
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Mapping[int, int]:
    """Return salt counts by key hash for keys, including null, that exceed half an average shuffle partition.

    A key's salt count is proportional to its share of the rows, rounded up to a power of two, so hot
    keys get at most four salts per partition in total. Large inputs are sampled, which affects only
    the partitioning of a join, never its result.
    """
    keys_df = df.select(*keys)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return _probe_hot_keys(
        _KeyColumns(keys_df, keys_df.semanticHash(), input_bytes(df), num_partitions)
    )


def _salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count, based on its share of ``df``. Keys that are not hot get 1."""
    # Cast keys to the sampled types before hashing, so both sides of a join agree on which are hot.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    hot_keys, expr = find_hot_keys(df, keys), F.lit(1)
    for num_salts in sorted(set(hot_keys.values())):
        expr = F.when(
            key_hash.isin([key for key, n in hot_keys.items() if n == num_salts]),
            num_salts,
        ).otherwise(expr)
    return expr


def _with_salt(facts: DataFrame, num_salts: Column) -> DataFrame:
    """Add a salt column that is deterministic across task retries.

    Hashing the integer ids distributes a key within one input partition, and the partition id separates
    identical rows. Other columns are hashed only if there are fewer than two ids, to preserve column pruning.
    """
    hashable = [
        column
        for column in facts.schema
        if "map<" not in column.dataType.simpleString()
    ]
    ids = [column for column in hashable if isinstance(column.dataType, IntegralType)]
    hash_cols = [
        facts["`" + column.name.replace("`", "``") + "`"]
        for column in (ids if len(ids) > 1 else hashable)
    ]
    salt = F.when(
        num_salts > 1, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
    ).otherwise(0)
    return facts.withColumn(_SALT, salt)


def _replicate_per_salt(dimension: DataFrame, num_salts: Column) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    return dimension.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))


@dataclass(frozen=True)
class _KeyColumns:
    """Cache key for hot key detection, compared by query plan, input size and partition count."""

    rows: DataFrame = field(compare=False)
    plan: int
    size: int
    partitions: int


@lru_cache(maxsize=128)
def _probe_hot_keys(keys: _KeyColumns) -> Mapping[int, int]:
    fraction = min(1.0, max(1e-4, keys.partitions * _PROBE_BYTES / max(keys.size, 1)))
    hashes = keys.rows.sample(fraction, seed=0).select(
        F.xxhash64("*").alias("key_hash")
    )
    # The grand total has a null hash and sorts first. At most 2 * partitions keys can be hot.
    ranked = (
        hashes.rollup("key_hash")
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), "key_hash")
    )
    top = ranked.take(2 * keys.partitions + 1)
    threshold = max(top[0].rows / keys.partitions / 2, 1) if top else 1
    return {
        key.key_hash: 2 ** math.ceil(math.log2(key.rows / threshold))
        for key in top[1:]
        if key.rows > threshold
    }


def plain_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join like ``lookup`` but without skew handling, for callers that know no key is hot."""
    dim_keys = {key: f"_dimension_{key}" for key in keys}
    predicates = [F.col(key) == F.col(dim_key) for key, dim_key in dim_keys.items()]
    if condition is not None:
        predicates.append(condition)
    return facts.join(
        dimension.withColumnsRenamed(dim_keys), reduce(operator.and_, predicates), how
    ).drop(*dim_keys.values())


def _get_broadcast_threshold(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
