import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    get_query_plan,
    collect_row_counts,
    create_session,
)
from tillhouse.operators.flags import flag_orphans
from tillhouse.operators.lookup import flag_bloom_matches, find_hot_keys, lookup

ROWS = 12_000


@pytest.fixture(scope="module")
def wide_spark(spark):
    """Return a session with 16 shuffle partitions and AQE coalescing disabled so that skew can be measured."""
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session(spark, {**NO_BROADCAST, **settings})


def create_skewed_tables(spark, num_partitions=16):
    """Return a skewed fact table (one third key 7, one third null keys) and a dimension containing the odd keys."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    facts = spark.range(0, ROWS, numPartitions=num_partitions).withColumn("key", key)
    return facts, spark.range(1, ROWS, 2).select(
        F.col("id").cast("int").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(wide_spark, how):
    facts, dimension = create_skewed_tables(wide_spark)
    joined = lookup(facts, dimension, "key", how)
    assert collect_row_counts(joined) == collect_row_counts(
        facts.join(dimension, "key", how), *joined.columns
    )


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_salting_spreads_hot_keys_across_partitions(wide_spark, input_partitions):
    def get_max_partition_fraction(df) -> float:
        return (
            max(collect_row_counts(df.select(F.spark_partition_id())).values()) / ROWS
        )

    facts, dimension = create_skewed_tables(wide_spark, input_partitions)
    assert get_max_partition_fraction(facts.join(dimension, "key", "left")) > 1 / 3
    assert get_max_partition_fraction(lookup(facts, dimension, "key")) < 1 / 6


def test_only_hot_keys_are_salted(wide_spark):
    facts, dimension = create_skewed_tables(wide_spark)
    assert len(find_hot_keys(facts, ["key"])) == 2
    assert (
        find_hot_keys(dimension, ["key"])
        == find_hot_keys(facts.limit(0), ["key"])
        == {}
    )


def test_salt_count_is_proportional_to_key_frequency(wide_spark):
    key = (
        F.when(F.col("id") % 2 == 0, -1)
        .when(F.col("id") % 16 == 1, -2)
        .otherwise(F.col("id"))
    )
    assert sorted(
        find_hot_keys(wide_spark.range(ROWS).withColumn("key", key), ["key"]).values()
    ) == [2, 16]


def test_hot_key_detection_is_cached(wide_spark, tmp_path):
    create_skewed_tables(wide_spark)[0].write.parquet(path := str(tmp_path / "facts"))
    assert find_hot_keys(wide_spark.read.parquet(path), ["key"]) is find_hot_keys(
        wide_spark.read.parquet(path), ["key"]
    )


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("1m", True), ("1kb", False), ("-1", False)]
)
def test_dimension_is_broadcast_only_within_threshold(spark, threshold, is_broadcast):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    assert (
        "BroadcastHashJoin"
        in get_query_plan(lookup(*create_skewed_tables(session), "key"))
    ) == is_broadcast


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_fact_table_prefilters_large_dimension_before_shuffle(spark, how):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"})
    facts, (_, dimension) = session.range(20).selectExpr(
        "id", "nullif(id % 7, 0) AS key"
    ), create_skewed_tables(session)
    joined = lookup(facts, dimension, "key", how)
    assert re.search("BroadcastHashJoin .*LeftSemi", get_query_plan(joined))
    assert collect_row_counts(joined) == collect_row_counts(
        facts.join(dimension, "key", how), *joined.columns
    )


def test_flag_orphans_avoids_shuffle_with_few_orphans_and_large_parent_table(spark):
    session = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"})
    facts, _ = create_skewed_tables(session)
    parents = session.range(30, ROWS).toDF("key")
    flagged = flag_orphans(facts, parents, "key", "is_orphan")
    assert "Exchange hashpartitioning" not in get_query_plan(flagged)
    assert collect_row_counts(flagged) == collect_row_counts(
        facts.withColumn("is_orphan", F.expr("(key >= 30) IS NOT TRUE"))
    )


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_saturated_bloom_filter_has_no_false_negatives_across_key_types(
    wide_spark, monkeypatch, key_type
):
    monkeypatch.setattr("tillhouse.operators.lookup._FILTER_WORDS", 64)
    facts, dimension = create_skewed_tables(wide_spark)
    dimension_keys = dimension.select(F.col("key").cast(key_type))
    bloom_flagged = flag_bloom_matches(facts, dimension_keys, ["key"], "candidate")
    assert collect_row_counts(bloom_flagged.drop("candidate")) == collect_row_counts(
        facts
    )
    assert set(
        collect_row_counts(bloom_flagged.filter("key % 2 = 1"), "candidate")
    ) == {(True,)}
    flagged = flag_orphans(facts, dimension_keys, "key", "is_orphan")
    assert collect_row_counts(flagged) == collect_row_counts(
        facts.withColumn("is_orphan", F.expr("(key % 2 = 1) IS NOT TRUE"))
    )


def test_flag_orphans_handles_orphan_set_too_large_to_broadcast(wide_spark):
    facts, dimension = create_skewed_tables(wide_spark)
    flagged = flag_orphans(facts, dimension.select("key"), "key", "is_orphan")
    assert collect_row_counts(flagged) == collect_row_counts(
        facts.withColumn("is_orphan", F.expr("(key % 2 = 1) IS NOT TRUE"))
    )
