"""Approximate reports based on sketches and samples, for cases where a known error is acceptable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import safe_divide
from tillhouse.operators.frames import literal_columns, union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.plans.retail import open_retail
from tillhouse.sources.lake import Lake
from tillhouse.sources.schemas import FOREIGN_KEYS
from tillhouse.sources.scratch import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers: at most 8 KB per sketch, with a standard error of 0.8 %.
_SKETCH_BITS = 14
# Spark's quantile summary uses doubles, which preserve amounts with four decimal places up to this limit.
_DOUBLE_PRECISION_LIMIT = 10**11
# This many counters per potential heavy hitter keeps the sketch's error below 15 % of the share threshold.
_COUNTERS_PER_HEAVY_KEY = 20
_MAX_COUNTERS = 1_000_000
_SUMMARY_SHARDS = 64
_SAMPLE_BUCKET_BITS = 12


def approx_distinct_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers by region and month, with subtotals merged from stored HyperLogLog sketches.

    Distinct counts are not additive, but sketches are mergeable, so subtotals do not rescan the orders.
    Orders without a customer or a date are excluded.
    """
    sketches = (
        open_retail(spark, data_dir)
        .orders("customer_id", "region", "order_date")
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("region", truncate_to_month("order_date").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
    )
    stored_sketches = (
        Lake(spark, output).table("gold", "buyer_sketches").overwrite(sketches).read()
    )
    level = F.lit(["region_month", "region", "month", "total"])[F.grouping_id()]
    estimates = stored_sketches.cube("region", "order_month").agg(
        level.alias("level"),
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
    )
    return estimates.select(
        "level", "region", "order_month", "order_count", "approx_customers"
    )


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate order value percentiles by region and channel, within a rank error of 1 / accuracy.

    Orders without a valid line have no meaningful value and are excluded. Each estimate is an actual
    order value; the count, minimum and maximum are exact.

    Spark's quantile summary uses doubles, which lose precision for amounts of 10 ** 11 or more. If any estimate
    is that large, a second pass maps each one back to its exact order value. The ranks are unchanged.
    """
    group_cols = ["region", "order_channel"]
    order_value = F.col("order_net_amount")
    orders = open_retail(spark, data_dir).orders(
        *group_cols, "valid_item_count", "order_net_amount"
    )
    orders = orders.filter(F.col("valid_item_count") > 0)
    estimates = F.percentile_approx(order_value, list(QUANTILES.values()), accuracy)
    summary = materialize(
        orders.groupBy(*group_cols).agg(
            F.count("*").alias("order_count"),
            F.min(order_value).alias("min_value"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(order_value).alias("max_value"),
        )
    )
    if summary.filter(
        F.greatest(*map(F.abs, QUANTILES)) >= _DOUBLE_PRECISION_LIMIT
    ).isEmpty():
        return summary
    # Estimates may have lost precision, so replace each with the nearest actual order value.
    join_key = F.struct(*group_cols).alias("group")
    with_estimates = lookup(
        orders.select(join_key, order_value),
        summary.select(join_key, "*"),
        "group",
        "inner",
    )
    nearest_values = (
        F.min_by(order_value, F.abs(order_value - F.col(name))).alias(name)
        for name in QUANTILES
    )
    return (
        with_estimates.groupBy(*summary.drop(*QUANTILES).columns)
        .agg(*nearest_values)
        .select(*summary.columns)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters in each foreign key column, such as customers, stores, products and placeholder ids.

    The number of counters in each shard's sketch depends on ``share``, not on key cardinality. Filtering
    at 75 % of ``share`` returns every key at or above ``share``, and none below half of it. Raises
    ``ValueError`` if ``share`` exceeds 1 or is too small for Spark's maximum sketch size.
    """
    if not _COUNTERS_PER_HEAVY_KEY / _MAX_COUNTERS <= share <= 1:
        raise ValueError(
            f"share must lie between {_COUNTERS_PER_HEAVY_KEY / _MAX_COUNTERS} and 1"
        )
    num_counters = round(_COUNTERS_PER_HEAVY_KEY / share)
    retail = open_retail(spark, data_dir)
    group_cols = ["table_name", "column_name"]
    keys = union_by_name(
        retail.raw(child).select(
            *literal_columns(table_name=child.name, column_name=parent.key),
            F.col(parent.key).alias("key"),
        )
        for child, parent in FOREIGN_KEYS
    ).dropna()
    shard_summaries = (
        keys.withColumn("shard", F.spark_partition_id() % _SUMMARY_SHARDS)
        .groupBy(*group_cols, "shard")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k(key, {num_counters}, {num_counters})").alias(
                "counters"
            ),
        )
    )
    return (
        shard_summaries.withColumn(
            "filled_rows", F.sum("rows").over(Window.partitionBy(*group_cols))
        )
        .select(*group_cols, "filled_rows", F.inline("counters"))
        .groupBy(*group_cols, F.col("item").alias("key_value"), "filled_rows")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= F.col("filled_rows") * share * 0.75)
    )


def audit_sample_orders(
    spark: SparkSession, data_dir: str, one_in: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of one in ``one_in`` orders, stratified by region and status, with weights.

    The orders with the lowest seeded hashes of their ids are selected from each stratum. Hashes are counted
    per bucket first, so only buckets that contribute to the sample are ranked, each independently.
    """
    retail = open_retail(spark, data_dir)
    order_hash = F.xxhash64(F.lit(seed), "order_id")
    bucket = F.struct(
        "region",
        "status",
        F.shiftright(order_hash, 64 - _SAMPLE_BUCKET_BITS).alias("number"),
    )
    stratum_window = Window.partitionBy("bucket.region", "bucket.status")
    stratum_size = F.sum("count").over(stratum_window)
    selected_buckets = materialize(
        retail.orders("region", "status")
        .groupBy(bucket.alias("bucket"))
        .count()
        .withColumns(
            {
                "stratum_size": stratum_size,
                "quota": F.ceil(stratum_size / one_in),
                "drawn_before": F.sum("count").over(
                    stratum_window.orderBy("bucket.number")
                )
                - F.col("count"),
            }
        )
        .filter(F.col("drawn_before") < F.col("quota"))
    )
    orders = retail.orders("region", "status", "order_net_amount")
    rank_in_stratum = F.col("drawn_before") + F.row_number().over(
        Window.partitionBy("bucket").orderBy(order_hash, "order_id")
    )
    return (
        lookup(orders.withColumn("bucket", bucket), selected_buckets, "bucket", "inner")
        .withColumn("place", rank_in_stratum)
        .filter(F.col("place") <= F.col("quota"))
        .select(
            *orders.columns,
            "stratum_size",
            safe_divide("stratum_size", "quota").alias("sample_weight"),
        )
    )
