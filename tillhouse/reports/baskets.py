"""Market basket analysis. A basket is the set of products on the valid lines of one order id."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import safe_divide
from tillhouse.operators.baskets import Baskets
from tillhouse.plans.retail import open_retail
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Return frequently co-purchased product pairs with their support, confidence and lift.

    Support is the pair's share of all baskets, and confidence is its share of the baskets containing the
    antecedent product. A lift above 1 means the products co-occur more often than expected if independent.
    """
    baskets = _load_baskets(spark, data_dir)
    return baskets.frequent_pairs(min_baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "pair_count",
        safe_divide("pair_count", F.lit(baskets.count)).alias("support"),
        safe_divide("pair_count", "baskets_a").alias("confidence_a_to_b"),
        safe_divide("pair_count", "baskets_b").alias("confidence_b_to_a"),
        (
            safe_divide("pair_count", "baskets_a")
            * safe_divide(F.lit(baskets.count), "baskets_b")
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 20, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    Returns one row per itemset of up to ``max_size`` products that occurs in at least ``min_baskets`` baskets,
    with product ids in ascending order. The counts are exact.
    """
    baskets = _load_baskets(spark, data_dir)
    return baskets.frequent_sets(min_baskets, max_size).select(
        *(
            F.get("items", index).alias(f"product_{index + 1}")
            for index in range(max_size)
        ),
        F.size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", F.lit(baskets.count)).alias("support"),
    )


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph using weighted PageRank.

    An edge's weight is the number of baskets containing both products. The scores sum to 1, and a
    high score indicates a product that is bought with many other central products.
    """
    baskets = _load_baskets(spark, data_dir)
    neighbour_counts, scores = run_concurrently(
        spark,
        [
            lambda: materialize(baskets.neighbour_counts()),
            partial(baskets.page_rank, iterations, damping),
        ],
    )
    return neighbour_counts.join(scores, "item").withColumnRenamed("item", "product_id")


def _load_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return Baskets(open_retail(spark, data_dir).lines(), "order_id", "product_id")
