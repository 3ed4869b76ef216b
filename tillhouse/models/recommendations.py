"""Product recommendations based on association rules and popularity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import coalesce_zero, safe_divide, total
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.plans.retail import open_retail
from tillhouse.session import run_concurrently, get_shuffle_partitions
from tillhouse.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS
from tillhouse.sources.scratch import materialize, materialize_all

# Added to a rule's basket count and a customer's product count to shrink low-support estimates toward zero.
_SHRINKAGE = 5
# Target number of candidates per tile (a salted bucket of one product's buyers).
_TILE_CANDIDATES = 100_000
# Target number of candidates per task, and of purchased products per slice (a salted bucket of one customer).
_TASK_CANDIDATES, _SLICE_PRODUCTS = 500_000, 256
# Score the remaining customers exhaustively once their candidates fit within this budget per purchase.
_CANDIDATES_PER_PURCHASE = 8
_DEPTH_GROWTH_FACTOR = 5
# Upper bound on the floating-point error from adding two doubles.
_ROUNDING_TOLERANCE = 1e-12


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2026, 6, 1),
    list_length: int = 10,
) -> DataFrame:
    """Recommend products each customer has not bought, based on all purchases before ``train_before``."""
    retail = open_retail(spark, data_dir)
    prior_orders = retail.orders("customer_id", "order_date").filter(
        truncate_to_day("order_date") < train_before
    )
    orders = lookup(
        prior_orders,
        retail.keys(CUSTOMERS),
        "customer_id",
        "left_semi",
        keys_from=retail.bronze(ORDERS),
    )
    purchases = lookup(
        retail.lines(),
        orders,
        "order_id",
        "inner",
        keys_from=retail.bronze(ORDER_ITEMS),
    )
    purchases = materialize(purchases.select("customer_id", "order_id", "product_id"))
    return recommend(purchases, list_length)


def recommend(purchases: DataFrame, list_length: int) -> DataFrame:
    """Return the top ``list_length`` unpurchased products for each customer.

    A product's score is its share of all purchases plus the mean gain of the rules linking the
    customer's purchased products to it. Popular products have both many buyers and many rules, so
    joining every rule to every buyer would be quadratic. As in the threshold algorithm (Fagin, Lotem
    and Naor, 2001), only each product's top rules are joined, which bounds the contribution of the rest.
    The remaining rules are looked up only for products that can still reach the top k. Customers with
    too many such products are retried at a greater depth, so all rankings and scores are exact.
    """
    spark = purchases.sparkSession
    (owned, popularity), rules = run_concurrently(
        spark,
        [
            lambda: _build_ownership_and_popularity(purchases),
            lambda: _mine_association_rules(purchases),
        ],
    )
    rules = materialize(
        lookup(
            rules, popularity.withColumnRenamed("product_id", "leads_to"), "leads_to"
        ).drop("rank")
    )
    candidate_budget = _CANDIDATES_PER_PURCHASE * owned.count()
    depth = 2 * list_length + 1
    results = []
    while True:
        total_candidates, candidates_at_depth = _count_candidates(owned, rules, depth)
        if total_candidates <= max(candidate_budget, candidates_at_depth):
            results.append(
                _best(
                    _scores(owned, popularity, rules, list_length, total_candidates),
                    list_length,
                )
            )
            return _best(union_by_name(results), list_length).select(
                "customer_id", "list_position", "product_id", "score"
            )
        resolved, owned = _settle(
            owned, popularity, rules, list_length, depth, candidates_at_depth
        )
        results.append(resolved)
        depth *= _DEPTH_GROWTH_FACTOR


def _build_ownership_and_popularity(purchases: DataFrame) -> list[DataFrame]:
    """Return distinct customer-product pairs with ``owned_count``, and product ``rank`` and ``share`` by buyers."""
    owned = materialize(purchases.select("customer_id", "product_id").distinct())
    owned_counts, buyer_counts = materialize_all(
        owned.groupBy("customer_id").agg(F.count("*").alias("owned_count")),
        owned.groupBy("product_id").count(),
    )
    ranked = add_running_totals(
        buyer_counts, [], [F.desc("count"), "product_id"], {"rank": F.lit(1)}
    )
    popularity = ranked.select(
        "product_id", "rank", safe_divide("count", F.lit(owned.count())).alias("share")
    )
    return materialize_all(lookup(owned, owned_counts, "customer_id"), popularity)


def _mine_association_rules(purchases: DataFrame) -> DataFrame:
    """Mine ``product_id`` -> ``leads_to`` rules with positive ``gain`` (confidence minus consequent support)."""
    baskets = Baskets(purchases, "order_id", "product_id")
    # Any two products can co-occur once by chance, so the first co-occurrence contributes no gain.
    directed_pairs = baskets.frequent_pairs(min_baskets=2).selectExpr(
        "pair_count",
        "stack(2, item_a, item_b, baskets_a, baskets_b, item_b, item_a, baskets_b, baskets_a)"
        " AS (product_id, leads_to, source_baskets, target_baskets)",
    )
    confidence = (F.col("pair_count") - 1) / (F.col("source_baskets") + _SHRINKAGE)
    gain = confidence - safe_divide("target_baskets", F.lit(baskets.count))
    return materialize(
        directed_pairs.select("product_id", "leads_to", gain.alias("gain")).filter(
            F.col("gain") > 0
        )
    )


def _count_candidates(
    owned: DataFrame, rules: DataFrame, depth: int
) -> tuple[int, int]:
    """Count the candidate rows ``owned`` generates with all rules, and with at most ``depth`` rules per product."""
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    counts = buyer_counts.join(
        rules.groupBy("product_id").count(), "product_id", "left"
    ).fillna(0)
    rule_counts = F.col("count"), F.least("count", F.lit(depth))
    return counts.agg(
        *(total(F.col("buyers") * (count + 1)) for count in rule_counts)
    ).first()


def _settle(
    owned: DataFrame,
    popularity: DataFrame,
    rules: DataFrame,
    list_length: int,
    depth: int,
    candidate_count: int,
) -> list[DataFrame]:
    """Return exact recommendations for customers resolved at ``depth``, and the ``owned`` rows of the rest."""
    rule_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("gain"), "leads_to")
    )
    ranked_rules = materialize(
        rules.withColumn("place", rule_rank).filter(F.col("place") <= depth + 1)
    )
    top_rules = ranked_rules.filter(F.col("place") <= depth).drop("place")
    next_rules = ranked_rules.filter(F.col("place") > depth).select(
        "product_id", _rule_order().alias("next_rule")
    )
    pending = materialize(lookup(owned, next_rules, "product_id", "inner"))
    bounds = pending.groupBy("customer_id").agg(
        F.sum(_gain_contribution(-F.col("next_rule.loss"))).alias("slack")
    )

    customer_window = Window.partitionBy("customer_id").orderBy("list_position")
    kth_score = F.nth_value("score", max(list_length, 1)).over(customer_window)
    can_reach_top_k = (F.col("slack") > 0) & (
        F.col("score") + F.col("slack") + _ROUNDING_TOLERANCE >= kth_score
    )
    candidates = materialize(
        _best(_scores(owned, popularity, top_rules, depth, candidate_count), depth)
        .join(bounds, "customer_id", "left")
        .withColumn(
            "contends", (F.col("list_position") <= list_length) | can_reach_top_k
        )
        .filter("contends")
        .select("customer_id", "list_position", "product_id", "share", "gain")
    )
    # If the product ranked at ``depth`` cannot reach the top k, no lower-ranked product can either.
    unresolved = materialize(
        candidates.filter(F.col("list_position") == depth).select("customer_id")
    )
    exact_scores = _apply_remaining_rules(
        lookup(candidates, unresolved, "customer_id", "left_anti"), pending, rules
    )
    recommendations = _best(exact_scores, list_length).select(
        "customer_id", "product_id", "score"
    )
    return materialize_all(
        recommendations, lookup(owned, unresolved, "customer_id", "left_semi")
    )


def _scores(
    owned: DataFrame,
    popularity: DataFrame,
    rules: DataFrame,
    length: int,
    candidate_count: int,
) -> DataFrame:
    """Use ``rules`` to score a set of unpurchased products that includes each customer's top ``length``.

    A product with no matching rule can only qualify by being among the most popular unpurchased products.
    """
    gain = _gain_contribution(F.col("gain")).alias("gain")
    rule_matches = _join_in_tiles(owned, rules).select(
        "customer_id",
        "owned_count",
        F.col("leads_to").alias("product_id"),
        "share",
        gain,
    )
    candidates = union_by_name(
        [
            _get_popular_candidates(owned, popularity, length),
            rule_matches,
            owned.withColumn("is_owned", F.lit(True)),
        ]
    )
    # Most customers are ranked in one task. Salting spreads those with many products across several.
    salt = F.pmod(
        F.xxhash64("product_id"), F.ceil(F.col("owned_count") / _SLICE_PRODUCTS)
    )
    num_partitions = max(
        owned.sparkSession.sparkContext.defaultParallelism,
        candidate_count // _TASK_CANDIDATES,
    )
    return (
        candidates.withColumn("slice", salt)
        .repartition(num_partitions, "customer_id", "slice")
        .groupBy("customer_id", "slice", "product_id")
        .agg(*_score_components(), F.max("is_owned").alias("is_owned"))
        .filter(F.isnull("is_owned"))
    )


def _get_popular_candidates(
    owned: DataFrame, popularity: DataFrame, length: int
) -> DataFrame:
    """Return enough of the most popular products per customer to include ``length`` unpurchased ones."""
    customers = owned.select("customer_id", "owned_count").distinct()
    ranks = customers.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("owned_count") + length))
    )
    return lookup(ranks, popularity, "rank", "inner").drop("rank")


def _apply_remaining_rules(
    candidates: DataFrame, pending: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add the gains of unapplied rules (each product's ``next_rule`` onward) to the candidate scores."""
    targets = candidates.select("customer_id", F.col("product_id").alias("leads_to"))
    pairs = lookup(pending, targets, "customer_id", "inner")
    matches = lookup(
        pairs,
        rules,
        ["product_id", "leads_to"],
        "inner",
        condition=_rule_order() >= F.col("next_rule"),
    )
    gain = _gain_contribution(F.col("gain")).alias("gain")
    remaining_gains = matches.select(
        "customer_id", F.col("leads_to").alias("product_id"), gain
    )
    return (
        union_by_name([candidates, remaining_gains])
        .groupBy("customer_id", "product_id")
        .agg(*_score_components())
    )


def _best(scores: DataFrame, length: int) -> DataFrame:
    """Return each customer's top ``length`` rows by score, with the rank in ``list_position``."""
    # Spark also applies the rank limit before the shuffle, so no task receives all of a customer's candidates.
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return scores.withColumn("list_position", position).filter(
        F.col("list_position") <= length
    )


def _rule_order() -> Column:
    """Return a sort key that orders a product's rules by descending gain."""
    return F.struct((-F.col("gain")).alias("loss"), "leads_to")


def _gain_contribution(gain: Column) -> Column:
    # Sum gains as decimals so that ties do not depend on row order.
    return (gain / (F.col("owned_count") + _SHRINKAGE)).cast("decimal(8,8)")


def _score_components() -> list[Column]:
    share, gain = F.max("share"), F.sum("gain")
    return [
        share.alias("share"),
        gain.alias("gain"),
        (share + coalesce_zero(gain, "double")).alias("score"),
    ]


def _join_in_tiles(owned: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each product's buyers to its rules, salting the join key to balance output rows across tasks."""
    buyer_counts = owned.groupBy("product_id").agg(F.count("*").alias("buyers"))
    counts = rules.groupBy("product_id").count().join(buyer_counts, "product_id")
    num_tiles = F.least(
        "buyers", F.ceil(F.col("buyers") * F.col("count") / _TILE_CANDIDATES)
    )
    tiles = materialize(counts.select("product_id", num_tiles.alias("tiles")))
    join_keys = ["product_id", "tile"]
    num_partitions = get_shuffle_partitions(owned.sparkSession)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        # Without an explicit partition count, Spark would coalesce these small inputs into one task.
        return (
            lookup(df, tiles, "product_id", "inner")
            .withColumn("tile", salt)
            .repartition(num_partitions, *join_keys)
        )

    salt = F.pmod(F.xxhash64("customer_id"), "tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (
        salt_and_repartition(owned, salt)
        .join(salt_and_repartition(rules, all_salts), join_keys)
        .drop("tiles")
    )
