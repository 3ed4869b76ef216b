"""Exact co-occurrence in baskets of any size: frequent sets, neighbour counts and PageRank.

Listing all pairs of a basket is quadratic in its size, and one basket may hold a large part of
the catalogue. So the work is arranged as follows, with no effect on any count:

* Items that are too rare to be in a result are removed first, and a set is only extended if it
  is frequent itself.
* The largest baskets are never expanded. Each item carries one bit per such basket, and a set
  is in as many of them as its items have bits in common. Fewer are set aside than a set needs
  to be frequent, so every frequent set still turns up in some other basket.
* To count neighbours, items that are in the very same baskets are expanded as one.
* Other large baskets are cut into tiles of bounded size, which spread over the cluster.
* PageRank passes scores through the baskets themselves and forms no pairs at all.
"""

from collections.abc import Sequence
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, safe_divide
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup, repeated_lookups
from tillhouse.sources.scratch import iterate_materialized, materialize, materialize_all

_MASK_BITS = 63


class Baskets:
    """The distinct items of each non-null basket in ``rows``.

    Args:
        tile_size: The number of items above which a basket counts as large.
    """

    def __init__(self, rows: DataFrame, basket: str, item: str, tile_size: int = 64):
        members = rows.select(
            F.col(basket).alias("basket"), F.col(item).alias("item")
        ).dropna()
        self._members = materialize(members.distinct())
        self._sizes = materialize(
            self._members.groupBy("basket").agg(F.count("*").alias("size"))
        )
        self._tile_size = tile_size

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self._sizes.count()

    def item_counts(self) -> DataFrame:
        """``item`` and ``basket_count``, the number of baskets that hold it."""
        return self._members.groupBy("item").agg(F.count("*").alias("basket_count"))

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Each ``item_a`` < ``item_b`` in enough baskets, with ``pair_count``, ``baskets_a`` and ``baskets_b``."""
        sets, alone = materialize_all(
            self.frequent_sets(min_baskets, max_size=2), self.item_counts()
        )
        pairs = sets.selectExpr(
            "items[0] AS item_a", "items[1] AS item_b", "basket_count AS pair_count"
        )
        with_first = lookup(pairs, alone.toDF("item_a", "baskets_a"), "item_a")
        return lookup(
            with_first, alone.toDF("item_b", "baskets_b"), "item_b", keys_from=pairs
        )

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """``items``, ascending, and ``basket_count`` of each set of 2 to ``max_size`` items in enough baskets."""
        items, members = self._set_aside_largest(min(min_baskets - 1, _MASK_BITS))
        frequent_items = items.filter(F.col("basket_count") >= min_baskets).select(
            "item", "mask"
        )
        found_in = lookup(
            members, frequent_items, "item", "inner", keys_from=self._members
        )
        levels, prefix = [], []
        for size in range(2, max_size + 1):
            # Two frequent sets of a basket that differ only in their last item make a candidate.
            candidates = _generate_item_pairs(found_in, prefix).withColumnRenamed(
                "lower_item", f"item_{size - 1}"
            )
            if size < max_size:
                candidates = materialize(candidates)
            prefix = [*prefix, f"item_{size - 1}"]
            key = [*prefix, "item"]
            counted = candidates.groupBy(*key, "mask").agg(
                (F.count("*") + F.bit_count("mask")).alias("basket_count")
            )
            frequent = counted.filter(F.col("basket_count") >= min_baskets)
            if size < max_size:
                frequent = materialize(frequent)
                found_in = materialize(
                    lookup(candidates, frequent.select(*key), key, "left_semi")
                )
            levels.append(frequent.select(F.array(*key).alias("items"), "basket_count"))
        return union_by_name(levels)

    def neighbour_counts(self, set_aside: int = 8) -> DataFrame:
        """``item`` and ``neighbour_count``, the number of other items with which it shares a basket."""
        items, members = self._set_aside_largest(set_aside)
        kinds = materialize(
            items.groupBy("kind", "mask").agg(
                F.min("item").alias("item"), F.count("*").alias("alike")
            )
        )
        marked = lookup(
            members,
            kinds.select("item", "mask", "alike"),
            "item",
            "inner",
            keys_from=self._members,
        )
        only_elsewhere = (
            _generate_item_pairs(marked, [], "alike")
            .filter(F.col("mask") == 0)
            .drop("basket", "slots")
            .distinct()
        )
        both_ways = only_elsewhere.selectExpr(
            "stack(2, item, lower_alike, lower_item, alike) AS (item, count)"
        )
        listed = both_ways.groupBy("item").agg(F.sum("count").alias("count"))
        per_kind = kinds.join(listed, "item", "left").select("kind", "alike", "count")

        # Items with equal bits have the same neighbours in the baskets set aside: 2 ** set_aside cases at most.
        classes = dict(
            items.filter(F.col("mask") != 0).groupBy("mask").count().collect()
        )
        reach = {
            mask: sum(n for other, n in classes.items() if other & mask) - 1
            for mask in classes
        }
        reached = F.create_map(
            *(
                F.lit(n).cast("bigint")
                for entry in {0: 0, **reach}.items()
                for n in entry
            )
        )
        of_own_kind = F.when(F.col("mask") == 0, F.col("alike") - 1).otherwise(0)
        neighbours = coalesce_zero("count") + reached[F.col("mask")] + of_own_kind
        return lookup(items, per_kind, "kind").select(
            "item", neighbours.alias("neighbour_count")
        )

    def page_rank(self, steps: int, damping: float) -> DataFrame:
        """``item``, ``strength`` and ``score`` in the graph whose weights are the baskets two items share.

        An item sends the same amount to every other member of each of its baskets. What it
        receives from a basket is therefore the basket's total less its own contribution.
        """
        shared = materialize(
            lookup(
                self._members, self._sizes.filter(F.col("size") > 1), "basket", "inner"
            )
        )
        links = shared.groupBy("item").agg(
            F.count("*").alias("baskets"), F.sum(F.col("size") - 1).alias("strength")
        )
        nodes = materialize(
            self.item_counts().select("item").join(links, "item", "left").fillna(0)
        )
        node_count, idle_count = nodes.agg(
            F.count("*"), F.count_if(F.col("strength") == 0)
        ).first()

        # The score of an item without inflow. Items without neighbours all have it, so their sum needs no job.
        floor = 1 / max(node_count, 1)
        sent = safe_divide("score", "strength")

        def step(scores: DataFrame) -> DataFrame:
            nonlocal floor
            floor = (1 - damping + damping * idle_count * floor) / max(node_count, 1)
            given = by_item(scores.select("item", sent.alias("sent")))
            pools = given.groupBy("basket").agg(F.sum("sent").alias("pool"))
            drawn = by_basket(pools).groupBy("item").agg(F.sum("pool").alias("drawn"))
            inflow = coalesce_zero(F.col("drawn") - F.col("baskets") * sent, "double")
            return (
                scores.join(drawn, "item", "left")
                .withColumn("score", floor + damping * inflow)
                .drop("drawn")
            )

        with repeated_lookups(shared, "item") as by_item, repeated_lookups(
            shared, "basket"
        ) as by_basket:
            scores = next(
                islice(
                    iterate_materialized(nodes.withColumn("score", F.lit(floor)), step),
                    steps,
                    None,
                )
            )
        return scores.select("item", "strength", "score")

    def _set_aside_largest(self, at_most: int) -> tuple[DataFrame, DataFrame]:
        """Each item's ``basket_count``, ``mask`` and ``kind``, and the other baskets' members with their ``slots``.

        Items are of one kind, a 128-bit hash, if they are in the very same baskets.
        """
        large = self._sizes.filter(F.col("size") > self._tile_size)
        largest = [
            row.basket for row in large.orderBy(F.desc("size"), "basket").take(at_most)
        ]
        bit = F.coalesce(
            *(
                F.when(F.col("basket") == basket, 1 << i)
                for i, basket in enumerate(largest)
            ),
            F.lit(0),
        )
        kind = F.array(
            *(F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (0, 1))
        )
        items = self._members.groupBy("item").agg(
            F.count("*").alias("basket_count"),
            F.bit_or(bit.cast("bigint")).alias("mask"),
            kind.alias("kind"),
        )
        slots = large.select(
            "basket", F.ceil(F.col("size") / self._tile_size).cast("int").alias("slots")
        )
        items, slots = materialize_all(items, slots)
        return items, lookup(
            self._members.filter(~F.col("basket").isin(largest)), slots, "basket"
        ).fillna({"slots": 1})


def _generate_item_pairs(
    members: DataFrame, prefix: Sequence[str], *carried: str
) -> DataFrame:
    """Each ``lower_item`` and ``item`` that share a basket and a prefix, with the bits they have in common.

    A basket's items are hashed into its slots, and each two slots meet in one tile. The ``carried``
    columns of both items come along, those of the lower one as ``lower_<name>``.
    """
    own_slot = F.pmod(F.xxhash64("item"), "slots").cast("int")
    each_slot = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    lower = members.select(
        "basket",
        *prefix,
        own_slot.alias("row"),
        each_slot.alias("column"),
        *(F.col(name).alias(f"lower_{name}") for name in ("item", "mask", *carried)),
    )
    upper = members.select("*", each_slot.alias("row"), own_slot.alias("column"))
    met = lower.join(upper, ["basket", *prefix, "row", "column"]).filter(
        F.col("lower_item") < F.col("item")
    )
    common_bits = F.col("lower_mask").bitwiseAND(F.col("mask"))
    both = [f"{side}{name}" for name in ("item", *carried) for side in ("lower_", "")]
    return met.select("basket", "slots", *prefix, *both, common_bits.alias("mask"))
