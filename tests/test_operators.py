"""Tests that compare the distributed operators with pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    create_df,
    collect_row_counts,
    create_session,
)
from tillhouse.operators.baskets import Baskets
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.running import add_running_totals
from tillhouse.operators.spans import daily_balances
from tillhouse.operators.upsert import KeyedTable, sum_merge_rules, replace_merge_rules


def test_running_totals_carry_across_partitions_of_skewed_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "a", "z"]), n, rng.choice([None, -3, 5]))
        for n in range(2000)
    ]
    expected, ranks, sums = [], Counter(), {}
    for group, position, value in reversed(rows):
        ranks[group] += 1
        if value is not None:
            sums[group] = sums.get(group, 0) + value
        expected.append((group, position, value, ranks[group], sums.get(group)))

    spark_conf = {
        "spark.sql.shuffle.partitions": "9",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = create_df(
        create_session(spark, spark_conf), "team string, place int, value int", rows
    )
    totals = add_running_totals(
        df, ["team"], [F.desc("place")], {"rank": F.lit(1), "so_far": F.col("value")}
    )
    assert_same_rows(totals.collect(), expected)


def test_connected_components_map_chains_stars_and_cycles_to_min_node(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    star = [(50, leaf) for leaf in range(10, 40)]
    cycle = [(1, 2), (2, 3), (3, 1), (2, 1)]
    edges = [*pairwise(chain), *star, *cycle, (5, 5), (6, None)]
    expected = {
        **dict.fromkeys(range(101, 300), 100),
        **dict.fromkeys([*range(11, 40), 50], 10),
        2: 1,
        3: 1,
    }
    roots = find_connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert_same_rows(roots.collect(), expected.items())


def test_daily_balances_sum_intervals_covering_each_day(spark):
    rng = random.Random(0)
    days = [date(2026, 1, 1) + timedelta(n) for n in range(30)]
    endpoints = [None, *days]
    intervals = [
        (rng.choice(["a", None]), rng.choice(endpoints), rng.choice(endpoints), value)
        for value in range(1, 150)
    ]
    expected = Counter()
    for team, start, end, value in intervals:
        expected.update(
            {
                (day, team): value
                for day in days[5:25]
                if start and start <= day < (end or date.max)
            }
        )
    df = create_df(
        spark, "team string, start_day date, end_day date, value int", intervals
    )
    balances = daily_balances(df, ["team"], ["value"], days[5], days[24])
    assert_same_rows(
        balances.collect(), ((*key, value) for key, value in expected.items())
    )


def test_upsert_applies_merge_rules_and_rewrites_only_affected_key_ranges(spark, lake):
    schema = "id bigint, home int, total int, version int, note string"
    rules = sum_merge_rules("total") | replace_merge_rules(
        "old.version IS NULL OR new.version > old.version", "version", "note"
    )
    target = KeyedTable(lake.table("gold", "totals"), ["id"], rules, nullable_keys=True)
    unchanged_rows = [
        (2, 1, None, 5, "old"),
        (3, 1, 7, 5, "old"),
        *((key, 3, 1, 5, "far") for key in (*range(10, 2000), 2**63 - 1)),
    ]
    initial_rows = [(1, 1, 10, 5, "old"), (None, 2, 1, 5, ""), *unchanged_rows]
    target.upsert(create_df(spark, schema, initial_rows))
    unaffected_files = target.stored_near(
        create_df(spark, schema, unchanged_rows[-1:])
    ).inputFiles()
    changes = [
        (1, 4, 5, 6, None),
        (2, 1, None, 4, "late"),
        (None, 2, 1, 6, "new"),
        (5, 1, 2, 1, "new"),
    ]
    merged = target.upsert(create_df(spark, schema, changes)).read()
    assert_same_rows(
        merged.collect(),
        [
            (1, 4, 15, 6, None),
            (None, 2, 2, 6, "new"),
            (5, 1, 2, 1, "new"),
            *unchanged_rows,
        ],
    )
    assert unaffected_files and set(unaffected_files) < set(merged.inputFiles())


CO_OCCURRING_ITEMS = [[1, 30, 31, 32], [2, 30, 31, 32], [*range(40, 60)], [3, 40, 41]]


class TestBaskets:
    """Tests with a tile size of 3, so many baskets are tiled and the largest are handled separately."""

    @pytest.fixture(scope="class")
    @staticmethod
    def contents() -> list[list[int]]:
        rng = random.Random(0)
        sizes = [16, 15, 14, *(rng.choice([1, 2, 2, 3, 5, 8]) for _ in range(50))]
        return [
            *(sorted(rng.sample(range(24), size)) for size in sizes),
            [98],
            [99],
            [99],
            *CO_OCCURRING_ITEMS,
        ]

    @pytest.fixture(scope="class")
    @staticmethod
    def baskets(spark, contents) -> Baskets:
        rows = [
            (basket_id, item)
            for basket_id, items in enumerate(contents)
            for item in items
        ]
        lines = create_df(
            spark,
            "cart bigint, product bigint",
            [*rows, *rows[:20], (None, 1), (None, 2), (3, None)],
        )
        return Baskets(lines, "cart", "product", tile_size=3)

    def test_frequent_sets(self, baskets, contents):
        counts = Counter(
            itemset
            for items in contents
            for size in (2, 3, 4)
            for itemset in combinations(items, size)
        )
        expected = [(itemset, count) for itemset, count in counts.items() if count >= 3]
        actual = [
            (tuple(items), count)
            for items, count in baskets.frequent_sets(3, max_size=4).collect()
        ]
        assert {len(itemset) for itemset, _ in expected} == {2, 3, 4}
        assert_same_rows(actual, expected)

    def test_neighbour_counts(self, baskets, contents):
        neighbours = defaultdict(set)
        for items in contents:
            for item in items:
                neighbours[item].update(items)
        assert collect_row_counts(baskets.neighbour_counts(set_aside=2)) == Counter(
            (i, len(n) - 1) for i, n in neighbours.items()
        )

    def test_page_rank(self, baskets, contents):
        nodes = {item for items in contents for item in items}
        edges = [pair for items in contents for pair in permutations(items, 2)]
        weighted_degree = Counter(source for source, _ in edges)
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(3):
            contributions = dict.fromkeys(
                nodes,
                sum(scores[node] for node in nodes - weighted_degree.keys())
                / len(nodes),
            )
            for source, target in edges:
                contributions[target] += scores[source] / weighted_degree[source]
            scores = {
                node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
            }
        assert_same_rows(
            baskets.page_rank(3, 0.85).collect(),
            ((n, weighted_degree[n], scores[n]) for n in nodes),
        )
