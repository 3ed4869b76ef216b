import math
import random
import re
import string
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpora import (
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import create_df, get_query_plan, collect_row_counts
from tillhouse.llm.jobs import near_duplicates
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tillhouse.sources.scratch import materialize


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def reference_components(fingerprints, max_distance: int = 3) -> dict:
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def test_components_match_brute_force_pairwise_comparison(spark, corpus_dir, tmp_path):
    texts = [row["text"] for row in read_sample_rows(corpus_dir)]
    texts += [
        f"{text} more{' and more' * repeats}"
        for text in texts[:40]
        for repeats in range(3)
    ]
    create_numbered_documents(spark, texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    components = reference_components(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[value]
            ),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert any(len(component) > 1 for component in components.values())
    assert collect_row_counts(
        near_duplicates(spark, str(tmp_path)), "doc_id", "fingerprint", "component_id"
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(0, 512), (1, 512), (2, 8), (3, 512), (3, 8), (4, 100)]
)
def test_edges_preserve_connectivity_for_chains_and_skewed_segments(
    shuffling_spark, distance, crowd
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 0x0123456789ABCDEF]
    for i in range(600):
        flipped_bits = rng.sample(
            range(64 if i % 2 else 20), rng.randint(1, distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = [value - (value >> 63 << 64) for value in fingerprints]
    edges = find_near_duplicate_edges(
        create_df(shuffling_spark, "fingerprint bigint", zip(signed_fingerprints)),
        distance,
        crowd,
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == reference_components(signed_fingerprints, distance)


def test_dense_component_is_connected_by_sparse_edge_set(spark):
    num_nodes = 2**11
    degree = sum(math.comb(11, distance) for distance in (1, 2, 3))
    edges = (
        find_near_duplicate_edges(spark.range(num_nodes).toDF("fingerprint"))
        .distinct()
        .collect()
    )
    assert len(set(find_connected_components(range(num_nodes), edges).values())) == 1
    assert len(edges) < 10 * num_nodes < num_nodes * degree / 20


def test_edge_case_rows_are_fingerprinted_and_deduplicated(odd_docs):
    rows = find_near_duplicates(odd_docs).collect()
    assert Counter(row.fingerprint % 2**64 for row in rows) == Counter(
        plain_fingerprint(row[1]) for row in make_edge_case_rows()
    )
    assert {
        (row.component_id, row.component_size) for row in rows if row.fingerprint == 0
    } == {(1, 4)}
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 5, 5, None, -6, 7, 8, 2**40]
    )
    assert deduplicated_df.columns == odd_docs.columns


def test_drops_near_duplicate_and_keeps_distinct_documents(spark, no_docs):
    text = generate_prose(1, words=3000)
    deduplicated_df = drop_near_duplicates(
        create_numbered_documents(
            spark, [text, text + " End.", generate_prose(2, words=3000)]
        )
    )
    assert collect_row_counts(deduplicated_df, "doc_id") == {(0,): 1, (2,): 1}
    assert drop_near_duplicates(no_docs).isEmpty()


def test_segment_variants_are_never_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(
        "tillhouse.llm.simhash.materialize", capture_plan_and_materialize
    )
    find_near_duplicate_edges(spark.range(100).toDF("fingerprint"))
    assert re.findall(r"(\w+Join) .*variant", "".join(plans)) == ["SortMergeJoin"]


def test_only_skewed_segment_values_are_broadcast(spark):
    plan = get_query_plan(
        find_near_duplicate_edges(spark.range(100).toDF("fingerprint"), crowd=50)
    )
    assert set(re.findall(r"BroadcastHashJoin .*, (\w+), Build", plan)) == {"LeftAnti"}
    assert "GreaterThan(members,50)" in plan
