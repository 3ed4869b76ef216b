import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import get_query_plan, collect_row_counts
from tillhouse.llm.jobs import repeated_passages
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array
from tillhouse.llm.suffix_dedup import ShardingConfig, remove_duplicate_substrings


def reference_results(rows: list[tuple], window_size: int = 50) -> Counter:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_window, results = {}, Counter()
    for _, rank, data in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(data) - window_size + 1):
            min_rank_by_window.setdefault(data[start : start + window_size], rank)
    for doc_id, rank, data in docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_rank_by_window[data[start : start + window_size]] < rank:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[
            doc_id,
            len(data),
            tuple(match.span() for match in re.finditer(b"x+", duplicate_mask)),
            kept_bytes,
        ] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 20, b"\xff"]), max_size=30
    ).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(data).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip([len(text), *expected], expected)
    ]
    assert build_lcp_array(data, build_suffix_array(data)).tolist() == expected_lcp


def test_audit_columns_match_brute_force_reference(spark, corpus_dir):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_results(
            [(row["doc_id"], row["text"]) for row in read_sample_rows(corpus_dir)]
        )
    )
    assert collect_row_counts(repeated_passages(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    ("window", "crowd", "per_relay"),
    [(50, 20_000, 99), (50, 3, 2), (7, 5, 99), (2, 20_000, 1)],
)
def test_results_are_independent_of_sharding_and_anchor_skew(
    shuffling_spark, window, crowd, per_relay
):
    rng = random.Random(window)
    source = generate_prose(1, 300) + "ab" * 60 + "\0" * 70

    def concat_random_substrings() -> str:
        starts = rng.choices(range(len(source)), k=rng.randint(0, 5))
        return "".join(
            source[start : start + rng.randint(window - 2, 2 * window + 20)]
            for start in starts
        )

    rows = [(rng.randrange(-50, 100), concat_random_substrings()) for _ in range(150)]
    sharding = ShardingConfig(
        slab_bytes=6000, shard_bytes=500, crowd=crowd, slabs_per_relay=per_relay
    )
    result_df = remove_duplicate_substrings(
        create_documents_df(shuffling_spark, rows), window, sharding
    )
    assert collect_results(result_df) == reference_results(rows, window)


def test_ignores_windows_spanning_documents_and_repeats_within_a_document(spark):
    text = "".join(map(chr, range(40, 120)))
    rows = [
        (1, text[:40]),
        (2, text[40:]),
        (3, text + text),
        (4, text[:49]),
        (5, "é" + text[:50] + "é"),
    ]
    assert {
        row[0]: row[2]
        for row in collect_results(
            remove_duplicate_substrings(create_documents_df(spark, rows))
        )
        if row[2]
    } == {5: ((2, 52),)}


def test_identical_rows_are_processed_once_and_row_count_is_preserved(shuffling_spark):
    repeated_text = generate_prose(1, 20) + generate_prose(2, 20)
    rows = [
        (1, generate_prose(1, 20)),
        *[(2, repeated_text)] * 513,
        (2, generate_prose(3, 20)),
        (3, generate_prose(2, 20)),
        *[(None, repeated_text)] * 256,
    ]
    result_df = remove_duplicate_substrings(
        create_documents_df(shuffling_spark, rows),
        sharding=ShardingConfig(slab_bytes=50_000),
    )
    assert result_df.columns == ["doc_id", "n_bytes", "removed", "kept"]
    assert collect_results(result_df) == reference_results(rows)
    assert "partial_count" in get_query_plan(result_df)


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert collect_results(remove_duplicate_substrings(odd_docs)) == reference_results(
        make_edge_case_rows()
    )
    assert collect_results(
        remove_duplicate_substrings(odd_docs.filter("text IS NULL"))
    ) == {(1, 0, (), b""): 1, (None, 0, (), b""): 1}
    assert remove_duplicate_substrings(no_docs).isEmpty()
