from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df
from tests.support import collect_row_counts
from tillhouse.llm.mixing import MixTarget, fit_exponent, mix_sources

SIZES = np.array([9000, 800, 200])
ONE_EACH = np.ones(3)
ROWS = [
    (
        doc_id,
        "word " * (1 + doc_id % 19),
        "en",
        "huge" if doc_id < 900 else "small" if doc_id < 980 else None,
    )
    for doc_id in range(1000)
]


def compute_expected_weights(target: MixTarget) -> np.ndarray:
    raw_weights = SIZES ** fit_exponent(SIZES, ONE_EACH, target)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = compute_expected_weights(MixTarget(entropy=0.8, max_epochs=100))
    assert -(uncapped_weights * np.log(uncapped_weights)).sum() == pytest.approx(
        0.8 * np.log(3)
    )
    assert (
        compute_expected_weights(MixTarget(entropy=0.8, max_epochs=3))
        * SIZES.sum()
        / SIZES
    ).max() == pytest.approx(3)
    assert compute_expected_weights(
        MixTarget(entropy=1, max_epochs=100)
    ) == pytest.approx(ONE_EACH / 3)
    assert fit_exponent(SIZES, ONE_EACH, MixTarget(entropy=0.1)) == 1


def test_rejects_infeasible_target():
    with pytest.raises(ValueError):
        MixTarget(budget=3, max_epochs=2)


@pytest.mark.parametrize("budget", [0.3, 1.5])
def test_each_source_meets_token_budget_and_samples_documents_evenly(
    shuffling_spark, budget
):
    target = MixTarget(entropy=0.9, max_epochs=4, budget=budget, block_tokens=200)
    mixture = mix_sources(create_documents_df(shuffling_spark, ROWS), target).collect()
    total_tokens = sum(len(row[1].split()) for row in ROWS)
    assert sum(
        {row.document.source: row.weight for row in mixture}.values()
    ) == pytest.approx(1)
    for source in ("huge", "small", None):
        source_rows = [row for row in mixture if row.document.source == source]
        counts_by_id = Counter(row.document.doc_id for row in source_rows)
        counts = [counts_by_id[row[0]] for row in ROWS if row[3] == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            source_rows[0].weight * budget * total_tokens, abs=10
        )
        assert sum(
            row.n_tokens for row in source_rows if row.position < 0.5
        ) == pytest.approx(source_rows[0].weight * budget * total_tokens / 2, abs=10)
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4


def test_mixture_is_deterministic_per_seed_and_reshuffled_each_epoch(spark):
    def collect_mixture(docs, seed: int):
        target = MixTarget(entropy=0, budget=2, block_tokens=200, seed=seed)
        return collect_row_counts(
            mix_sources(docs, target), "position", "epoch", "document.doc_id"
        )

    docs = create_documents_df(spark, ROWS[:300])
    baseline = collect_mixture(docs, seed=1)
    assert (
        baseline
        == collect_mixture(docs.repartition(5), seed=1)
        != collect_mixture(docs, seed=2)
    )
    first_epoch_ids, second_epoch_ids = (
        [doc_id for _, epoch, doc_id in sorted(baseline) if epoch == i] for i in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and sorted(first_epoch_ids) == sorted(
        second_epoch_ids
    ) == list(range(300))


def test_spreads_heavily_duplicated_rows_across_blocks_deterministically(
    shuffling_spark,
):
    def collect_ordered_rows(docs) -> list[tuple]:
        mixture_df = mix_sources(docs, MixTarget(entropy=0, block_tokens=200))
        return [tuple(row.document) for row in mixture_df.orderBy("position").collect()]

    rows = [
        *ROWS[:400],
        *[(-1, "again and again", lang, "huge") for lang in ("en", "de")] * 100,
    ]
    docs = create_documents_df(shuffling_spark, rows)
    mixed_rows = collect_ordered_rows(docs)
    assert Counter(mixed_rows) == Counter(rows) and mixed_rows == collect_ordered_rows(
        docs.repartition(5)
    )
    assert max(len(list(run)) for _, run in groupby(row[0] for row in mixed_rows)) < 20


def test_proportional_mixture_includes_each_edge_case_row_once(odd_docs):
    assert collect_row_counts(
        mix_sources(odd_docs, MixTarget(entropy=0)).select("document.*")
    ) == collect_row_counts(odd_docs)


def test_mixture_is_empty_when_input_has_no_tokens(no_docs, odd_docs):
    assert mix_sources(no_docs).isEmpty()
    assert mix_sources(odd_docs, tokens=F.lit(None)).isEmpty()
