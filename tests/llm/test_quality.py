import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_doc_id,
    create_documents_df,
    create_numbered_documents,
    make_edge_case_rows,
    generate_prose,
    read_sample_rows,
)
from tests.support import get_query_plan, collect_row_counts
from tillhouse.llm.jobs import document_quality
from tillhouse.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(doc_id: int | None, text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_and_predictions_match_labels(spark, corpus_dir):
    quality_df = document_quality(spark, corpus_dir)
    expected = Counter(
        plain_measures(row["doc_id"], row["text"])
        for row in read_sample_rows(corpus_dir)
    )
    assert collect_row_counts(quality_df, *METRIC_COLUMNS) == expected
    assert "Python" not in get_query_plan(quality_df)
    labelled_df = quality_df.join(
        spark.read.parquet(f"{corpus_dir}/labels.parquet"), "doc_id"
    )
    counts = collect_row_counts(labelled_df, "base_failed", "quality", "kept")
    assert counts[False, 1, False] <= 0.01 * counts[False, 1, True]
    assert counts[False, 0, False] >= 4 * counts[False, 0, True]
    assert counts[True, 0, True] == counts[True, 1, True] == 0


def test_counts_overlapping_and_distant_repeated_ngrams_exactly(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "b\n", "\n"], k=rng.randint(0, 90)))
        for _ in range(200)
    ]
    texts += ["a " * count for count in (7, 8, 9)]
    assert collect_row_counts(
        evaluate_quality(create_numbered_documents(spark, texts)), *METRIC_COLUMNS
    ) == Counter(map(plain_measures, range(203), texts))


@pytest.mark.parametrize(
    ("counts", "reference", "distance"),
    [
        ([1, 3], [2, 6], 0),
        ([5, 0], [0, 2], 1),
        ([1, 0], [1, 1], math.sqrt(1.5 - 0.75 * math.log2(3))),
        ([0, 0], [1, 1], None),
    ],
)
def test_jensen_shannon_distance_matches_known_values(
    spark, counts, reference, distance
):
    assert spark.range(1).select(
        jensen_shannon_distance(F.lit(counts), F.lit(reference))
    ).first()[0] == pytest.approx(distance)


def test_divergence_check_rejects_low_quality_text_unless_skipped(spark):
    words = generate_prose(100, words=200).split()
    menu_text = " | ".join(word for word in words if len(word) > 4)
    cases = [
        (generate_prose(100), "en"),
        (generate_prose(101).upper(), "en"),
        (menu_text, "en"),
        (menu_text, None),
        (menu_text, "rare"),
        (generate_prose(102, 30), "en"),
    ]
    rows = [
        (doc_id, *case)
        for doc_id, case in enumerate(
            [*cases, *((generate_prose(seed), "en") for seed in range(60))]
        )
    ]
    results = collect_by_doc_id(evaluate_quality(create_documents_df(spark, rows)))
    assert [doc_id for doc_id, row in sorted(results.items()) if not row.kept] == [1, 2]
    assert not results[1].base_failed and not results[2].base_failed
    assert (
        results[3].character_distance
        is results[4].word_distance
        is results[5].word_distance
        is None
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(odd_docs, no_docs):
    assert collect_row_counts(evaluate_quality(odd_docs), *METRIC_COLUMNS) == Counter(
        plain_measures(*row[:2]) for row in make_edge_case_rows()
    )
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [4, 4, 5, 5, None, None, -6]
    )
    assert drop_low_quality(no_docs).isEmpty()
