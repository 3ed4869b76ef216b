"""Document quality filtering by distribution divergence, using only DataFrame expressions.

Prose in a given language has stable distributions of character classes and common words. All-caps text,
symbol spam, menus and keyword lists deviate from them. After basic length and repetition checks, each
document's two histograms are compared with its language's reference by Jensen-Shannon distance.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    WORD_PATTERN,
    bind_once,
    sequence_from_one,
    text_or_empty,
    split_words,
)
from tillhouse.operators.frames import add_pushdown_barrier
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]+"
# Character classes within words: lowercase or caseless letters, uppercase letters, digits, sentence
# punctuation and markup symbols. Whitespace and all other characters form two additional classes.
_CHARACTER_CLASSES = (
    r"\p{Ll}+|[\p{Lo}\p{M}]+",
    r"\p{L}+",
    r"\p{N}+",
    r"""[.,;:!?'"()\-]+""",
    SYMBOL_PATTERN,
)
_SYMBOL_BIN = _CHARACTER_CLASSES.index(SYMBOL_PATTERN)
_WINDOW_WORDS = 8


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count. Shorter documents are rejected.
        max_repeat_percent: Maximum percentage of words covered by 8-grams that repeat within the text.
        common_words: Number of a language's most frequent words that get their own bin; all others share one.
        max_character_distance: Character-class distance, from 0 to 1, that alone is enough to reject a text.
        max_word_distance: The equivalent threshold for common words. The two checks are combined: each squared
            distance is corrected for sampling noise and divided by its squared threshold, and a text is rejected
            if the sum exceeds 1. Prose containing some numbers therefore passes, while a keyword list fails.
        min_characters_to_compare: Shorter texts skip the character-class check.
        min_words_to_compare: Shorter texts skip the common-word check.
        min_reference_words: A language with fewer words in the corpus has no reference distribution, and its
            documents skip both checks.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    common_words: int = 24
    max_character_distance: float = 0.28
    max_word_distance: float = 0.38
    min_characters_to_compare: int = 100
    min_words_to_compare: int = 50
    min_reference_words: int = 2000


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """Return the distance between two histograms: 0 if proportional, 1 if disjoint, and null if either is empty."""

    def normalize(histogram: Column) -> Column:
        return bind_once(
            _array_sum(histogram),
            lambda total: F.transform(
                histogram, lambda count: F.try_divide(count, total)
            ),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``common_words`` and the ``word_counts`` and ``character_counts`` histograms for each ``lang``.

    All documents contribute, but words with markup symbols or consecutive punctuation are excluded so that
    low-quality text does not contaminate the reference distributions.
    """
    words = docs.filter(F.isnotnull("lang")).select(
        "lang", F.explode(split_words(text_or_empty())).alias("word")
    )
    vocabulary = materialize(
        words.groupBy("lang", "word").agg(F.count("*").alias("uses"))
    )
    vocabulary = vocabulary.filter(
        ~F.col("word").rlike(rf"{SYMBOL_PATTERN}|\p{{P}}{{2}}")
    )

    # Classifying the characters of each distinct word gives the corpus totals without a second scan.
    classified = add_pushdown_barrier(
        vocabulary.withColumn("classes", _count_character_classes(F.col("word"))),
        "classes",
    )
    class_totals = [
        F.sum(F.col("classes")[index] * F.col("uses"))
        for index in range(len(_CHARACTER_CLASSES) + 1)
    ]
    totals = classified.groupBy("lang").agg(
        F.sum("uses").alias("words"), F.array(*class_totals).alias("classes")
    )

    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("uses"), "word")
    )
    ranked = vocabulary.filter(F.col("word").rlike(r"\A[\p{L}\p{M}]+\z")).withColumn(
        "rank", rank
    )
    top_words = F.sort_array(F.collect_list(F.struct("rank", "word", "uses")))
    common_words = (
        ranked.filter(F.col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(top_words.alias("top"))
    )
    return (
        totals.filter(F.col("words") >= rules.min_reference_words)
        .join(common_words, "lang")
        .select(
            "lang",
            F.col("top.word").alias("common_words"),
            F.array_append(
                "top.uses", F.col("words") - _array_sum(F.col("top.uses")).cast("long")
            ).alias("word_counts"),
            F.array_append("classes", F.col("words")).alias("character_counts"),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return each row's quality metrics, ``base_failed`` (the length and repetition rules) and ``kept``.

    ``references`` is the output of ``build_language_references``, computed from ``docs`` by default. A null
    text has no words and fails. A distance is null, and is ignored, if the text is too short for that check or
    ``lang`` is null or has no reference. Duplicate rows get the same result.
    """
    return _apply_quality_rules(docs, rules, references).drop("document")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    results = _apply_quality_rules(docs, rules, references).select("document", "kept")
    return add_pushdown_barrier(results, "kept").filter("kept").select("document.*")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    references = (
        materialize(build_language_references(docs, rules).hint("rebalance"))
        if references is None
        else references
    )
    df = docs.select(
        F.struct("*").alias("document"), "doc_id", "lang", text_or_empty().alias("text")
    )
    words = F.col("words")
    n_words = F.col("n_words")
    class_counts = F.col("characters")
    df = add_pushdown_barrier(
        lookup(df, references, "lang").withColumn("words", split_words(F.col("text"))),
        "words",
    )
    metrics = {
        "n_words": F.size(words).cast("long"),
        "n_dup_lines": _count_duplicate_lines(F.col("text")).cast("long"),
        "characters": _count_character_classes(F.concat_ws("", words)),
        "common": _count_common_words(words, F.col("common_words")),
    }
    df = add_pushdown_barrier(
        _with_repeat_words(df).withColumns(metrics), "n_repeat_words", *metrics
    )
    df = df.withColumn("word_chars", _array_sum(class_counts).cast("long"))

    # Count one space per word so that indentation and line breaks are not penalized.
    character_distance = jensen_shannon_distance(
        F.array_append(class_counts, n_words.cast("int")), F.col("character_counts")
    )
    word_distance = jensen_shannon_distance(F.col("common"), F.col("word_counts"))
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    df = df.select(
        "document",
        "doc_id",
        "n_words",
        "word_chars",
        class_counts[_SYMBOL_BIN].cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        ((n_words < rules.min_words) | too_repetitive).alias("base_failed"),
        F.when(
            F.col("word_chars") >= rules.min_characters_to_compare, character_distance
        ).alias("character_distance"),
        F.when(n_words >= rules.min_words_to_compare, word_distance).alias(
            "word_distance"
        ),
    )
    anomaly_score = (
        _excess_divergence(
            "character_distance", len(_CHARACTER_CLASSES) + 2, "word_chars"
        )
        / rules.max_character_distance**2
    )
    anomaly_score += (
        _excess_divergence("word_distance", rules.common_words + 1, "n_words")
        / rules.max_word_distance**2
    )
    passed = ~F.col("base_failed") & (anomaly_score <= 1)
    return df.select(*df.columns[:-2], passed.alias("kept"), *df.columns[-2:])


def _excess_divergence(
    distance_col: str, num_bins: int, sample_size_col: str
) -> Column:
    """Return the squared distance in excess of the expected sampling noise, or 0 if the distance is null."""
    sampling_noise = F.try_divide(
        F.lit((num_bins - 1) / (8 * math.log(2))), F.col(sample_size_col)
    )
    return F.greatest(F.col(distance_col) ** 2 - sampling_noise, F.lit(0.0))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _count_character_classes(characters: Column) -> Column:
    """Count the characters in each class, then the unclassified ones. Each pass sees only still-unmatched characters."""

    def remaining_lengths(text: Column, classes: Sequence[str]) -> Column:
        length = F.array(F.length(text))
        if not classes:
            return length
        return F.concat(
            length,
            bind_once(
                F.regexp_replace(text, classes[0], ""),
                partial(remaining_lengths, classes=classes[1:]),
            ),
        )

    def differences(lengths: Column) -> Column:
        return F.transform(
            lengths,
            lambda length, index: length
            - F.coalesce(F.get(lengths, index + 1), F.lit(0)),
        )

    return bind_once(
        bind_once(characters, partial(remaining_lengths, classes=_CHARACTER_CLASSES)),
        differences,
    )


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Count the occurrences of each common word, with a final bin for all other words."""

    def build_histogram(ranks: Column) -> Column:
        counts = F.transform(
            sequence_from_one(F.size(common_words)),
            lambda rank: F.size(ranks) - F.size(F.array_remove(ranks, rank)),
        )
        return F.array_append(counts, F.size(words) - F.size(ranks))

    ranks = bind_once(
        F.concat_ws(",", common_words),
        lambda words_csv: F.transform(
            words, lambda word: F.find_in_set(word, words_csv)
        ),
    )
    return F.when(
        common_words.isNotNull(), bind_once(F.array_remove(ranks, 0), build_histogram)
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def _with_repeat_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that repeats within the text.

    N-grams are compared by 64-bit hash. They are sorted in a separate step, outside any lambda, so that
    Spark compiles the comparison. Only the few texts that contain a duplicate n-gram need the sort.
    """
    hashes, ngram_size = F.col("words"), 1
    while ngram_size < _WINDOW_WORDS:
        hashes = bind_once(hashes, partial(_hash_pairs, apart=ngram_size))
        ngram_size = 2 * ngram_size
    df = add_pushdown_barrier(df.withColumn("windows", hashes), "windows")

    ngrams = F.col("windows")
    indexed_ngrams = F.arrays_zip(
        ngrams.alias("hash"), sequence_from_one(F.size(ngrams)).alias("start")
    )
    sorted_ngrams = F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams), F.sort_array(indexed_ngrams)
    )
    df = add_pushdown_barrier(df.withColumn("windows", sorted_ngrams), "windows")

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (F.get(ngrams, index - 1).hash == ngram.hash) | (
            F.get(ngrams, index + 1).hash == ngram.hash
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: F.get(starts, index + 1) - start
        )
        return _array_sum(
            F.transform(gaps, lambda gap: F.least(gap, F.lit(_WINDOW_WORDS)))
        )

    count = bind_once(
        F.sort_array(F.filter(ngrams, is_duplicate).start), count_covered_words
    )
    return df.withColumn(
        "n_repeat_words", F.coalesce(count, F.lit(0)).cast("long")
    ).drop("windows")


def _hash_pairs(values: Column, apart: int) -> Column:
    size = F.greatest(F.size(values) - apart, F.lit(0))
    return F.zip_with(
        F.slice(values, 1, size),
        F.slice(values, 1 + apart, size),
        lambda a, b: F.xxhash64(a, b),
    )
