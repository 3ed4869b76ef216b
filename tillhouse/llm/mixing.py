"""Mix sources to target weights using temperature sampling.

A source's weight is its token share raised to an exponent: 1 keeps the original proportions and 0 makes
them uniform. The exponent is found by bisection. Each source fills its share of the token budget epoch
by epoch. Every epoch is a new permutation of the source's document blocks, so even the largest source
is never sorted or summed in a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.columns import WORD_PATTERN, text_or_empty
from tillhouse.operators.frames import add_pushdown_barrier
from tillhouse.operators.lookup import lookup
from tillhouse.operators.running import add_running_totals
from tillhouse.sources.scratch import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class MixTarget:
    """Configuration for the target mixture.

    Attributes:
        entropy: Target entropy of the weights, as a fraction of the entropy of uniform weights.
            Distributions that already exceed it are left unchanged.
        max_epochs: Maximum number of passes over a source. Takes precedence over ``entropy``.
        budget: Output token count as a multiple of the input token count.
        block_tokens: Approximate number of tokens per permuted block.
        seed: Seed for block assignment and ordering.
    """

    entropy: float = 0.95
    max_epochs: float = 2.0
    budget: float = 1.0
    block_tokens: int = 50_000
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1:
            raise ValueError("entropy is a fraction from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot exceed max_epochs passes over the input"
            )


def fit_exponent(
    sizes: np.ndarray, source_counts: np.ndarray, target: MixTarget
) -> float:
    """Return the exponent closest to 1 that reaches the target entropy, or the lowest that ``max_epochs`` allows.

    ``source_counts[i]`` is the number of sources with ``sizes[i]`` tokens. All sizes must be positive.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        powers = sizes.astype(float) ** exponent
        return powers / (powers @ source_counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ source_counts < target.entropy * np.log(
            source_counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            compute_weights(exponent) / compute_weights(1)
        ).max() * target.budget <= target.max_epochs

    if len(sizes) < 2:
        return 1.0
    return max(
        _find_min_exponent(is_below_target_entropy),
        _find_min_exponent(is_within_max_epochs),
    )


def compute_source_budgets(source_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``token_budget`` to a DataFrame with one ``source_tokens`` row per source.

    Only the distinct sizes are collected to the driver. There are at most ``sqrt(2 * total tokens)``
    of them, regardless of the number of sources.
    """
    tokens = F.col("source_tokens")
    histogram = (
        source_sizes.filter(tokens > 0)
        .groupBy(tokens)
        .count()
        .toArrow()
        .sort_by("source_tokens")
    )
    sizes, source_counts = (column.to_numpy() for column in histogram.columns)
    exponent = fit_exponent(sizes, source_counts, target)
    normaliser = float(sizes**exponent @ source_counts)
    budget = target.budget * float(sizes @ source_counts)
    weight = F.when(tokens > 0, tokens**exponent / normaliser).otherwise(0.0)
    columns = {
        "exponent": F.lit(exponent),
        "weight": weight,
        "token_budget": F.round(weight * budget).cast("long"),
    }
    return source_sizes.withColumns(columns)


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents to the target mixture, producing one row per occurrence.

    Returns the input row as the struct ``document``, its ``n_tokens``, the zero-based ``epoch``, the
    source's ``weight``, the ``exponent`` and a ``position`` from 0 to 1. Ordering by position interleaves
    the sources in proportion to their weights.

    Each source is within half a document of its budget, and the occurrence counts of its documents differ
    by at most one. Null is treated as its own source. Zero-token documents use no budget and are sampled
    with their block, while zero-token sources are dropped. Duplicate rows count as separate documents
    and are distributed across blocks like any others.

    Args:
        tokens: Token count per document, with null treated as 0. Defaults to the word count.
    """
    tokens = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        if tokens is None
        else F.coalesce(tokens, F.lit(0))
    )
    hashed_docs = docs.select(
        F.struct("*").alias("document"),
        F.struct("source").alias("origin"),
        F.xxhash64(F.lit(target.seed), "doc_id", "text").alias("draw"),
        tokens.cast("long").alias("n_tokens"),
    )
    lengths = materialize(hashed_docs.drop("document"))
    duplicate_hashes = materialize(
        lengths.groupBy("draw").count().filter("count > 1").select("draw")
    )
    if not duplicate_hashes.isEmpty():
        hashed_docs = lookup(
            hashed_docs, duplicate_hashes, "draw", "left_anti", keys_from=lengths
        ).unionByName(
            _redraw_ties(
                lookup(
                    hashed_docs,
                    duplicate_hashes,
                    "draw",
                    "left_semi",
                    keys_from=lengths,
                )
            )
        )
        lengths = materialize(hashed_docs.drop("document"))
    sizes = lengths.groupBy("origin").agg(
        F.sum("n_tokens").alias("source_tokens"), F.count("*").alias("documents")
    )
    # Count one extra token per document so that large numbers of empty documents are also split into blocks.
    num_blocks = F.ceil(
        (F.col("source_tokens") + F.col("documents")) / target.block_tokens
    )
    sources = materialize(
        compute_source_budgets(sizes, target).withColumn("blocks", num_blocks)
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = lookup(
            df, sources.select("origin", "blocks"), "origin", "inner", keys_from=lengths
        )
        return joined.withColumn("block", F.pmod("draw", "blocks")).drop("blocks")

    block_sizes = (
        assign_blocks(lengths)
        .groupBy("origin", "block")
        .agg(F.sum("n_tokens").alias("block_tokens"))
    )
    block_epochs = _expand_blocks_by_epoch(
        lookup(materialize(block_sizes), sources, "origin", "inner"), target.seed
    )

    running_window = (
        Window.partitionBy("origin", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_docs = add_pushdown_barrier(assign_blocks(hashed_docs), "n_tokens")
    block_docs = block_docs.withColumn(
        "middle", F.sum("n_tokens").over(running_window) - F.col("n_tokens") / 2
    )
    token_offset = F.col("block_start") + F.col("middle")
    sampled = block_docs.join(block_epochs, ["origin", "block"]).filter(
        token_offset <= F.col("token_budget")
    )
    position = token_offset / F.col("token_budget")
    return sampled.select(
        "document",
        "n_tokens",
        "epoch",
        "weight",
        "exponent",
        position.alias("position"),
    )


def _redraw_ties(tied: DataFrame) -> DataFrame:
    """Rehash rows that share a ``draw`` so each gets its own value, independent of partitioning."""
    metadata_hash = F.xxhash64(F.to_json(F.col("document").dropFields("text")))
    # Row ids only break ties between identical rows. Materialize them so that a retry cannot change them.
    with_ids = materialize(
        tied.withColumns(
            {"details": metadata_hash, "row": F.monotonically_increasing_id()}
        )
    )
    ranked = add_running_totals(
        with_ids, ["draw"], ["details", "row"], {"copy": F.lit(1)}
    )
    return ranked.withColumn("draw", F.xxhash64("draw", "copy")).select(*tied.columns)


def _expand_blocks_by_epoch(blocks: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch, with the block's starting token offset in its source's output."""
    epochs = F.ceil(F.col("token_budget") / F.col("source_tokens")).cast("int")
    exploded = blocks.filter(F.col("token_budget") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), epochs - 1))
    )
    exploded = exploded.withColumn(
        "turn", F.xxhash64(F.lit(seed), "origin", "epoch", "block")
    )
    exploded = add_running_totals(
        exploded,
        ["origin"],
        ["epoch", "turn", "block"],
        {"block_end": F.col("block_tokens")},
    )
    start = F.col("block_end") - F.col("block_tokens")
    return exploded.select(
        "origin",
        "block",
        "epoch",
        "weight",
        "exponent",
        "token_budget",
        start.alias("block_start"),
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the lowest exponent that satisfies a monotonic predicate, returning 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
