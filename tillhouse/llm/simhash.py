"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least one segment
differs in at most one bit. Each segment value is therefore indexed under its variants with one bit
replaced by a wildcard. An equi-join on the variants finds values that differ by one bit, and
fingerprints with equal or paired segment values become candidates for verification.

No step depends on the size of a duplicate cluster. Identical fingerprints form one node, a variant is shared
by at most two values, and each task emits a spanning forest instead of all its edges.
For a hot segment value, shared by many fingerprints, the segment is widened to avoid an all-pairs comparison:
if the other bits are split into ``d`` parts, the segment combined with one of them still differs in at most one bit.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bounded_slices, concat_ranges
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.rows import select_deduplicated_rows, text_sha256
from tillhouse.llm.workers import prepare_workers
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import lookup
from tillhouse.sources.scratch import materialize

_BITS = 64
_ALL_BITS = 2**_BITS - 1
_SEED = 42
# A segment is identified by its bitmask. Its value is the masked fingerprint, without shifting.
_SEGMENT_COLUMNS = ("mask", "value")
_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes, including duplicates.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle; one with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def compute_fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """Apply ``fingerprint`` to a non-null text column, reinterpreting the result as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = (fingerprint(value.as_py(), shingle_words) for value in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return simhash(text.cast("binary"))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = 3, crowd: int = 1024
) -> DataFrame:
    """Return ``left``, ``right`` edges with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    Args:
        crowd: Maximum number of fingerprints per segment value before the segment is widened.
    """
    prepare_workers(fingerprints.sparkSession)
    masks, crowd = _split_mask(_ALL_BITS, max_distance // 2 + 1), max(
        crowd, 2**max_distance
    )
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(_signed_long_array(masks)))
    )
    candidates = []
    while True:
        entries = materialize(
            entries.withColumn("value", F.col("mask").bitwiseAND(F.col("fingerprint")))
        )
        value_counts = materialize(
            entries.groupBy(*_SEGMENT_COLUMNS).agg(F.count("*").alias("members"))
        )
        pairs = materialize(_find_candidate_pairs(value_counts))
        is_hot = F.greatest("left_members", "right_members") > crowd
        non_hot_entries = lookup(
            entries,
            value_counts.filter(F.col("members") > crowd),
            _SEGMENT_COLUMNS,
            "left_anti",
        )
        candidates.append(_with_members(pairs.filter(~is_hot), non_hot_entries))

        values_to_widen = pairs.filter(is_hot).selectExpr(
            "mask", "explode(array(left_value, right_value)) AS value"
        )
        if values_to_widen.isEmpty():
            verify = partial(_build_verified_forest, max_distance=max_distance)
            return union_by_name(candidates).mapInArrow(verify, "left long, right long")
        widened_masks = {
            mask: [mask | part for part in _split_mask(_ALL_BITS ^ mask, max_distance)]
            for mask in masks
        }
        next_masks = F.coalesce(
            *(
                F.when(
                    F.col("mask") == _signed_long_literal(mask),
                    _signed_long_array(widened_masks[mask]),
                )
                for mask in masks
            )
        )
        remaining = lookup(
            entries, values_to_widen.distinct(), _SEGMENT_COLUMNS, "left_semi"
        )
        entries = remaining.select(
            "fingerprint", F.explode(next_masks).alias("mask")
        ).distinct()
        masks = set().union(*widened_masks.values())


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate fingerprints.

    Returns ``doc_id``, ``fingerprint``, ``component_id`` (the component's smallest ID, null only if all IDs
    are null), ``component_size``, ``kept`` and ``text_sha256``. Texts without words have fingerprint 0 and match
    like any other. Exactly one row per component is kept, chosen by smallest ID and then smallest digest.
    """
    prepare_workers(docs.sparkSession)
    fingerprints = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        text_sha256().alias("text_sha256"),
        compute_fingerprints(text_or_empty(), shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance), "left", "right"
    )
    with_roots = lookup(
        fingerprints, roots.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )

    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_sha256", "row")
    components = with_roots.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("component_size")
    )
    return lookup(with_roots, components, "root", "inner").select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "text_sha256",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their original columns."""
    return select_deduplicated_rows(
        docs, find_near_duplicates(docs, shingle_words, max_distance).filter("kept")
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> (_BITS - 1) << _BITS)).cast("long")


def _signed_long_array(masks: Iterable[int]) -> Column:
    return F.array(*map(_signed_long_literal, masks))


def _split_mask(mask: int, num_parts: int) -> list[int]:
    """Split the set bits of a mask into consecutive submasks of roughly equal size."""
    bits = [1 << position for position in range(_BITS) if mask >> position & 1]
    boundaries = [len(bits) * index // num_parts for index in range(num_parts + 1)]
    return [sum(bits[start:stop]) for start, stop in pairwise(boundaries)]


def _find_candidate_pairs(value_counts: DataFrame) -> DataFrame:
    """Pair segment values that differ by one bit, and add a self-pair for each value with multiple fingerprints."""
    wildcard = F.col("wildcard")
    value = F.col("value")
    variants = value_counts.withColumn(
        "wildcard",
        F.explode(_signed_long_array(1 << position for position in range(_BITS))),
    )
    variants = variants.filter(wildcard.bitwiseAND(F.col("mask")) != 0).withColumn(
        "variant", value.bitwiseOR(wildcard)
    )
    join_keys = ["mask", "wildcard", "variant"]

    def prefix_columns(side: str) -> list[Column]:
        return [value.alias(f"{side}_value"), F.col("members").alias(f"{side}_members")]

    bit_clear = variants.filter(value != F.col("variant")).select(
        *join_keys, *prefix_columns("left")
    )
    bit_set = variants.filter(value == F.col("variant")).select(
        *join_keys, *prefix_columns("right")
    )
    self_pairs = value_counts.filter(F.col("members") > 1).select(
        "mask", *prefix_columns("left"), *prefix_columns("right")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast far too many rows.
    return (
        bit_clear.join(bit_set.hint("merge"), join_keys)
        .drop("wildcard", "variant")
        .unionByName(self_pairs)
    )


def _with_members(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the fingerprint lists for each pair of segment values, as ``left`` and ``right``."""
    member_lists = entries.groupBy(*_SEGMENT_COLUMNS).agg(F.collect_list("fingerprint"))
    for side in ("left", "right"):
        pairs = pairs.join(
            member_lists.toDF("mask", f"{side}_value", side).hint("merge"),
            ["mask", f"{side}_value"],
        )
    return pairs.select("left", "right")


def _build_verified_forest(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (side.values.to_numpy() for side in batch.columns)
        left_offsets, right_offsets = (
            side.offsets.to_numpy() for side in batch.columns
        )
        left_sizes = np.diff(left_offsets)
        right_sizes = np.diff(right_offsets)
        for chunk in bounded_slices(left_sizes * right_sizes, _COMPARISON_BATCH_SIZE):
            pair_counts = np.repeat(right_sizes[chunk], left_sizes[chunk])
            src = np.repeat(
                left[left_offsets[chunk.start] : left_offsets[chunk.stop]], pair_counts
            )
            dst = right[
                concat_ranges(
                    np.repeat(right_offsets[chunk], left_sizes[chunk]), pair_counts
                )
            ]
            is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(_build_spanning_forest(src[is_match], dst[is_match])),
                names=["left", "right"],
            )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]
