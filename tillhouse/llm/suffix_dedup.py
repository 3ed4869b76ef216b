"""Exact substring deduplication with suffix arrays: remove passages that occur in an earlier document.

Merging the shards' suffix arrays pairwise would be quadratic in corpus size. Instead, the text is
first partitioned by content so that identical windows are co-located:

1. Documents are hash-partitioned into *slabs* of a few megabytes. Each window has an *anchor* (a minimizer),
   the minimum hash of its fixed-length substrings, so identical windows have the same anchor.
2. Anchors are counted across the corpus. A window whose anchor occurs once cannot be a duplicate.
3. The remaining windows are routed to their anchor's *bucket*, with adjacent windows grouped into a *fragment*.
4. Each bucket splits its fragments into shards, builds each shard's suffix and LCP arrays, and
   merges the shards by binary search. This identifies the windows that occur in an earlier document.
5. Each slab uses the responses to remove duplicate spans from its texts.

Hashes are used only for routing; windows are compared byte for byte. To avoid bucket skew, each slab
deduplicates its fragments before sending them, and the windows of a hot anchor (``_CROWDED``) are routed
individually. The texts are shuffled once, and responses carry no offsets: each slab sends
its requests in a deterministic order that it can recompute.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    run_start_mask,
    unpack_binary,
)
from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.messages import (
    MESSAGE_SCHEMA,
    RequestType,
    process_requests,
    build_requests,
    unpack_responses,
)
from tillhouse.llm.suffix_array import WindowIndex
from tillhouse.llm.workers import prepare_workers

# Maximum number of anchor candidates (substrings) per window, which also caps the number of windows per fragment.
_MAX_REACH = 23
_BUCKETS_PER_SLAB = 2
_WINDOW_BATCH_SIZE = 2**15
_COPY_BATCH_SIZE = 256
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_NO_OWNER = np.iinfo(np.int64).max

_UNIQUE, _SHARED, _CROWDED = 0, 1, 2
_MAX_COUNT = np.iinfo(np.uint16).max
_RESULT_SCHEMA = "doc_id long, copies long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings. These affect performance only, not results.

    Attributes:
        slab_bytes: Approximate number of text bytes a task holds at a time.
        shard_bytes: Number of text bytes per suffix array.
        crowd: Fragment count at which an anchor is treated as a hot key and its windows are routed individually.
        slabs_per_relay: Maximum number of slabs that send their records to one task.
    """

    slab_bytes: int = 4 * 2**20
    shard_bytes: int = 2**18
    crowd: int = 20_000
    slabs_per_relay: int = 250_000


@dataclass(frozen=True)
class _Layout:
    window: int
    buckets: int
    sharding: ShardingConfig

    @property
    def reach(self) -> int:
        return min(_MAX_REACH, (self.window + 1) // 2)


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove from each text every ``window``-byte substring that also occurs in a document with a smaller ID.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as end-exclusive byte offsets,
    and the ``kept`` bytes, which may contain partial characters. Comparison uses the original, unmodified
    UTF-8 text. Null text is treated as empty. Rows with the same ID are not deduplicated against each other, and
    null IDs sort last. Duplicate rows get the same result; if they would overflow a slab, it is computed only once.
    """
    if window < 2:
        raise ValueError("a window has at least two bytes")
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    sizes_by_id = texts.groupBy("doc_id").agg(
        F.sum(F.length("text") + window).alias("bytes"), F.count("*").alias("rows")
    )
    total_bytes, max_duplicate_id_bytes = sizes_by_id.agg(
        F.sum("bytes"), F.max(F.when(F.col("rows") > 1, F.col("bytes")))
    ).first()
    num_slabs = max(
        math.ceil((total_bytes or 0) / sharding.slab_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    if (max_duplicate_id_bytes or 0) <= sharding.slab_bytes:
        return _deduplicate_slabs(
            texts.withColumn("copies", F.lit(1).cast("long")),
            num_slabs,
            window,
            sharding,
        ).drop("copies")
    distinct_texts = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    return _explode_copies(
        _deduplicate_slabs(distinct_texts, num_slabs, window, sharding)
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, spreading the work for a single row across tasks."""
    copies = F.col("copies")
    batch_offset = F.col("done")
    batches = rows.withColumn(
        "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPY_BATCH_SIZE)))
    )
    copy_number = F.explode(
        F.sequence(batch_offset + 1, F.least(batch_offset + _COPY_BATCH_SIZE, copies))
    )
    return (
        batches.repartition("doc_id", "n_bytes", "done")
        .withColumn("copy", copy_number)
        .drop("copies", "done", "copy")
    )


def _deduplicate_slabs(
    texts: DataFrame, num_slabs: int, window: int, sharding: ShardingConfig
) -> DataFrame:
    """Partition rows of ``doc_id``, ``text`` and ``copies`` into ``num_slabs`` slabs and remove duplicate substrings."""
    layout = _Layout(window, _BUCKETS_PER_SLAB * num_slabs, sharding)
    num_relays = math.ceil(num_slabs / sharding.slabs_per_relay)
    anchor_request = _AnchorFrequencyRequest(layout)
    window_request = _DuplicateWindowRequest(layout)
    texts = texts.withColumn(
        "slab", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_slabs))
    ).repartition("slab")

    def group_by_slab() -> GroupedData:
        return texts.toDF(*texts.columns).groupBy("slab")

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        return _Slab(rows, layout).anchor_messages()

    def build_fragment_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Fragments(
            _Slab(rows, layout), unpack_responses(responses, anchor_request)
        ).messages()

    def remove_duplicate_spans(rows: pa.Table, responses: pa.Table) -> pa.Table:
        slab = _Slab(rows, layout)
        fragments = _Fragments(slab, unpack_responses(responses, anchor_request))
        return slab.without(
            fragments.repeated_windows(unpack_responses(responses, window_request))
        )

    anchor_responses = process_requests(
        group_by_slab().applyInArrow(build_anchor_requests, MESSAGE_SCHEMA),
        anchor_request,
        num_relays,
    )
    fragments = (
        group_by_slab()
        .cogroup(anchor_responses.groupBy("slab"))
        .applyInArrow(build_fragment_requests, MESSAGE_SCHEMA)
    )
    responses = anchor_responses.unionByName(
        process_requests(fragments, window_request, num_relays)
    )
    return (
        group_by_slab()
        .cogroup(responses.groupBy("slab"))
        .applyInArrow(remove_duplicate_spans, _RESULT_SCHEMA)
    )


class _AnchorFrequencyRequest(RequestType):
    """Request to classify an anchor as unique, shared or hot by its frequency in the corpus."""

    name = "anchors"
    record = np.dtype([("key", "<u4"), ("count", "<u2")])

    def __init__(self, layout: _Layout):
        self._crowd = min(layout.sharding.crowd, _MAX_COUNT)

    @classmethod
    def records(cls, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        records = np.empty(len(keys), cls.record)
        records["key"], records["count"] = keys, np.minimum(counts, _MAX_COUNT)
        return records

    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, inverse_indices = np.unique(records["key"], return_inverse=True)
        return (
            self.records(keys, np.bincount(inverse_indices, records["count"])),
            inverse_indices,
        )

    def answer(self, merged: np.ndarray) -> np.ndarray:
        counts = merged["count"]
        return np.select(
            [counts == 1, counts < self._crowd], [_UNIQUE, _SHARED], _CROWDED
        ).astype(np.uint8)


class _DuplicateWindowRequest(RequestType):
    """Request for a bitmask of the fragment's windows that occur in a document with an ID below its ``owner``.

    A fragment's ``body`` is its window count followed by its zero-padded bytes.
    """

    name = "fragments"

    def __init__(self, layout: _Layout):
        self._layout = layout
        self._width = layout.window + layout.reach
        self.record = np.dtype([("body", np.uint8, self._width), ("owner", "<i8")])

    def records(self, bodies: np.ndarray, owners: np.ndarray) -> np.ndarray:
        records = np.empty(len(owners), self.record)
        records["body"], records["owner"] = bodies.reshape(-1, self._width), owners
        return records

    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        encoded = pack_binary(
            records["body"].ravel(), np.arange(len(records) + 1) * self._width
        ).dictionary_encode()
        owners = np.full(len(encoded.dictionary), _NO_OWNER)
        inverse_indices = encoded.indices.to_numpy()
        np.minimum.at(owners, inverse_indices, np.ascontiguousarray(records["owner"]))
        return (
            self.records(unpack_binary(encoded.dictionary)[0], owners),
            inverse_indices,
        )

    def answer(self, merged: np.ndarray) -> np.ndarray:
        window = self._layout.window
        max_windows = self._layout.reach
        window_counts = merged["body"][:, 0].astype(np.int64)
        sizes = window_counts + window - 1
        owner_order = np.argsort(merged["owner"])
        min_owners = np.full((len(merged), max_windows), _NO_OWNER)
        index = WindowIndex(window)
        for chunk in bounded_slices(
            sizes[owner_order], self._layout.sharding.shard_bytes
        ):
            shard = owner_order[chunk]
            data = merged["body"][shard, 1:][
                np.arange(self._width - 1) < sizes[shard, None]
            ]
            starts = concat_ranges(
                sizes_to_offsets(sizes[shard])[:-1], window_counts[shard]
            )
            owners = np.repeat(merged["owner"][shard], window_counts[shard])
            min_owners.ravel()[
                concat_ranges(shard * max_windows, window_counts[shard])
            ] = index.merge(data, starts, owners)
        return np.packbits(min_owners < merged["owner"][:, None], axis=1)

    def share(
        self,
        responses: np.ndarray,
        records: np.ndarray,
        merged: np.ndarray,
        inverse_indices: np.ndarray,
    ) -> np.ndarray:
        has_earlier_duplicate = records["owner"] > merged["owner"][inverse_indices]
        return np.where(
            has_earlier_duplicate[:, None], np.uint8(0xFF), responses[inverse_indices]
        )


class _Slab:
    """A partition of documents concatenated in deterministic order, with the runs of windows that share an anchor."""

    def __init__(self, rows: pa.Table, layout: _Layout):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.layout = layout
        self.number = rows["slab"][0].as_py()
        self.ids = rows["doc_id"].combine_chunks()
        self._copies = rows["copies"]
        self.data, self.bounds = unpack_binary(rows["text"].combine_chunks())
        self.starts, self.windows, hashes = self._anchor_runs()
        self.anchors = _to_bucket_keys(hashes, layout.buckets)

    def anchor_messages(self) -> pa.Table:
        anchors, counts = np.unique(self.anchors, return_counts=True)
        return build_requests(
            self.number, anchors >> 32, _AnchorFrequencyRequest.records(anchors, counts)
        )

    def without(self, duplicate_mask: np.ndarray) -> pa.Table:
        """Remove the windows whose start bytes are flagged in ``duplicate_mask`` and return the result rows."""
        run_starts, run_ends = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        doc_indices = np.searchsorted(self.bounds, run_starts, side="right") - 1
        ends = run_ends + self.layout.window - 1
        is_span_start = run_start_mask(doc_indices)
        is_span_start[1:] |= run_starts[1:] > ends[:-1]
        doc_indices = doc_indices[is_span_start]
        starts = run_starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]

        doc_starts = self.bounds[doc_indices]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(self.bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        segment_lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        kept_bytes = pack_binary(
            self.data[keep_mask],
            self.bounds - sizes_to_offsets(ends - starts)[span_offsets],
        ).cast(pa.binary())
        removed_spans = pa.ListArray.from_arrays(span_offsets, spans)
        passthrough_columns = {"doc_id": self.ids, "copies": self._copies}
        return pa.table(
            {
                **passthrough_columns,
                "n_bytes": np.diff(self.bounds),
                "removed": removed_spans,
                "kept": kept_bytes,
            }
        )

    def _anchor_runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor hash of each run."""
        window = self.layout.window
        num_candidates = self.layout.reach
        tail_lengths = np.minimum(np.diff(self.bounds), window - 1)
        is_valid_start = np.ones(len(self.data), bool)
        is_valid_start[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for start in range(0, len(self.data) - window + 1, _WINDOW_BATCH_SIZE):
            block = self.data[start : start + _WINDOW_BATCH_SIZE + window - 1]
            min_hashes = _sliding_reduce(
                _rolling_hashes(block, window - num_candidates + 1) | 1,
                num_candidates,
                lambda a, b, _: np.minimum(a, b),
            )
            # Hashes are odd, so zero is a safe sentinel for windows that cross a document boundary.
            min_hashes *= is_valid_start[start : start + len(min_hashes)]
            run_starts = np.flatnonzero(run_start_mask(min_hashes))
            is_valid = min_hashes[run_starts] != 0
            runs.append(
                (
                    start + run_starts[is_valid],
                    np.diff(run_starts, append=len(min_hashes))[is_valid],
                    min_hashes[run_starts[is_valid]],
                )
            )
        return tuple(map(np.concatenate, zip(*runs)))


class _Fragments:
    """A slab's candidate duplicate fragments, along with their distinct records and request order."""

    def __init__(self, slab: _Slab, anchor_classes: np.ndarray):
        self._slab, layout = slab, slab.layout
        anchor_classes = anchor_classes[np.unique(slab.anchors, return_inverse=True)[1]]
        max_windows = np.where(anchor_classes == _CROWDED, 1, layout.reach)
        fragment_counts = np.where(
            anchor_classes == _UNIQUE, 0, -(-slab.windows // max_windows)
        )
        run_ids = np.repeat(np.arange(len(fragment_counts)), fragment_counts)
        offsets_in_run = (
            concat_ranges(np.zeros_like(fragment_counts), fragment_counts)
            * max_windows[run_ids]
        )
        self._starts = slab.starts[run_ids] + offsets_in_run
        self._windows = np.minimum(
            slab.windows[run_ids] - offsets_in_run, max_windows[run_ids]
        )
        doc_indices = np.searchsorted(slab.bounds, self._starts, side="right") - 1
        owners = slab.ids.fill_null(_NO_OWNER).to_numpy()[doc_indices]

        width = layout.window + layout.reach
        bodies = sliding_window_view(np.pad(slab.data, (1, width)), width)[self._starts]
        bodies[:, layout.window :] *= np.arange(layout.reach) < self._windows[:, None]
        bodies[:, 0] = self._windows
        self._topic = _DuplicateWindowRequest(layout)
        self._records = self._topic.records(bodies, owners)
        self._distinct, self._codes = self._topic.merge(self._records)

        bucket_keys = slab.anchors[run_ids]
        hot_indices = np.flatnonzero(anchor_classes[run_ids] == _CROWDED)
        for chunk in np.array_split(
            hot_indices, len(hot_indices) // _WINDOW_BATCH_SIZE + 1
        ):
            window_hashes = _rolling_hashes(
                bodies[chunk, 1 : 1 + layout.window].T, layout.window
            )[0]
            bucket_keys[chunk] = _to_bucket_keys(window_hashes, layout.buckets)
        self._buckets = np.empty(len(self._distinct), np.int64)
        self._buckets[self._codes] = bucket_keys >> 32
        self._order = np.argsort(self._buckets, kind="stable")

    def messages(self) -> pa.Table:
        return build_requests(
            self._slab.number, self._buckets[self._order], self._distinct[self._order]
        )

    def repeated_windows(self, responses: np.ndarray) -> np.ndarray:
        """Return a mask over the slab's bytes marking the start of each window found in an earlier document."""
        max_windows = self._slab.layout.reach
        ordered_responses = responses.reshape(-1, math.ceil(max_windows / 8))[
            np.argsort(self._order)
        ]
        bits = self._topic.share(
            ordered_responses, self._records, self._distinct, self._codes
        )
        matches = np.unpackbits(bits, axis=1, count=max_windows).view(bool) & (
            np.arange(max_windows) < self._windows[:, None]
        )
        duplicate_mask = np.zeros(len(self._slab.data), bool)
        for offset in range(max_windows):
            duplicate_mask[self._starts[matches[:, offset]] + offset] = True
        return duplicate_mask


def _sliding_reduce(values: np.ndarray, length: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by repeatedly doubling the covered width."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = combine(values[:-step], values[step:], width)
        width = width + step
    return values


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``length`` bytes."""
    sums = _sliding_reduce(
        data.astype(np.uint64),
        length,
        lambda a, b, width: a * pow(_HASH_MULTIPLIER, width, 2**64) + b,
    )
    return sums * _HASH_MULTIPLIER


def _to_bucket_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each hash to a bucket ID in the upper 32 bits and a key within that bucket in the lower 32 bits."""
    mixed = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER
    return ((mixed >> 32) % num_buckets << 32 | mixed & 0xFFFFFFFF).view(np.int64)
