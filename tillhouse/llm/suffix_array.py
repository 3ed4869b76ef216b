"""Build suffix arrays for small shards in NumPy and merge them into an index of fixed-length windows."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import run_start_mask

# Each 64-bit sort key packs three fields: the group, the rank of the suffix `depth` bytes ahead, and the position.
_FIELD_BITS = 21
_FIRST_DEPTH = 5
MAX_SHARD_BYTES = 2**_FIELD_BITS - _FIRST_DEPTH
_LANE_BYTES = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order, using Larsson-Sadakane prefix doubling.

    Suffixes with the same ``depth``-byte prefix form a group. Each pass sorts every group by the rank of the suffix
    ``depth`` bytes ahead, which doubles the depth. Singleton groups are skipped in later passes.
    """
    if len(data) > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array, slots, suffixes = (np.arange(len(data)) for _ in range(3))
    # Positions past the end rank below all suffixes, in decreasing order, so the shorter suffix sorts first.
    rank = np.concatenate((suffix_array, np.arange(_FIRST_DEPTH)[::-1]), dtype=np.int32)
    keys = (_read_64bit_windows(data, ">")[: len(data)] >> 8 * (8 - _FIRST_DEPTH)).view(
        np.int64
    )
    depth = _FIRST_DEPTH
    while len(slots):
        packed = np.sort(keys << _FIELD_BITS | suffixes)
        suffix_array[slots] = suffixes = packed & (2**_FIELD_BITS - 1)
        is_group_start = run_start_mask(packed >> _FIELD_BITS)
        groups = np.maximum.accumulate(slots * is_group_start)
        rank[suffixes] = groups + _FIRST_DEPTH
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = groups[unsorted] << _FIELD_BITS | rank[suffixes + depth]
        depth *= 2
    return suffix_array


def build_lcp_array(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in ``suffix_array``.

    Uses Kasai's algorithm: in text order, the LCP drops by at most one per suffix, so each comparison resumes
    from that bound. The scan is vectorized across blocks of the text (lanes) and compares eight bytes at a time.
    """
    size = len(data)
    words = _read_64bit_windows(data, "<").copy()
    predecessors = np.empty(size, np.int64)
    lcp = np.empty(size, np.int32)
    predecessors[suffix_array] = np.append(size, suffix_array)[:-1]
    match_lengths = np.zeros(size // _LANE_BYTES + 1, np.int64)
    for step in range(min(_LANE_BYTES, size)):
        starts = np.arange(step, size, _LANE_BYTES)
        predecessor_starts = predecessors[step::_LANE_BYTES].copy()
        max_lengths = size - np.maximum(starts, predecessor_starts)
        match_lengths = np.maximum(match_lengths[: len(starts)] - 1, 0)
        active_lanes = np.flatnonzero(match_lengths < max_lengths)
        while len(active_lanes):
            offsets = match_lengths[active_lanes]
            diff_bits = (
                words[starts[active_lanes] + offsets]
                ^ words[predecessor_starts[active_lanes] + offsets]
            )
            match_lengths[active_lanes] = offsets = offsets + (
                np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
            )
            active_lanes = active_lanes[
                (diff_bits == 0) & (offsets < max_lengths[active_lanes])
            ]
        lcp[step::_LANE_BYTES] = match_lengths = np.minimum(match_lengths, max_lengths)
    return lcp[suffix_array]


class WindowIndex:
    """A sorted index of the distinct windows in all merged shards, each mapped to its minimum owner (document ID)."""

    def __init__(self, width: int):
        self._width = width
        self._windows = np.empty(0, f"S{width}")
        self._owners = np.empty(0, np.int64)

    def merge(
        self, data: np.ndarray, starts: np.ndarray, owners: np.ndarray
    ) -> np.ndarray:
        """Index a shard's windows at ``starts`` and return, for each, the minimum owner among identical windows.

        Shards must be merged in ascending owner order.
        """
        suffix_array = build_suffix_array(data)
        run_ids = np.cumsum(build_lcp_array(data, suffix_array) < self._width)
        window_by_offset = np.full(len(data), -1, np.int32)
        window_by_offset[starts] = np.arange(len(starts))
        window_order = window_by_offset[suffix_array]
        valid_ranks = np.flatnonzero(window_order >= 0)
        window_order = window_order[valid_ranks]
        run_starts = np.flatnonzero(run_start_mask(run_ids[valid_ranks]))

        distinct_windows = (
            sliding_window_view(data, self._width)[starts[window_order[run_starts]]]
            .view(self._windows.dtype)
            .ravel()
        )
        min_owners = self._merge_sorted(
            distinct_windows, np.minimum.reduceat(owners[window_order], run_starts)
        )
        result = np.empty(len(starts), np.int64)
        result[window_order] = np.repeat(
            min_owners, np.diff(run_starts, append=len(window_order))
        )
        return result

    def _merge_sorted(self, windows: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Look up each window by binary search, insert the new ones, and return each window's minimum owner."""
        positions = np.searchsorted(self._windows, windows)
        found = positions < len(self._windows)
        found[found] = self._windows[positions[found]] == windows[found]
        owners[found] = self._owners[positions[found]]
        self._windows = np.insert(self._windows, positions[~found], windows[~found])
        self._owners = np.insert(self._owners, positions[~found], owners[~found])
        return owners


def _read_64bit_windows(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a 64-bit integer at every byte offset, including ``len(data)``, with zero padding past the end."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", np.pad(data, (0, 8)), strides=1)
