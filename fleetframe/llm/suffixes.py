"""Build suffix arrays in memory within a single task using two-stage suffix sorting.

This follows Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays"
(1999). Only S-type suffixes, which are smaller than their successors, are sorted by comparison. Each
remaining (L-type) suffix is one byte followed by a smaller suffix, so their order is induced in a
single scan over the first-byte buckets.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COMPARISON_BATCH_SIZE = 2048


def build_suffix_array(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by ``mask``, sorted by the first ``depth`` bytes of their suffixes.

    Only the selected suffixes and those needed to induce their order are sorted.
    """
    if not len(data):
        return np.empty(0, np.intp)
    is_s_type = _s_type_mask(data)
    indices = np.arange(len(data), dtype=np.int32)
    last_selected = np.maximum.accumulate(np.where(mask, indices, -1))
    last_s_type = np.maximum.accumulate(np.where(is_s_type, indices, -1))
    is_required = mask.copy()
    is_required[1:] |= last_selected[:-1] > last_s_type[:-1]

    # Each byte value has two buckets: L-type suffixes first, then S-type suffixes.
    bucket_ids = data.astype(np.uint16) * 2 + is_s_type
    offsets = np.append(
        0, np.cumsum(np.bincount(bucket_ids[is_required], minlength=512))
    )
    suffixes = np.empty(offsets[-1], np.intp)
    next_free = offsets[:-1].copy()

    def append_to_buckets(positions: np.ndarray) -> None:
        """Append suffixes to their buckets, preserving their relative order."""
        positions = positions[np.argsort(bucket_ids[positions], kind="stable")]
        counts = np.bincount(bucket_ids[positions], minlength=512)
        suffixes[
            np.repeat(next_free - np.cumsum(counts) + counts, counts)
            + np.arange(len(positions))
        ] = positions
        next_free[:] += counts

    # Insert in reverse so a suffix sorts before longer ones that differ from it only by trailing zeros.
    append_to_buckets(np.flatnonzero(is_required & is_s_type)[::-1])
    prefixes = _prefix_windows(data, depth)
    for bucket in np.flatnonzero(next_free - offsets[:-1] > 1):
        entries = suffixes[offsets[bucket] : next_free[bucket]]
        entries[:] = entries[
            np.argsort(prefixes[entries].view(f"V{depth}").ravel(), kind="stable")
        ]

    induces_previous = np.append(False, is_required & ~is_s_type)
    append_to_buckets(np.flatnonzero(induces_previous[-1:]) + len(data) - 1)
    for bucket in np.flatnonzero(np.diff(offsets)):
        cursor = offsets[bucket]
        while cursor < next_free[bucket]:
            entries = suffixes[cursor : next_free[bucket]]
            cursor = next_free[bucket]
            append_to_buckets(entries[induces_previous[entries]] - 1)
    return suffixes[mask[suffixes]]


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``depth``."""
    prefixes = _prefix_windows(data, depth)
    lcp = np.zeros(len(suffixes), np.intp)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        rows = prefixes[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
        differs = rows[1:] != rows[:-1]
        first_diff = differs.argmax(axis=1)
        lcp[start : start + _COMPARISON_BATCH_SIZE] = np.where(
            (first_diff > 0) | differs[:, 0], first_diff, depth
        )
    lcp[1:] = np.minimum(lcp[1:], len(data) - np.maximum(suffixes[1:], suffixes[:-1]))
    return lcp


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, those whose next differing byte is larger than their first.

    The last run is always L-type because it is followed by the empty suffix, which sorts first.
    """
    run_ends = np.flatnonzero(data[1:] != data[:-1])
    is_s_type_run = np.append(data[run_ends] < data[run_ends + 1], False)
    return np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1, append=len(data) - 1))
