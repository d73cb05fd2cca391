"""Build shingle sets (hashed word n-grams) from texts and compare them in memory within a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetframe.llm.batches import flatten_bytes, find_run_starts
from fleetframe.llm.words import mix64, tokenize

NUM_MINHASHES = 128

_MATRIX_COLUMNS = 2048


def shingle_sets(texts: Sequence[str], n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams of lower-cased, space-separated words."""
    words = tokenize(texts, signs="attach")
    ngram_starts, hashes = words.grams(n)
    offsets = np.searchsorted(ngram_starts, words.bounds(len(texts))).tolist()
    sorted_hashes = (np.sort(hashes[start:end]) for start, end in pairwise(offsets))
    return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]


def deserialize_shingle_sets(serialized: pa.Array) -> list[np.ndarray]:
    """Deserialize a binary column of concatenated 64-bit hashes into one shingle set per row."""
    data, offsets = flatten_bytes(serialized)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def compute_minhash_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a row of 16-bit MinHash values per set. The fraction of matching values estimates Jaccard similarity."""
    sets = [shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets]
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    multipliers = (
        mix64(np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return (minhashes ^ (minhashes >> 16)).astype(np.uint16)


def jaccard_similarities(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray] | None = None
) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities between the sets in ``left`` and ``right``.

    Without ``right``, each left set is compared with the other left sets. Intersection sizes come from
    a product of indicator matrices, which only have columns for shingles that a compared pair shares.
    """
    sets = [*left, *(right or ())]
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), sizes)[order]
    run_bounds = np.append(find_run_starts(hashes[order]), len(hashes))
    first_set = set_ids[run_bounds[:-1]]
    last_set = set_ids[run_bounds[1:] - 1]
    is_shared = (
        (first_set < len(left)) & (last_set >= len(left))
        if right
        else first_set < last_set
    )
    freqs = np.diff(run_bounds)
    set_ids = set_ids[np.repeat(is_shared, freqs)]
    shingle_ids = np.repeat(np.arange(is_shared.sum()), freqs[is_shared])

    rows = slice(0, len(left))
    columns = slice(len(left) if right else 0, None)
    intersections = np.zeros((len(left), len(right or left)))
    for start, end in pairwise(
        [*find_run_starts(shingle_ids // _MATRIX_COLUMNS), len(shingle_ids)]
    ):
        col_idx = shingle_ids[start:end] % _MATRIX_COLUMNS
        indicators = np.zeros((len(sets), col_idx[-1] + 1), np.float32)
        indicators[set_ids[start:end], col_idx] = 1
        intersections += indicators[rows] @ indicators[columns].T
    if not right:
        np.fill_diagonal(intersections, 0)
    return intersections / (sizes[rows, None] + sizes[columns] - intersections)


def connected_components(n: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with the smallest node id in its component, given undirected edges (src, dst)."""
    labels = np.arange(n)
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
