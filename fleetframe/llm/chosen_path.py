"""Generate similarity join candidates by recursively bucketing sets on sampled MinHash tokens.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A
bucket is split by sampling a few sketch positions and grouping sets whose tokens match there.
Similar sets tend to share a child bucket, while dissimilar ones are quickly separated. Small buckets
are searched by brute-force sketch comparison. Large ones are split again along several branches to limit
false negatives. Each run is probabilistic, so enough runs execute in parallel to reach the target recall.

Spark splits each bucket until it fits in a single task, which continues the search locally.
Candidates are returned as clusters rather than pairs, so the output grows linearly with the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetframe.llm.batches import (
    repartition_and_sort,
    flatten_bytes,
    groups,
    map_batches,
    find_run_starts,
)
from fleetframe.llm.frames import checkpoint_and_cleanup
from fleetframe.llm.shingles import NUM_MINHASHES, connected_components
from fleetframe.llm.words import combine_hashes, mix64
from fleetframe.operators.skew import hot_join

TOKENS_PER_SPLIT = 3

# A bucket with more than this fraction of its parent's rows is dominated by similar sets, so splitting would not help.
_DENSE_SHARE = 1 / 3


@dataclass(frozen=True)
class SearchParams:
    """Search settings: top-level ``runs``, ``branches`` per subsequent split, and the sketch filter threshold."""

    runs: int
    branches: int
    min_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> SearchParams:
        """Choose parameters that find a pair of similarity ``threshold`` with probability ``recall`` at any split depth.

        The buckets containing both sets of a pair form a branching process, and a run misses the pair
        only if that process goes extinct. The sketch filter gets a tenth of the false negative budget.
        """
        if not (0.5 <= threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** match_counts[::-1]
        )
        min_agreement = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 10))
        collision_prob = (match_counts / NUM_MINHASHES) ** TOKENS_PER_SPLIT
        # In expectation, a pair at the threshold collides in two branches, and a pair at ``min_agreement`` in one.
        branches = math.ceil(
            max(2 / threshold**TOKENS_PER_SPLIT, 1 / collision_prob[min_agreement])
        )
        survival_prob = np.ones(len(match_counts))
        # Each split keeps at most a third of the rows, so 30 levels are enough for any table.
        for _ in range(30):
            survival_prob = 1 - (1 - collision_prob * survival_prob) ** branches
        miss_prob = np.where(
            match_counts < min_agreement, 1, 1 - collision_prob * survival_prob
        )
        runs = next(
            (
                runs
                for runs in range(1, 1000)
                if match_pmf @ miss_prob**runs <= 1 - recall
            ),
            None,
        )
        if runs is None:
            raise ValueError(
                f"A recall of {recall} is out of reach at a threshold of {threshold}."
            )
        return cls(runs, branches, min_agreement)


def find_candidate_clusters(
    sets: DataFrame, params: SearchParams, max_brute_force_rows: int, max_task_rows: int
) -> DataFrame:
    """Group ``sets`` (id, sketch) into overlapping candidate clusters, so that similar sets share a cluster.

    Return (cluster, id, least) rows, possibly with duplicates, where ``least`` is the cluster's minimum ID.
    Buckets of at most ``max_task_rows`` sets are searched within one task, and those of at most
    ``max_brute_force_rows`` are compared by brute force.
    """
    sketches = sets.select("id", "sketch")
    parents = sketches.withColumns({"bucket": F.lit(0), "size": F.lit(math.inf)})
    is_dense = F.col("size") > F.col("parent_size") * _DENSE_SHARE
    branches = params.runs
    task_sized_buckets = []
    dense_clusters = []
    while True:
        children = _split_buckets(parents, branches)
        bucket_stats = children.groupBy("bucket", "parent_size").agg(
            F.count("*").alias("size"), F.min("id").alias("least")
        )
        oversized_buckets = checkpoint_and_cleanup(
            bucket_stats.filter(F.col("size") > max_task_rows)
        )
        children = children.drop("parent_size")
        if not oversized_buckets.count():
            task_sized_buckets.append(children)
            break
        task_sized_buckets.append(
            hot_join(children, oversized_buckets, ["bucket"], "left_anti")
        )
        members = checkpoint_and_cleanup(
            hot_join(children, oversized_buckets, ["bucket"])
        )
        dense_clusters.append(
            members.filter(is_dense).select(
                F.col("bucket").alias("cluster"), "id", "least"
            )
        )
        parents = members.filter(~is_dense).join(sketches, "id")
        branches = params.branches

    # Most sets are in singleton buckets, so filter those out before joining the sketches.
    bucket_size = F.count("*").over(Window.partitionBy("bucket"))
    candidates = (
        reduce(DataFrame.union, task_sized_buckets)
        .withColumn("company", bucket_size)
        .filter("company > 1")
        .drop("company")
    )
    local_clusters = _search_buckets(
        candidates.join(sketches.hint("shuffle_hash"), "id"),
        params,
        max_brute_force_rows,
    )
    return reduce(DataFrame.unionByName, dense_clusters, local_clusters)


def _split_buckets(members: DataFrame, branches: int) -> DataFrame:
    """Assign each set to one child bucket per branch by hashing sampled sketch tokens."""

    def sample_token(sample_idx: int) -> Column:
        position = F.pmod(
            F.xxhash64("bucket", "branch", F.lit(sample_idx)), F.lit(NUM_MINHASHES)
        ).cast("int")
        return F.substring("sketch", 2 * position + 1, 2)

    return members.withColumn("branch", F.explode(F.lit(list(range(branches))))).select(
        F.xxhash64(
            "bucket", "branch", *map(sample_token, range(TOKENS_PER_SPLIT))
        ).alias("bucket"),
        "id",
        F.col("size").cast("double").alias("parent_size"),
    )


def _search_buckets(
    members: DataFrame, params: SearchParams, max_brute_force_rows: int
) -> DataFrame:
    """Find the connected components of candidates in each bucket.

    A cluster's ID is a hash of its member IDs, so duplicate clusters get the same ID.
    """

    def cluster_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in groups(batches, ["bucket"], min_rows=4096):
            bucket_ids, ids = batch["bucket"].to_numpy(), batch["id"].to_numpy()
            order = np.lexsort((ids, bucket_ids))
            ids, sketches = (
                ids[order],
                flatten_bytes(batch["sketch"])[0]
                .view(np.uint16)
                .reshape(-1, NUM_MINHASHES)[order],
            )
            labels = np.arange(len(ids))
            for src, dst in _iter_candidate_edges(
                bucket_ids.view(np.uint64), sketches, params, max_brute_force_rows
            ):
                labels = connected_components(len(ids), labels[src], labels[dst])[
                    labels
                ]
            order = np.argsort(labels, kind="stable")
            clusters = [
                cluster
                for cluster in np.split(ids[order], find_run_starts(labels[order]))
                if len(cluster) > 1
            ]
            if clusters:
                sizes = [len(cluster) for cluster in clusters]
                cluster_ids = np.array(
                    [xxh3_64_intdigest(cluster) for cluster in clusters], np.uint64
                ).view(np.int64)
                yield cluster_ids.repeat(sizes), np.concatenate(clusters), np.repeat(
                    [cluster[0] for cluster in clusters], sizes
                )

    return map_batches(
        repartition_and_sort(members, "bucket"),
        cluster_partition,
        "cluster long, id long, least long",
    )


def _iter_candidate_edges(
    bucket_ids: np.ndarray,
    sketches: np.ndarray,
    params: SearchParams,
    max_brute_force_rows: int,
) -> Iterator[np.ndarray]:
    """Split sorted buckets level by level, yielding edges between candidates as pairs of row indices."""
    row_idx, parent_size = np.arange(len(bucket_ids)), np.full(
        len(bucket_ids), math.inf
    )
    while len(row_idx):
        run_starts = find_run_starts(bucket_ids)
        run_lengths = np.diff(run_starts, append=len(row_idx))
        bucket_size = run_lengths.repeat(run_lengths)
        is_small = bucket_size <= max_brute_force_rows
        is_dense = bucket_size > parent_size * _DENSE_SHARE
        yield _find_matching_pairs(
            bucket_ids[is_small], row_idx[is_small], sketches, params.min_agreement
        )
        yield np.stack([row_idx, row_idx[run_starts].repeat(run_lengths)])[
            :, ~is_small & is_dense
        ]

        split_idx = np.flatnonzero(~is_small & ~is_dense).repeat(params.branches)
        path_hashes = combine_hashes(
            0,
            bucket_ids[split_idx],
            np.arange(len(split_idx), dtype=np.uint64) % params.branches,
        )
        positions = (
            mix64(combine_hashes(sample_idx, path_hashes)) % NUM_MINHASHES
            for sample_idx in range(TOKENS_PER_SPLIT)
        )
        child_bucket_ids = combine_hashes(
            0,
            path_hashes,
            *(sketches[row_idx[split_idx], position] for position in positions),
        )
        order = np.argsort(child_bucket_ids)
        bucket_ids, row_idx, parent_size = (
            child_bucket_ids[order],
            row_idx[split_idx[order]],
            bucket_size[split_idx[order]],
        )


def _find_matching_pairs(
    bucket_ids: np.ndarray,
    row_idx: np.ndarray,
    sketches: np.ndarray,
    min_agreement: int,
) -> np.ndarray:
    """Return the pairs of rows in the same bucket whose sketches match in at least ``min_agreement`` positions.

    The brute-force comparison is vectorized across all buckets, one row offset at a time.
    """
    matches = [np.empty((2, 0), np.intp)]
    left_idx = np.arange(len(bucket_ids))
    offset = 0
    while len(left_idx):
        offset += 1
        left_idx = left_idx[left_idx + offset < len(bucket_ids)]
        left_idx = left_idx[bucket_ids[left_idx] == bucket_ids[left_idx + offset]]
        pairs = np.stack([row_idx[left_idx], row_idx[left_idx + offset]])
        matches.append(
            pairs[
                :,
                (sketches[pairs[0]] == sketches[pairs[1]]).sum(axis=1, dtype=np.uint8)
                >= min_agreement,
            ]
        )
    return np.hstack(matches)
