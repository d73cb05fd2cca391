"""Find near-duplicate documents with a Jaccard similarity self-join on word n-grams (shingles).

Documents are first deduplicated by shingle set. ``chosen_path`` generates candidate clusters from
the distinct sets, which are then verified by exact comparison. Sets with a common neighbour are
grouped into size-bounded blocks, and a set is compared against a block only if they share a cluster.
Each pair of blocks maps to exactly one tile, so each edge is counted once without shuffling any pairs.
In a large near-duplicate cluster, ``cliques`` infers the edges among sets close to the centroid, so
only the remaining pairs need comparing, across as many tiles as required.

Texts are lowercased and split on whitespace, and are never truncated. A text shorter than one shingle
forms a single shingle. Null and blank texts have no shingles and match nothing. Ids are integers.
Rows with a null id are excluded from matching, and rows that share an id are treated as one document,
with one of their texts chosen deterministically. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetframe.llm.batches import (
    repartition_and_sort,
    groups,
    map_batches,
    apply_text_udf,
    find_run_starts,
)
from fleetframe.llm.chosen_path import SearchParams, find_candidate_clusters
from fleetframe.llm.cliques import find_clique_members
from fleetframe.llm.frames import (
    broadcast_if_small,
    column,
    checkpoint_and_cleanup,
    temp_column_name,
)
from fleetframe.llm.shingles import (
    connected_components,
    shingle_sets,
    jaccard_similarities,
    compute_minhash_sketches,
    deserialize_shingle_sets,
)
from fleetframe.operators.graphs import find_connected_components
from fleetframe.operators.ordered import get_last_per_group
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import staged

# Minimum weight of a set, in shingles. This bounds a block's row count as well as its size in bytes.
_MIN_WEIGHT = 512
# Clique detection runs on blocking keys that span at least this many blocks. Below that, direct comparison is cheaper.
_LARGE_CLUSTER_BLOCKS = 3
_TILE_KEYS = ("low_block", "high_block")
_SUMMARY_SCHEMA = "struct<fingerprint binary, size long, sketch binary>"


class _Tile(NamedTuple):
    """The sets in one tile, sorted by id, and the edges between them as index pairs (``one``, ``other``)."""

    ids: np.ndarray
    copies: np.ndarray
    one: np.ndarray
    other: np.ndarray
    similarity: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose ``n``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. The last three fields limit how much a task loads and compares at once.
    """

    threshold: float = 0.8
    n: int = 5
    recall: float = 0.9999
    id_col: str = "doc_id"
    text_col: str = "text"
    bucket_rows: int = 128
    task_rows: int = 20_000
    block_shingles: int = 1 << 19

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document, with its id and near-duplicate class.

        ``class_id`` is the minimum id in its connected component. ``n_links`` counts the other documents similar
        to it, including exact duplicates. ``copy_of`` is the minimum id with the same shingle set.
        """
        doc_summaries, sets = self._distinct_sets(docs)
        compare_tiles = partial(_compare_tiles, threshold=self.threshold)

        def count_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for rows in groups(batches, _TILE_KEYS, min_rows=256):
                yield np.hstack(
                    [_count_tile_edges(tile) for tile in compare_tiles(rows)]
                )

        candidates = self._with_cliques(docs, self._candidates(sets))
        tile_edge_counts = map_batches(
            self._tiles(docs, candidates),
            count_edges,
            "id long, root long, linked long",
        )
        edge_counts = tile_edge_counts.unionByName(_count_clique_edges(candidates))
        edge_totals = edge_counts.groupBy("id").agg(
            F.sum("linked").alias("linked"), F.collect_set("root").alias("roots")
        )
        set_stats = checkpoint_and_cleanup(
            sets.join(edge_totals, "id", "left").select(
                "fingerprint",
                "roots",
                F.coalesce(F.array_min("roots"), "id").alias("node"),
                (F.zeroifnull("linked") + F.col("copies") - 1).alias("n_links"),
                F.col("id").alias("copy_of"),
            )
        )
        # Components are already resolved within each tile, so only roots of sets that span tiles need merging.
        root_edges = set_stats.select(
            F.col("node").alias("src"), F.explode("roots").alias("dst")
        )
        set_components = hot_join(
            set_stats, find_connected_components(root_edges, []), ["node"], "left"
        )
        return hot_join(
            doc_summaries.select("id", "fingerprint"),
            set_components,
            ["fingerprint"],
            "left",
        ).select(
            F.col("id").alias(self.id_col),
            F.coalesce("least", "node", "id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
            F.coalesce("copy_of", "id").alias("copy_of"),
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return all edges (``left_id`` < ``right_id``, ``similarity``) between distinct shingle sets.

        Exact duplicates are represented by their minimum id (``copy_of`` in ``classes``). A large near-duplicate
        cluster can have quadratically many edges, which ``classes`` only counts.
        """
        compare_tiles = partial(_compare_tiles, threshold=self.threshold)

        def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for rows in groups(batches, _TILE_KEYS):
                for ids, _, src, dst, similarity in compare_tiles(rows):
                    yield ids[np.minimum(src, dst)], ids[
                        np.maximum(src, dst)
                    ], similarity

        tiles = self._tiles(docs, self._candidates(self._distinct_sets(docs)[1]))
        return map_batches(
            tiles, emit_edges, "left_id long, right_id long, similarity double"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row with the minimum id from each class, plus all rows with a null id. Rows are not modified."""
        doc_id = column(self.id_col)
        row_col = temp_column_name()
        duplicate_ids = checkpoint_and_cleanup(
            self.classes(docs)
            .filter(doc_id != F.col("class_id"))
            .select(doc_id.alias("id"))
        )
        rows = self._texts(docs, F.struct("*").alias(row_col)).drop("text")
        deduplicated = get_last_per_group(
            rows.join(duplicate_ids, "id", "left_anti"), ["id"], ["check"]
        )
        return deduplicated.select(f"{row_col}.*").union(docs.filter(doc_id.isNull()))

    def _texts(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        doc_id = column(self.id_col).cast("long")
        text = column(self.text_col)
        return docs.filter(doc_id.isNotNull()).select(
            doc_id.alias("id"),
            F.xxhash64(text).alias("check"),
            text.alias("text"),
            *extra_cols,
        )

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-document fingerprints, and the distinct shingle sets with their minimum id and document count."""
        summary = apply_text_udf(
            partial(_summarise_texts, n=self.n), _SUMMARY_SCHEMA, F.col("text")
        )
        summarised = (
            self._texts(docs)
            .select("id", "check", summary.alias("set"))
            .select("id", "check", "set.*")
        )
        doc_summaries = checkpoint_and_cleanup(summarised)
        if doc_summaries.groupBy("id").count().filter("count > 1").count():
            doc_summaries = checkpoint_and_cleanup(
                get_last_per_group(doc_summaries, ["id"], ["check"])
            )
        sets = (
            doc_summaries.filter("size > 0")
            .groupBy("fingerprint")
            .agg(
                F.min(F.struct("id", "check", "size", "sketch")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        return doc_summaries, checkpoint_and_cleanup(
            sets.select("fingerprint", "first.*", "copies")
        )

    def _shingles(self) -> Column:
        return apply_text_udf(
            partial(_serialize_shingle_sets, n=self.n), "binary", F.col("text")
        ).alias("shingles")

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return the sets that belong to candidate ``clusters``, with ``clique`` set to null.

        The blocking key ``home`` is the minimum id across all of a set's clusters.
        """
        search_params = SearchParams.for_recall(self.threshold, self.recall)
        candidates = checkpoint_and_cleanup(
            find_candidate_clusters(
                sets, search_params, self.bucket_rows, self.task_rows
            )
            .groupBy("id")
            .agg(
                F.min("least").alias("home"), F.collect_set("cluster").alias("clusters")
            )
            .join(sets.select("id", "check", "size", "copies"), "id")
        )
        return candidates.withColumn("clique", F.lit(None).cast("long"))

    def _large_homes(self, candidates: DataFrame, min_blocks: int) -> DataFrame:
        """Return the blocking keys (``home``) that span at least ``min_blocks`` blocks, with the count as ``parts``."""
        n_blocks = F.ceil(
            F.sum(F.greatest("size", F.lit(_MIN_WEIGHT))) / self.block_shingles
        )
        return checkpoint_and_cleanup(
            candidates.groupBy("home")
            .agg(n_blocks.alias("parts"))
            .filter(F.col("parts") >= min_blocks)
        )

    def _with_cliques(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Assign a ``clique`` to sets near the centroid of a large cluster, and give each clique its own blocking key."""
        large_clusters = self._large_homes(candidates, _LARGE_CLUSTER_BLOCKS)
        if not large_clusters.count():
            return candidates
        is_sampled = (F.pmod(F.xxhash64("id"), "parts") == 0).alias("sampled")
        cluster_members = candidates.join(large_clusters, "home").select(
            "id", "check", F.col("home").alias("crowd"), is_sampled
        )
        texts = self._texts(docs).join(
            broadcast_if_small(checkpoint_and_cleanup(cluster_members)), ["id", "check"]
        )
        unique_texts = get_last_per_group(texts, ["id"], ["check"])
        with staged(
            unique_texts.select("id", "crowd", "sampled", self._shingles())
        ) as cluster_shingles:
            clique_members = find_clique_members(cluster_shingles, self.threshold)
        return (
            candidates.drop("clique")
            .join(clique_members, "id", "left")
            .withColumn("home", F.xxhash64("home", "clique"))
        )

    def _tiles(self, docs: DataFrame, candidates: DataFrame) -> DataFrame:
        """Replicate each candidate's shingles per block it must be compared against, partitioned and sorted by tile."""
        block = F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("block")
        block_assignments = candidates.join(
            self._large_homes(candidates, 2), "home", "left"
        ).select(
            "id",
            "check",
            "copies",
            block,
            F.struct("clique").alias("side"),
            F.explode("clusters").alias("cluster"),
        )
        comparisons = (
            hot_join(
                block_assignments,
                _get_blocks_to_compare(block_assignments),
                ["cluster", "side"],
            )
            .groupBy("id")
            .agg(
                *(F.min(name).alias(name) for name in ("copies", "block")),
                F.min("check").alias("wanted"),
                F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"),
            )
        )
        # Compare with XOR: an equality would become a join key, and both sides would lose their partitioning by id.
        texts = (
            self._texts(docs)
            .join(comparisons.hint("shuffle_hash"), "id")
            .filter("(check ^ wanted) = 0")
        )
        tile_rows = (
            get_last_per_group(texts, ["id"], ["block"])
            .select("id", "copies", "block", self._shingles(), "blocks")
            .withColumn("other_block", F.explode("blocks"))
            .withColumn("low_block", F.least("block", "other_block"))
            .withColumn("high_block", F.greatest("block", "other_block"))
        )
        return repartition_and_sort(
            tile_rows.drop("blocks", "other_block"), *_TILE_KEYS
        )


def _get_blocks_to_compare(block_assignments: DataFrame) -> DataFrame:
    """For each cluster and ``side`` (a nullable clique id), return the cluster's ``blocks`` outside that clique."""
    cluster_blocks = F.col("present")
    clique = F.col("side.clique")
    other_blocks = F.filter(
        cluster_blocks,
        lambda entry: F.coalesce(entry["side"]["clique"] != clique, F.lit(True)),
    )
    return (
        block_assignments.groupBy("cluster")
        .agg(F.collect_set(F.struct("side", "block")).alias("present"))
        .withColumn("side", F.explode(F.array_distinct(cluster_blocks["side"])))
        .select("cluster", "side", other_blocks["block"].alias("blocks"))
        .filter(F.size("blocks") > 0)
    )


def _count_clique_edges(candidates: DataFrame) -> DataFrame:
    """Count the edges within each clique, returning the same fields as ``_count_tile_edges``."""
    members = candidates.filter(F.col("clique").isNotNull()).select(
        "id", "clique", "copies"
    )
    totals = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    degree = (F.col("total") - F.col("copies")).alias("linked")
    return hot_join(members, totals, ["clique"]).select("id", "root", degree)


def _summarise_texts(texts: list[str], n: int) -> list[tuple]:
    sets = shingle_sets(texts, n)
    return [
        (xxh3_128_digest(shingles), len(shingles), sketch.tobytes())
        for shingles, sketch in zip(sets, compute_minhash_sketches(sets))
    ]


def _serialize_shingle_sets(texts: list[str], n: int) -> list[bytes]:
    return [shingles.tobytes() for shingles in shingle_sets(texts, n)]


def _compare_tiles(rows: pa.RecordBatch, threshold: float) -> Iterator[_Tile]:
    """Compare the two blocks of each tile in ``rows``. A diagonal tile compares one block with itself."""
    ids, copies, block, low_block, high_block = (
        rows[name].to_numpy() for name in ("id", "copies", "block", *_TILE_KEYS)
    )
    sets = deserialize_shingle_sets(rows["shingles"])
    for indices in np.split(
        np.lexsort((ids, high_block, low_block)),
        find_run_starts(low_block, high_block)[1:],
    ):
        left, right = (
            np.flatnonzero(block[indices] == side[indices])
            for side in (low_block, high_block)
        )
        if low_block[indices[0]] == high_block[indices[0]]:
            similarity = np.triu(jaccard_similarities([sets[i] for i in indices]))
        else:
            similarity = jaccard_similarities(
                [sets[i] for i in indices[left]], [sets[i] for i in indices[right]]
            )
        src, dst = np.nonzero(similarity >= threshold)
        yield _Tile(
            ids[indices], copies[indices], left[src], right[dst], similarity[src, dst]
        )


def _count_tile_edges(tile: _Tile) -> np.ndarray:
    """Return the id, tile-local component root (minimum id) and similar-document count of each set with an edge."""
    ids, copies, src, dst, _ = tile
    degree = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    return np.stack(
        [ids, ids[connected_components(len(ids), src, dst)], degree.astype(np.int64)]
    )[:, degree > 0]
