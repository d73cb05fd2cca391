"""Graph algorithms implemented as joins and aggregations over edges (``src``, ``dst``) within a ``scope``.

Paths may be thousands of edges long and may contain cycles. Each iteration doubles the distance covered
instead of advancing one hop, and materializes its state, so losing an executor repeats at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import (
    iterate_until_converged,
    materialize,
    iterate_pending_rows,
)


def compute_shortest_distances(
    edges: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Compute the minimum ``hops`` from every node to each reachable target ``dst`` (0 from a target to itself).

    The state holds only the distances found so far and jumps of exactly 2^k hops. This avoids
    enumerating all pairs of nodes, and each result is written once.
    """
    jumps = edges.select(
        *scope,
        "src",
        "dst",
        F.lit(1).cast("long").alias("hops"),
        F.lit(False).alias("found"),
    )
    distances = targets.select(
        *scope,
        F.col("dst").alias("src"),
        "dst",
        F.lit(0).cast("long").alias("hops"),
        F.lit(True).alias("found"),
    )

    def extend_paths(jumps: DataFrame, distances: DataFrame) -> DataFrame:
        prefixes = jumps.select(
            *scope,
            F.col("src").alias("origin"),
            F.col("dst").alias("src"),
            F.col("hops").alias("jumped"),
        )
        extended = prefixes.join(jumps.unionByName(distances), [*scope, "src"]).select(
            *scope,
            F.col("origin").alias("src"),
            "dst",
            (F.col("jumped") + F.col("hops")).alias("hops"),
            "found",
        )
        keys = [*scope, "src", "dst", "found"]
        return (
            extended.groupBy(*keys)
            .agg(F.min("hops").alias("hops"))
            .join(distances, keys, "left_anti")
        )

    # Shortest distances form a contiguous range, so it is safe to stop once an iteration finds no new ones.
    state = iterate_pending_rows(
        jumps.unionByName(distances).distinct(), extend_paths, F.col("found")
    )
    return state.filter("found").select(*scope, "src", "dst", "hops")


def find_connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` to the minimum node of its component (``least``), omitting the minimum node itself.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never add edges and need a logarithmic number of iterations.
    """

    def with_min_neighbour(neighbours: DataFrame) -> DataFrame:
        """Add the minimum of the node and all its neighbours to each (node, other) pair."""
        min_neighbours = neighbours.groupBy(*scope, "node").agg(
            F.least(F.min("other"), F.col("node")).alias("least")
        )
        return hot_join(neighbours, min_neighbours, [*scope, "node"])

    def apply_star_steps(links: DataFrame) -> DataFrame:
        reversed_links = links.select(
            *scope, F.col("other").alias("node"), F.col("node").alias("other")
        )
        large_star = (
            with_min_neighbour(links.unionByName(reversed_links))
            .filter(F.col("other") > F.col("node"))
            .select(*scope, F.col("other").alias("node"), F.col("least").alias("other"))
        )
        relinked_node = F.when(
            F.col("other") == F.col("least"), F.col("node")
        ).otherwise(F.col("other"))
        return (
            with_min_neighbour(large_star)
            .select(*scope, relinked_node.alias("node"), F.col("least").alias("other"))
            .distinct()
        )

    def is_star_forest(links: DataFrame) -> bool:
        """Return whether every node with an outgoing edge appears in no other edge."""
        endpoints = links.select(
            *scope, F.posexplode(F.array("node", "other")).alias("side", "end")
        )
        degrees = endpoints.groupBy(*scope, "end").agg(
            F.min("side").alias("side"), F.count("*").alias("links")
        )
        return degrees.filter("side = 0 AND links > 1").count() == 0

    links = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(
            *scope,
            F.greatest("src", "dst").alias("node"),
            F.least("src", "dst").alias("other"),
        )
        .distinct()
    )
    fingerprint = F.when(
        F.count("*") > 0,
        F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*links.columns))),
    )
    return iterate_until_converged(
        links, apply_star_steps, fingerprint, is_star_forest
    ).withColumnRenamed("other", "least")


def compute_longest_paths(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Compute the ``length`` of the longest path from each ``src``, or null if it reaches a cycle.

    A node's length is the maximum of its terms: a constant, and ``length`` plus the length of each pending
    ``dst``. Each iteration turns terms that refer to settled nodes into constants and replaces every other
    ``dst`` with its own terms. This doubles the distance covered, so a path of length n takes about log2(n)
    iterations in any graph. The cost is one term per pending node at exactly that distance, which can be
    high in a deep and wide graph.
    """
    is_pending = F.col("dst").isNotNull()
    length = F.col("length")

    def merge_terms(terms: DataFrame) -> DataFrame:
        return terms.groupBy(*scope, "src", "dst").agg(F.max("length").alias("length"))

    def mark_settled(terms: DataFrame) -> DataFrame:
        return merge_terms(terms).withColumn(
            "settled", F.count("dst").over(Window.partitionBy(*scope, "src")) == 0
        )

    def substitute_terms(
        terms: DataFrame, known_terms: DataFrame, is_leaf_if_unknown: bool = False
    ) -> DataFrame:
        """Replace each pending ``dst`` with its terms from ``known_terms``, if it has any."""
        successors = known_terms.select(
            *scope,
            F.col("src").alias("dst"),
            F.col("dst").alias("next"),
            length.alias("further"),
        )
        keep_dst = F.col("further").isNull() & F.lit(not is_leaf_if_unknown)
        extended = hot_join(
            terms.filter(is_pending), successors, [*scope, "dst"], "left"
        ).select(
            *scope,
            "src",
            F.when(keep_dst, F.col("dst")).otherwise(F.col("next")).alias("dst"),
            (length + F.zeroifnull("further")).alias("length"),
        )
        return extended.unionByName(terms.filter(~is_pending).select(*extended.columns))

    def extend_paths(terms: DataFrame, settled: DataFrame) -> DataFrame:
        resolved = merge_terms(substitute_terms(terms, settled))
        return mark_settled(substitute_terms(resolved, resolved))

    # If an iteration settles no node, every pending node depends on another pending node, and therefore on a cycle.
    unit_edges = materialize(
        edges.select(
            *scope, "src", "dst", F.lit(1).cast("long").alias("length")
        ).distinct()
    )
    self_loops = unit_edges.select(
        *scope, "src", F.col("src").alias("dst"), F.lit(0).alias("length")
    ).distinct()
    terms = iterate_pending_rows(
        mark_settled(substitute_terms(unit_edges, self_loops, is_leaf_if_unknown=True)),
        extend_paths,
        F.col("settled"),
    )
    return terms.groupBy(*scope, "src").agg(
        F.max(F.when(F.col("settled"), length)).alias("length")
    )
