"""Image lineage: the parent-child trees of the images on each host.

Parent references can be dangling or cyclic. Traversal uses pointer jumping: each iteration replaces an
image's ancestor pointer with that ancestor's own, so a chain of n images takes about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators import graphs
from fleetframe.operators.current import CONTAINER_KEY, IMAGE_KEY
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import iterate_pending_rows


def compute_ancestry(images: DataFrame) -> DataFrame:
    """Compute each image's root, depth, total size and nearest tagged ancestor. All are null if it has no root."""
    initial_state = images.select(
        *IMAGE_KEY,
        _parent_id().alias("next_id"),
        F.lit(False).alias("broken"),
        F.col("image_id").alias("root_id"),
        F.lit(0).alias("depth"),
        F.col("size").alias("chain_bytes"),
        F.lit(None).cast("string").alias("base_id"),
        (F.size("tags") > 0).alias("tagged"),
    )

    def extend_chains(pending: DataFrame, resolved: DataFrame) -> DataFrame:
        ancestor = F.col("up")
        updates = {
            "root_id": ancestor["root_id"],
            "depth": F.try_add(F.col("depth") + 1, ancestor["depth"]),
            "chain_bytes": F.try_add("chain_bytes", ancestor["chain_bytes"]),
            "base_id": F.coalesce(
                "base_id",
                F.when(ancestor["tagged"], ancestor["image_id"]),
                ancestor["base_id"],
            ),
        }
        return _join_next_ancestor(pending, pending.unionByName(resolved)).select(
            *IMAGE_KEY,
            ancestor["next_id"].alias("next_id"),
            F.coalesce(ancestor["broken"], F.lit(True)).alias("broken"),
            *(
                F.when(ancestor.isNull(), F.col(name)).otherwise(value).alias(name)
                for name, value in updates.items()
            ),
            "tagged",
        )

    # Each iteration resolves at least one acyclic chain while any remain, so chains left pending are cyclic.
    is_resolved = F.col("next_id").isNull()
    return iterate_pending_rows(initial_state, extend_chains, is_resolved).select(
        *IMAGE_KEY,
        F.when(~is_resolved, "cyclic")
        .when(F.col("broken"), "broken")
        .otherwise("rooted")
        .alias("chain_status"),
        *(
            F.when(is_resolved, F.col(name)).alias(name)
            for name in ("root_id", "depth", "chain_bytes", "base_id")
        ),
    )


def build_prune_plan(
    images: DataFrame, inspections: DataFrame, containers: DataFrame
) -> DataFrame:
    """Return the images that can be deleted, with ``round_no`` ordering children before parents.

    An image can be deleted if neither it nor any descendant is tagged or in use, and it is not in a cycle.
    It is deleted one round after its last descendant, so its round is its height in the tree plus one.
    """
    in_use = (
        inspections.join(containers, list(CONTAINER_KEY), "left_semi")
        .select(*IMAGE_KEY, F.lit(True).alias("in_use"))
        .distinct()
    )
    initial_state = images.join(in_use, list(IMAGE_KEY), "left").select(
        *IMAGE_KEY,
        "size",
        _parent_id().alias("next_id"),
        F.lit(1).cast("long").alias("span"),
        F.lit(0).cast("long").alias("height"),
        ((F.size("tags") > 0) | F.col("in_use").isNotNull()).alias("kept"),
        F.lit(True).alias("growing"),
        F.lit(False).alias("settled"),
    )
    # An image settles once updates from deeper descendants stop, and stays pending while it has an ancestor to update.
    is_growing = F.col("height_below").isNotNull()
    is_newly_settled = F.col("growing") & ~is_growing
    is_pending = is_growing | F.col("up.next_id").isNotNull()

    def propagate_to_ancestors(nodes: DataFrame, _: DataFrame) -> DataFrame:
        descendant_stats = nodes.groupBy(
            "host", F.col("next_id").alias("image_id")
        ).agg(
            F.max(F.col("height") + F.col("span")).alias("height_below"),
            F.bool_or("kept").alias("kept_below"),
        )
        return (
            _with_next_ancestor(nodes)
            .join(descendant_stats, list(IMAGE_KEY), "left")
            .select(
                *IMAGE_KEY,
                "size",
                "up.next_id",
                (F.col("span") * 2).alias("span"),
                F.greatest("height", "height_below").alias("height"),
                F.greatest("kept", "kept_below").alias("kept"),
                is_growing.alias("growing"),
                F.explode(
                    F.array_compact(
                        F.array(
                            F.when(is_newly_settled, True), F.when(is_pending, False)
                        )
                    )
                ).alias("settled"),
            )
        )

    # Only images in a cycle receive descendant updates indefinitely, so only they never settle.
    nodes = iterate_pending_rows(
        initial_state, propagate_to_ancestors, F.col("settled")
    )
    return nodes.filter(F.col("settled") & ~F.col("kept")).select(
        *IMAGE_KEY, (F.col("height") + 1).cast("int").alias("round_no"), "size"
    )


def compute_impact(images: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count the hosts, derived images and running containers affected by each image that is tagged on any host."""
    base_images = (
        images.groupBy("image_id")
        .agg(F.min(F.array_min("tags")).alias("image"), F.count("*").alias("hosts"))
        .filter(F.col("image").isNotNull())
    )
    parent_edges = images.select(
        "host", F.col("image_id").alias("src"), _parent_id().alias("dst")
    ).dropna()
    targets = hot_join(images, base_images, ["image_id"], "left_semi").select(
        "host", F.col("image_id").alias("dst")
    )
    running_counts = (
        inspections.filter("state.running")
        .groupBy("host", F.col("image_id").alias("src"))
        .agg(F.count("*").alias("containers"))
    )
    impact = (
        graphs.compute_shortest_distances(parent_edges, targets, ["host"])
        .join(running_counts, ["host", "src"], "left")
        .groupBy(F.col("dst").alias("image_id"))
        .agg(
            F.count_distinct(F.when(F.col("hops") > 0, F.col("src"))).alias(
                "derived_images"
            ),
            F.sum(F.zeroifnull("containers")).alias("containers"),
            F.count_distinct(F.when(F.col("containers") > 0, F.col("host"))).alias(
                "container_hosts"
            ),
        )
    )
    return base_images.join(impact, "image_id")


def _parent_id() -> Column:
    return F.nullif("parent_id", F.lit(""))


def _with_next_ancestor(nodes: DataFrame) -> DataFrame:
    """Add the image row referenced by ``next_id`` as the struct ``up``, or null if there is none."""
    has_next = F.col("next_id").isNotNull()
    return _join_next_ancestor(nodes.filter(has_next), nodes).unionByName(
        nodes.filter(~has_next), allowMissingColumns=True
    )


def _join_next_ancestor(descendants: DataFrame, nodes: DataFrame) -> DataFrame:
    ancestors = nodes.select(
        "host", F.col("image_id").alias("next_id"), F.struct(*nodes.columns).alias("up")
    )
    return hot_join(descendants, ancestors, ["host", "next_id"], "left")
