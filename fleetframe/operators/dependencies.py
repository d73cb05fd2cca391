"""Per-host container dependency graphs built from links and inherited volumes.

These operators read the current inspections repeatedly; pass the materialized output of ``select_dependency_fields``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.arrays import build_struct
from fleetframe.functions.text import bare
from fleetframe.operators import graphs
from fleetframe.operators.current import CONTAINER_KEY, get_latest_by_name
from fleetframe.operators.skew import hot_join


def select_dependency_fields(inspections: DataFrame) -> DataFrame:
    """Select the inspection fields that define dependencies between containers."""
    host_config = F.struct("host_config.links", "host_config.volumes_from")
    return inspections.select(
        *CONTAINER_KEY, "name", "created", host_config.alias("host_config"), "mounts"
    )


def build_dependency_edges(inspections: DataFrame) -> DataFrame:
    """Build one edge per link or inherited volume; ``dst`` is null if the target name does not resolve."""

    def parse_link(name: Column) -> Column:
        return build_struct(
            bare_name=bare(name), inherits=F.lit(False), writable=F.lit(False)
        )

    def parse_volumes_from(entry: Column) -> Column:
        name = bare(F.substring_index(entry, ":", 1))
        return build_struct(
            bare_name=name, inherits=F.lit(True), writable=~entry.endswith(":ro")
        )

    references = F.concat(
        F.transform("host_config.links.name", parse_link),
        F.transform("host_config.volumes_from", parse_volumes_from),
    )
    name_lookup = get_latest_by_name(inspections).select(
        "host", "bare_name", F.col("container_id").alias("dst")
    )
    edges = inspections.select(
        "host", F.col("container_id").alias("src"), F.inline(references)
    )
    return hot_join(edges, name_lookup, ["host", "bare_name"], "left")


def groups(inspections: DataFrame) -> DataFrame:
    """Group containers that must migrate together into connected components, identified by their minimum id."""
    components = graphs.find_connected_components(
        build_dependency_edges(inspections), ["host"]
    ).withColumnRenamed("node", "container_id")
    other_member_counts = components.groupBy(
        "host", F.col("least").alias("group_id")
    ).agg(F.count("*").alias("others"))
    return (
        inspections.join(components, list(CONTAINER_KEY), "left")
        .select(*CONTAINER_KEY, F.coalesce("least", "container_id").alias("group_id"))
        .transform(hot_join, other_member_counts, ["host", "group_id"], "left")
        .select(
            *CONTAINER_KEY, "group_id", (F.zeroifnull("others") + 1).alias("group_size")
        )
    )


def compute_start_order(inspections: DataFrame) -> DataFrame:
    """Assign each container a start ``wave`` in topological order, or null if blocked by a dependency cycle."""
    edges = build_dependency_edges(inspections)
    is_resolved = F.col("dst").isNotNull()
    # Each name resolves to one container and each container has one name, so counting names is enough.
    dependency_counts = (
        edges.select("host", "src", "bare_name", "dst")
        .distinct()
        .groupBy("host", "src")
        .agg(
            F.count("dst").alias("dependencies"),
            F.count_if(~is_resolved).alias("unresolved"),
        )
    )
    longest_paths = graphs.compute_longest_paths(edges.filter(is_resolved), ["host"])
    is_blocked = (F.zeroifnull("dependencies") > 0) & F.col("length").isNull()
    return (
        inspections.select("host", F.col("container_id").alias("src"))
        .join(dependency_counts, ["host", "src"], "left")
        .join(longest_paths, ["host", "src"], "left")
        .select(
            "host",
            F.col("src").alias("container_id"),
            *(
                F.zeroifnull(name).alias(name)
                for name in ("dependencies", "unresolved")
            ),
            F.when(~is_blocked, F.zeroifnull("length")).cast("int").alias("wave"),
            is_blocked.alias("blocked"),
        )
    )


def inherited_mounts(inspections: DataFrame) -> DataFrame:
    """Resolve the mounts that each container inherits transitively through ``volumes_from``.

    A mount is writable if it is writable at its source and some path to it has no read-only edge. A single
    traversal computes reachability over both the full inheritance graph and its writable subgraph.
    """
    graph_keys = ["host", "writable_only"]
    volume_edges = (
        build_dependency_edges(inspections)
        .filter(F.col("inherits") & F.col("dst").isNotNull())
        .withColumn(
            "writable_only",
            F.explode(F.array_distinct(F.array(F.lit(False), "writable"))),
        )
    )
    mount_sources = inspections.filter(F.size("mounts") > 0).select(
        "host", F.col("container_id").alias("dst"), "mounts"
    )
    targets = (
        volume_edges.select(*graph_keys, "dst")
        .distinct()
        .join(mount_sources, ["host", "dst"], "left_semi")
    )
    paths = (
        graphs.compute_shortest_distances(volume_edges, targets, graph_keys)
        .filter(F.col("hops") > 0)
        .groupBy("host", "src", "dst")
        .agg(
            F.min("hops").cast("int").alias("hops"),
            F.bool_or("writable_only").alias("writable"),
        )
    )
    return paths.join(
        mount_sources.select("host", "dst", F.inline("mounts")), ["host", "dst"]
    ).select(
        "host",
        F.col("src").alias("container_id"),
        F.col("dst").alias("source_id"),
        "container_path",
        "host_path",
        "hops",
        (F.col("rw") & F.col("writable")).alias("rw"),
    )
