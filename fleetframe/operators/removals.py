"""Dry-run image and container removals. Each request is evaluated independently.

``requests`` contains (removal_id, host, lookup_key) and the options ``forced``, ``prune`` and
``remove_volumes``. The other tables come from ``operators.current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators import lineage, volumes
from fleetframe.operators.current import CONTAINER_KEY, IMAGE_KEY
from fleetframe.operators.dependencies import build_dependency_edges
from fleetframe.operators.lookups import resolve_containers, resolve_images
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import materialize


def of_images(
    requests: DataFrame,
    images: DataFrame,
    inspections: DataFrame,
    containers: DataFrame,
) -> DataFrame:
    """Count the tags, images and bytes each request would remove. ``outcome`` is the first that applies:

    - ``not_found`` or ``ambiguous``: the key matches no image, or more than one.
    - ``untagged``: the key is one of several tags on the image, and only that tag is removed.
    - ``in_use``: a listed container uses the image. ``forced`` ignores containers that are not up.
    - ``several_names``: the key is the id of an image with several tags. ``forced`` overrides this.
    - ``has_children``: other images are built on the image.
    - ``deleted``: the image is deleted. ``prune`` also deletes its untagged, otherwise unreferenced ancestors.
    """
    ref_counts = materialize(_with_reference_counts(images, inspections, containers))
    impact = ref_counts.select(
        *IMAGE_KEY,
        F.size("tags").alias("names"),
        "size",
        "children",
        "users",
        "users_up",
    ).join(_compute_reclaimable_by_leaf(ref_counts), list(IMAGE_KEY), "left")
    resolved = resolve_images(
        requests, ref_counts, carried=["removal_id", "host", "forced", "prune"]
    )

    has_multiple_tags = F.col("names") > 1
    forced = F.col("forced")
    outcome = (
        F.when(F.col("outcome") != "found", F.col("outcome"))
        .when(has_multiple_tags & (F.col("matched_by") == "name"), "untagged")
        .when(F.when(forced, F.col("users_up")).otherwise(F.col("users")) > 0, "in_use")
        .when(has_multiple_tags & ~forced, "several_names")
        .when(F.col("children") > 0, "has_children")
        .otherwise("deleted")
    )
    evaluated = hot_join(resolved, impact, IMAGE_KEY, "left").withColumn(
        "outcome", outcome
    )
    is_deleted = F.col("outcome") == "deleted"
    is_untagged = F.col("outcome") == "untagged"
    unpruned_metrics = {"deleted_images": F.lit(1), "freed_bytes": F.col("size")}
    return evaluated.select(
        "removal_id",
        *IMAGE_KEY,
        "outcome",
        F.when(is_deleted, F.col("names"))
        .when(is_untagged, 1)
        .otherwise(0)
        .alias("removed_tags"),
        *(
            F.when(~is_deleted, 0)
            .when(F.col("prune"), F.col(name))
            .otherwise(unpruned_value)
            .alias(name)
            for name, unpruned_value in unpruned_metrics.items()
        ),
    )


def of_containers(
    requests: DataFrame, inspections: DataFrame, containers: DataFrame
) -> DataFrame:
    """Determine whether each requested container can be removed, and count its dependents and volumes.

    ``outcome`` is ``not_found``, ``ambiguous``, ``unlisted`` if its host no longer lists it, ``running``
    if it is up and ``forced`` is not set, or otherwise ``removed``. ``dependents`` counts the other listed
    containers that link to it or inherit its volumes. ``own_volumes`` counts the volumes it owns exclusively,
    which are also reported as ``removed_volumes`` if it is removed with ``remove_volumes``.
    """
    inspected = materialize(
        inspections.select(
            *CONTAINER_KEY,
            "name",
            "created",
            "mounts",
            F.struct("config.image").alias("config"),
            F.struct(
                "host_config.links", "host_config.volumes_from", "host_config.binds"
            ).alias("host_config"),
            F.struct("state.running").alias("state"),
            F.struct("network.ip_address").alias("network"),
        )
    )
    listed = materialize(containers.select(*CONTAINER_KEY, "up"))
    owned_volume_counts = (
        volumes.summarize_usage(inspected, listed)
        .filter((F.col("kind") == "volume") & F.col("owner_id").isNotNull())
        .groupBy("host", F.col("owner_id").alias("container_id"))
        .agg(F.count("*").alias("own_volumes"))
    )
    impact = listed.join(
        _count_dependents(inspected, listed), list(CONTAINER_KEY), "left"
    ).join(owned_volume_counts, list(CONTAINER_KEY), "left")
    resolved = resolve_containers(
        requests, inspected, carried=["removal_id", "host", "forced", "remove_volumes"]
    )

    outcome = (
        F.when(F.col("outcome") != "found", F.col("outcome"))
        .when(F.col("up").isNull(), "unlisted")
        .when(F.col("up") & ~F.col("forced"), "running")
        .otherwise("removed")
    )
    removes_volumes = (outcome == "removed") & F.col("remove_volumes")
    return hot_join(resolved, impact, CONTAINER_KEY, "left").select(
        "removal_id",
        *CONTAINER_KEY,
        outcome.alias("outcome"),
        *(F.zeroifnull(name).alias(name) for name in ("dependents", "own_volumes")),
        F.when(removes_volumes, F.zeroifnull("own_volumes"))
        .otherwise(0)
        .alias("removed_volumes"),
    )


def _with_reference_counts(
    images: DataFrame, inspections: DataFrame, containers: DataFrame
) -> DataFrame:
    """Add counts of each image's ``children``, listed containers (``users``) and those that are up (``users_up``)."""
    image_details = materialize(
        images.select(
            *IMAGE_KEY, "parent_id", "tags", "created", "size", "virtual_size"
        )
    )
    child_counts = (
        image_details.filter(F.col("parent_id") != "")
        .groupBy("host", F.col("parent_id").alias("image_id"))
        .agg(F.count("*").alias("children"))
    )
    usage_counts = (
        inspections.join(containers.select(*CONTAINER_KEY, "up"), list(CONTAINER_KEY))
        .groupBy(*IMAGE_KEY)
        .agg(F.count("*").alias("users"), F.count_if("up").alias("users_up"))
    )
    ref_counts = image_details.join(child_counts, list(IMAGE_KEY), "left").join(
        usage_counts, list(IMAGE_KEY), "left"
    )
    return ref_counts.fillna(0, ["children", "users", "users_up"])


def _compute_reclaimable_by_leaf(images: DataFrame) -> DataFrame:
    """Compute ``deleted_images`` and ``freed_bytes`` for removing each leaf image with pruning.

    Pruning walks up the parent chain while the parent is untagged, unused and has a single child. Once all
    other parent edges are dropped, a leaf's remaining ancestors are exactly the images pruned with it.
    """
    is_leaf = F.col("children") == 0
    is_prunable = (
        (F.col("children") == 1) & (F.col("users") == 0) & (F.size("tags") == 0)
    )
    prunable = images.filter(is_prunable).select(
        "host", F.col("image_id").alias("parent_id"), F.lit(True).alias("goes")
    )
    chains = hot_join(
        images.filter(is_leaf | is_prunable), prunable, ["host", "parent_id"], "left"
    ).withColumn("parent_id", F.when(F.col("goes"), F.col("parent_id")).otherwise(""))
    return lineage.compute_ancestry(chains).select(
        *IMAGE_KEY,
        (F.col("depth") + 1).alias("deleted_images"),
        F.col("chain_bytes").alias("freed_bytes"),
    )


def _count_dependents(inspections: DataFrame, containers: DataFrame) -> DataFrame:
    """Count the other listed containers that depend on each container."""
    listed = containers.select("host", F.col("container_id").alias("src"))
    return (
        build_dependency_edges(inspections)
        .filter(F.col("src") != F.col("dst"))
        .join(listed, ["host", "src"], "left_semi")
        .groupBy("host", F.col("dst").alias("container_id"))
        .agg(F.count_distinct("src").alias("dependents"))
    )
