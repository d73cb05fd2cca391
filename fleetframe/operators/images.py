"""Reports on image storage, usage and tags across the fleet.

``containers``, ``images`` and ``inspections`` are the tables produced by ``operators.current``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import image_names
from fleetframe.functions.text import short_id
from fleetframe.operators.current import (
    CONTAINER_KEY,
    IMAGE_KEY,
    explode_image_tags,
    get_running_inspections,
)
from fleetframe.operators.skew import hot_join


def normalize_names(df: DataFrame, column: str) -> DataFrame:
    """Replace an image name column with its four components, the canonical name and an error reason."""
    name, image = F.col(column), F.col("image")
    validated = df.withColumn(
        "error_reason", image_names.error_reason(name)
    ).withColumn(
        "image", F.when(F.col("error_reason").isNull(), image_names.canonical(name))
    )
    return validated.select(
        *df.drop(column).columns,
        image_names.registry(image).alias("registry"),
        image_names.extract_namespace(image).alias("namespace"),
        image_names.repository(image).alias("repository"),
        image_names.extract_tag(image).alias("tag"),
        "image",
        image_names.strip_tag(image).alias("name_without_tag"),
        "error_reason",
    )


def list_images(images: DataFrame, show_all: Column | bool = False) -> DataFrame:
    """List images, excluding intermediate layers (untagged parents of another image) unless ``show_all`` is true."""
    parents = (
        images.filter(
            (F.col("parent_id") != "") & (F.col("parent_id") != F.col("image_id"))
        )
        .select(
            "host", F.col("parent_id").alias("image_id"), F.lit(True).alias("is_parent")
        )
        .distinct()
    )
    is_intermediate = F.col("is_parent").isNotNull() & (F.size("tags") == 0)
    return (
        images.join(parents, list(IMAGE_KEY), "left")
        .filter(F.lit(show_all) | ~is_intermediate)
        .select(
            F.lit(show_all).alias("show_all"),
            *IMAGE_KEY,
            "parent_id",
            "tags",
            "created",
            "size",
            "virtual_size",
        )
    )


def build_tag_index(images: DataFrame) -> DataFrame:
    """One row per image and tag; an untagged image keeps one row, named ``<none>:<none>``."""
    image = F.coalesce("named", F.lit(image_names.UNTAGGED))
    return images.select(*IMAGE_KEY, F.explode_outer("tags").alias("named")).select(
        *IMAGE_KEY,
        image.alias("image"),
        short_id("image_id").alias("short_id"),
        image_names.strip_tag(image).alias("name_without_tag"),
        image_names.extract_tag(image).alias("tag"),
        F.col("named").isNull().alias("untagged"),
    )


def summarize_usage(containers: DataFrame) -> DataFrame:
    """Count containers, running containers, hosts and published bindings per canonical image name."""
    # The input is already partitioned by host, so the first aggregation needs no extra shuffle.
    per_host = containers.groupBy("host", "image").agg(
        F.count("*").alias("containers"),
        F.count_if("up").alias("running"),
        F.sum(F.size(F.flatten("ports.bindings"))).alias("published_bindings"),
    )
    return per_host.groupBy("image").agg(
        F.sum("containers").alias("containers"),
        F.sum("running").alias("running"),
        F.count("*").alias("hosts"),
        F.sum("published_bindings").alias("published_bindings"),
    )


def detect_tag_drift(images: DataFrame) -> DataFrame:
    """Find tags that resolve to multiple images across the fleet, with each image's share of the hosts."""
    tag_versions = (
        explode_image_tags(images)
        .groupBy("image", "image_id")
        .agg(F.count("*").alias("hosts"), F.max("created").alias("created"))
    )
    # Aggregate instead of using a window to avoid skew: a tag built locally on every host has one image id per host.
    drifted_tags = (
        tag_versions.groupBy("image")
        .agg(
            F.count("*").alias("meanings"),
            F.sum("hosts").alias("all_hosts"),
            F.max(F.struct("created", "image_id"))["image_id"].alias("newest_id"),
        )
        .filter(F.col("meanings") > 1)
    )
    return hot_join(tag_versions, drifted_tags, ["image"]).select(
        *tag_versions.columns,
        (F.col("image_id") == F.col("newest_id")).alias("is_newest"),
        (F.col("hosts") / F.col("all_hosts")).alias("share"),
    )


def find_stale_containers(
    inspections: DataFrame, containers: DataFrame, images: DataFrame
) -> DataFrame:
    """Find running containers whose image tag is missing from their host or now resolves to a different image."""
    running = get_running_inspections(inspections, containers).select(
        *CONTAINER_KEY, "config.image", F.col("image_id").alias("running_image_id")
    )
    tags = explode_image_tags(images).select(
        "host", "image", F.col("image_id").alias("running_image_id")
    )
    tagged_images = tags.groupBy("host", "image").agg(
        F.min("running_image_id").alias("tagged_image_id")
    )
    finding = F.when(F.col("tagged_image_id").isNull(), "tag_missing").otherwise(
        "tag_moved"
    )
    return (
        running.transform(hot_join, tags, tags.columns, "left_anti")
        .transform(hot_join, tagged_images, ["host", "image"], "left")
        .select(*running.columns, "tagged_image_id", finding.alias("finding"))
    )


def compute_disk_usage(images: DataFrame, prune_plan: DataFrame) -> DataFrame:
    """Compute each host's image disk usage and the bytes that the ``lineage.build_prune_plan`` plan would free.

    ``stored_bytes`` counts every layer once. ``unshared_bytes`` is the space the tagged images would use
    if they shared no layers.
    """
    is_prunable = F.col("round_no").isNotNull()
    totals = (
        images.join(prune_plan.drop("size"), list(IMAGE_KEY), "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("images"),
            F.try_sum("size").alias("stored_bytes"),
            F.try_sum(
                F.when(F.size("tags") > 0, F.col("virtual_size")).otherwise(0)
            ).alias("unshared_bytes"),
            F.count_if(is_prunable).alias("prunable_images"),
            F.try_sum(F.when(is_prunable, F.col("size")).otherwise(0)).alias(
                "prunable_bytes"
            ),
        )
    )
    return totals.withColumn(
        "prunable_share", F.try_divide("prunable_bytes", "stored_bytes")
    )
