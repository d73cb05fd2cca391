"""Jobs for images: names, listings, lookups, usage and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.image_names import try_canonicalize
from fleetframe.operators import (
    changes,
    current,
    decode,
    images,
    lineage,
    lookups,
    quarantine,
    reach,
    removals,
    similarity,
)
from fleetframe.plans import inputs
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, materialize
from fleetframe.sources.tables import read_captures, read_table


def image_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the images that the fleet runs, with host and published port counts."""
    return images.summarize_usage(inputs.load_current_containers(spark, data_dir))


def list_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    show_all: bool | None = None,
) -> DataFrame:
    """List each host's images: with intermediate layers if ``show_all`` is true, without if false, both by default.

    Writes the ``images`` table, and routes invalid elements of the latest lists to ``quarantine``.
    """
    output_path = inputs.resolve_output_folder(spark, output_dir)
    latest_lists = current.newest_lists(read_captures(spark, data_dir), "image_list")
    with cached(quarantine.clear_valid_bodies(decode.images(latest_lists))) as decoded:
        outputs.publish(quarantine.rejected(decoded), f"{output_path}/quarantine")
        latest_images = current.get_latest_images(quarantine.get_valid_records(decoded))
        listings = latest_images.withColumn(
            "show_all",
            F.explode(F.lit([False, True] if show_all is None else [show_all])),
        )
        return outputs.publish(
            images.list_images(listings, F.col("show_all")), f"{output_path}/images"
        )


def normalize_image_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each name in ``image_refs`` into its components and canonical form, or report why it is invalid."""
    return images.normalize_names(
        read_table(spark, data_dir, "image_refs").drop("host"), "image_ref"
    )


def image_tag_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each host's images by tag and short id."""
    return images.build_tag_index(inputs.load_current_images(spark, data_dir))


def resolve_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the images in ``lookup_keys`` by full id, name or short id."""
    return lookups.resolve_images(
        inputs.lookup_keys(spark, data_dir, "image"),
        inputs.load_current_images(spark, data_dir),
    )


def match_registry_logins(
    spark: SparkSession,
    data_dir: str,
    *,
    default_url: str = lookups.DEFAULT_REGISTRY_URL,
) -> DataFrame:
    """Match each valid name in ``image_refs`` to the registry login it would use on its host."""
    refs = read_table(spark, data_dir, "image_refs")
    canonical_refs = refs.select(
        "ref_id", "host", try_canonicalize(F.col("image_ref")).alias("image")
    )
    return lookups.match_logins(
        canonical_refs.dropna(subset="image"),
        inputs.logins(spark, data_dir),
        default_url,
    ).drop("host")


def plan_retags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ``retag_requests`` against each host's images for missing sources and conflicts."""
    return lookups.plan_retags(
        read_table(spark, data_dir, "retag_requests"),
        _materialize_images(spark, data_dir),
    )


def plan_image_removals(
    spark: SparkSession, data_dir: str, *, force: bool = False, prune: bool = True
) -> DataFrame:
    """Check whether the images in ``removal_requests`` can be removed, and how many bytes each would free.

    ``force`` and ``prune`` are the defaults for requests that do not set them.
    """
    return removals.of_images(
        inputs.removal_requests(spark, data_dir, "image", forced=force, prune=prune),
        inputs.load_current_images(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
    )


def tag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tags that were added, removed or moved to another image between a host's consecutive list snapshots."""
    snapshots, elements = inputs.load_list_history(
        spark, data_dir, "image_list", "image_id", "repo_tags"
    )
    return changes.detect_tag_changes(snapshots, elements)


def tag_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tags that resolve to different images on different hosts."""
    return images.detect_tag_drift(inputs.load_current_images(spark, data_dir))


def stale_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find running containers whose image name no longer resolves to the image they run."""
    return images.find_stale_containers(
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
        _materialize_images(spark, data_dir),
    )


def image_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's root ancestor, depth, total size and nearest tagged base image."""
    return lineage.compute_ancestry(inputs.load_current_images(spark, data_dir))


def image_prune_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unused images that each host can delete, with their deletion order."""
    return lineage.build_prune_plan(
        inputs.load_current_images(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
    )


def host_disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's image disk usage and the space that pruning would reclaim."""
    host_images = _materialize_images(spark, data_dir)
    inspections = inputs.load_current_inspections(spark, data_dir)
    containers = inputs.load_current_containers(spark, data_dir)
    return images.compute_disk_usage(
        host_images, lineage.build_prune_plan(host_images, inspections, containers)
    )


def base_image_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the derived images, running containers and hosts that a defect in each image would affect."""
    return lineage.compute_impact(
        _materialize_images(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
    )


def approx_image_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct container and host counts for each repository, per day and overall.

    The daily sketches are written to ``daily_reach``; ``reach.between`` merges them over any date range.
    """
    container_records = inputs.records(spark, data_dir, "containers")
    summaries = outputs.publish(
        reach.build_daily_summaries(container_records),
        f"{inputs.resolve_output_folder(spark, output_dir)}/daily_reach",
    )
    return reach.roll_up_summaries(summaries)


def similar_hosts(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of hosts with similar image sets that could serve as failover targets for each other."""
    return similarity.find_similar_hosts(
        inputs.load_current_images(spark, data_dir), threshold
    )


def _materialize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = [*current.IMAGE_KEY, "parent_id", "tags", "size", "virtual_size"]
    return materialize(inputs.load_current_images(spark, data_dir).select(*columns))
