"""Current state of each host: its latest containers, images and inspections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.arrays import sorted_distinct
from fleetframe.functions.calls import is_ok
from fleetframe.functions.image_names import UNTAGGED
from fleetframe.functions.text import bare
from fleetframe.operators import decode
from fleetframe.operators.ordered import get_last_per_group
from fleetframe.schemas import ROW_KEY

CONTAINER_KEY = ("host", "container_id")
IMAGE_KEY = ("host", "image_id")


def is_up() -> Column:
    """Return whether a listed container is up; paused containers count as up."""
    return F.col("status").startswith("Up")


def newest_lists(captures: DataFrame, op: str) -> DataFrame:
    """Return each host's latest successful ``container_list`` or ``image_list`` row.

    The row is selected before decoding, so an empty or malformed list supersedes older ones, and
    historical lists are never parsed.
    """
    return get_last_per_group(captures.filter(is_ok(op)), ["host"])


def get_lists_with_latest_flag(captures: DataFrame, op: str) -> DataFrame:
    """Return all distinct successful list rows with an ``is_newest`` flag."""
    latest_keys = newest_lists(captures, op).select(
        *ROW_KEY, F.lit(True).alias("is_newest")
    )
    # Deduplicate on the join key so both steps share a single shuffle of the bodies.
    snapshots = captures.filter(is_ok(op)).dropDuplicates(list(ROW_KEY))
    return snapshots.join(latest_keys, list(ROW_KEY), "left").fillna(False, "is_newest")


def containers(captures: DataFrame) -> DataFrame:
    """Return the valid records from each host's latest container list, with an ``up`` flag."""
    return get_latest_containers(
        decode.containers(newest_lists(captures, "container_list"), valid_only=True)
    )


def get_latest_containers(records: DataFrame) -> DataFrame:
    """Keep the last record per container id, given the valid records of one list per host."""
    return get_last_per_group(records, CONTAINER_KEY, ["pos"]).withColumn("up", is_up())


def images(captures: DataFrame) -> DataFrame:
    """Return the valid records from each host's latest image list, with sorted, distinct ``tags``."""
    return get_latest_images(
        decode.images(newest_lists(captures, "image_list"), valid_only=True)
    )


def get_latest_images(records: DataFrame) -> DataFrame:
    """Keep the last record per image id, given the valid records of one list per host."""
    tags = sorted_distinct(F.array_remove("repo_tags", UNTAGGED))
    return get_last_per_group(records, IMAGE_KEY, ["pos"]).withColumn("tags", tags)


def inspections(captures: DataFrame) -> DataFrame:
    """Return the latest valid inspection of every container, including removed containers."""
    return get_latest_inspections(decode.inspections(captures, valid_only=True))


def get_latest_inspections(all_inspections: DataFrame) -> DataFrame:
    """Keep the latest inspection per container, given valid inspections."""
    return get_last_per_group(all_inspections, CONTAINER_KEY)


def select_identities(inspections: DataFrame) -> DataFrame:
    """Select the columns needed to resolve a lookup key to a container, plus its image and restart policy."""
    restart_policy = F.col("host_config.restart_policy.kind").alias("restart_policy")
    return inspections.select(
        *CONTAINER_KEY, "name", "created", "config.image", restart_policy
    )


def explode_image_tags(images: DataFrame) -> DataFrame:
    """Return one row per current image and tag, with the tag in the ``image`` column."""
    return images.withColumn("image", F.explode_outer("tags")).filter(
        F.col("image").isNotNull()
    )


def get_latest_by_name(inspections: DataFrame) -> DataFrame:
    """Return the most recently created container's inspection per host and ``bare_name``, as names are reused."""
    with_bare_name = inspections.withColumn("bare_name", bare("name"))
    return get_last_per_group(
        with_bare_name, ["host", "bare_name"], ["created", "container_id"]
    )


def get_running_inspections(inspections: DataFrame, containers: DataFrame) -> DataFrame:
    """Return inspections in the running state for containers still listed by their host."""
    return inspections.filter("state.running").join(
        containers, list(CONTAINER_KEY), "left_semi"
    )
