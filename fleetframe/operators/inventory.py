"""Inventory of every container ever listed, built from batches of list responses in any order.

Each batch is reduced to change records: one row per listed container, and one marker row per list,
with a null ``container_id``. Marker rows track which lists have been merged and which is a host's
latest, even if it was empty or unparseable. Changes can be compacted in any grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.ordered import get_last_per_group
from fleetframe.schemas import CAPTURE_ORDER, ROW_KEY


def compute_changes(
    lists: DataFrame, listed_containers: DataFrame, batch_col: str
) -> DataFrame:
    """Compute change records per ``batch_col`` value from deduplicated list rows and their valid elements."""
    tracking_cols = [
        F.col("ts").alias("first_seen"),
        F.struct(*CAPTURE_ORDER).alias("last_list"),
        F.lit(1).alias("sightings"),
    ]
    deduplicated = get_last_per_group(
        listed_containers, [*ROW_KEY, "container_id"], ["pos"]
    )
    containers = deduplicated.select(
        batch_col, *CONTAINER_KEY, "image", "status", *tracking_cols
    )
    return compacted(
        containers.unionByName(
            lists.select(batch_col, "host", *tracking_cols), allowMissingColumns=True
        ),
        batch_col,
    )


def compacted(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Compact changes to one row per container and ``extra_keys``, preserving each list's marker row."""
    list_key = F.when(F.col("container_id").isNull(), F.col("last_list")).alias(
        "own_list"
    )
    aggregated = changes.groupBy(*extra_keys, *CONTAINER_KEY, list_key).agg(
        F.max_by("image", "last_list").alias("image"),
        F.max_by("status", "last_list").alias("status"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_list").alias("last_list"),
        F.sum("sightings").alias("sightings"),
    )
    return aggregated.drop("own_list")


def get_merged_list_keys(changes: DataFrame) -> DataFrame:
    """Return the key and ``ts`` of every list merged into ``changes``."""
    return changes.filter(F.col("container_id").isNull()).select("host", "last_list.*")


def containers(changes: DataFrame) -> DataFrame:
    """Return one row per container, with ``present`` false if it is missing from its host's latest list."""
    latest_lists = get_last_per_group(get_merged_list_keys(changes), ["host"]).select(
        "host",
        F.struct(*CAPTURE_ORDER).alias("last_list"),
        F.lit(True).alias("present"),
    )
    inventory = compacted(changes.filter(F.col("container_id").isNotNull())).join(
        latest_lists, ["host", "last_list"], "left"
    )
    return inventory.fillna(False, "present").select(
        *CONTAINER_KEY,
        "image",
        "status",
        "first_seen",
        F.col("last_list.ts").alias("last_seen"),
        "sightings",
        "present",
    )
