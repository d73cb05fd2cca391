"""Detect container and image tag changes between consecutive list snapshots of a host.

``snapshots`` holds the key and ``ts`` of distinct list responses, and ``records`` their decoded elements.
All valid records are used, but a snapshot with an invalid record cannot confirm a removal, so removals are
detected only at the next fully valid snapshot. A host's first snapshot is the baseline and emits no changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.image_names import UNTAGGED
from fleetframe.operators.current import is_up
from fleetframe.operators.decode import is_valid
from fleetframe.operators.ordered import OrderedGroups, get_last_per_group
from fleetframe.schemas import CAPTURE_ORDER, ROW_KEY
from fleetframe.sources.scratch import materialize


def detect_container_changes(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per container and snapshot in which it appeared, vanished, started or stopped."""
    current, previous = F.col("now"), F.col("before")
    change_type = (
        F.when(previous.isNull(), "appeared")
        .when(current.isNull(), "vanished")
        .when(current["up"] & ~previous["up"], "started")
        .when(previous["up"] & ~current["up"], "stopped")
    )
    observations = records.filter(is_valid()).withColumn(
        "seen", F.struct("pos", "image", is_up().alias("up"))
    )
    return _diff_snapshots(
        _number_snapshots(snapshots, records), observations, "container_id", change_type
    ).select(
        *ROW_KEY,
        "container_id",
        "change",
        F.coalesce(current["image"], previous["image"]).alias("image"),
        "noticed_at",
    )


def detect_tag_changes(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per tag and snapshot in which it appeared, vanished or moved to another image.

    If several images in a snapshot have the same tag, the last one listed is used.
    """
    current = F.col("now.image_id")
    previous = F.col("before.image_id")
    change_type = (
        F.when(previous.isNull(), "appeared")
        .when(current.isNull(), "vanished")
        .when(current != previous, "moved")
    )
    observations = get_last_per_group(
        records.filter(is_valid()), [*ROW_KEY, "image_id"], ["pos"]
    ).select(
        *ROW_KEY,
        F.explode(F.array_remove("repo_tags", UNTAGGED)).alias("image"),
        F.struct("pos", "image_id").alias("seen"),
    )
    return _diff_snapshots(
        _number_snapshots(snapshots, records), observations, "image", change_type
    ).select(
        *ROW_KEY,
        "image",
        "change",
        previous.alias("old_image_id"),
        current.alias("new_image_id"),
        "noticed_at",
    )


def _number_snapshots(snapshots: DataFrame, records: DataFrame) -> DataFrame:
    """Flag fully valid snapshots as ``sound`` and add per-host counts of all prior and prior valid snapshots."""
    invalid_snapshots = (
        records.filter(~is_valid()).select(*ROW_KEY, F.lit(0).alias("sound")).distinct()
    )
    flagged = snapshots.join(invalid_snapshots, list(ROW_KEY), "left").fillna(
        1, "sound"
    )
    numbered = OrderedGroups.by_range(flagged, ["host"], CAPTURE_ORDER).looking_back(
        sums={"list_no": F.lit(1), "sound_no": F.col("sound")}
    )
    return materialize(numbered.rows.withColumnRenamed("ts", "noticed_at"))


def _diff_snapshots(
    snapshots: DataFrame, observations: DataFrame, key_col: str, change_type: Column
) -> DataFrame:
    """Compare the ``now`` and ``before`` states of each key, dropping rows where ``change_type`` is null.

    An observation applies until the next fully valid snapshot. A key missing from that snapshot counts as removed.
    """
    states = (
        observations.groupBy(*ROW_KEY, key_col)
        .agg(F.max("seen").alias("now"))
        .join(snapshots, list(ROW_KEY))
        .withColumn("holds_until", F.col("sound_no") + F.col("sound"))
    )
    histories = OrderedGroups.by_range(states, ["host", key_col], ["list_no"])
    present = histories.looking_back(
        latest={"last": F.struct("now", "holds_until")}
    ).rows.withColumn(
        "before",
        F.when(F.col("last.holds_until") == F.col("sound_no"), F.col("last.now")),
    )
    removed = (
        histories.rows.groupBy("host", key_col, F.col("holds_until").alias("sound_no"))
        .agg(F.max_by("now", "list_no").alias("before"))
        .join(
            histories.rows.filter("sound = 1"),
            ["host", key_col, "sound_no"],
            "left_anti",
        )
        .join(snapshots.filter("sound = 1"), ["host", "sound_no"])
    )
    changes = present.unionByName(removed, allowMissingColumns=True).withColumn(
        "change", change_type
    )
    return changes.filter(F.col("change").isNotNull() & (F.col("list_no") > 0))
