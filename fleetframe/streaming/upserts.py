"""Versioned Parquet tables that micro-batches update without overwriting existing files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetframe.sources import filesystem, outputs


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: batches write only changed keys, and reads merge them with the latest snapshot.

    ``fold`` reduces rows to one per key and must be commutative and associative. Write cost therefore
    scales with batch size rather than table size. Every ``compact_every`` batches, compaction starts a new
    generation with a full snapshot, and only the latest generation is ever listed or read. Replaying a
    batch after a restart is a no-op.
    """

    spark: SparkSession
    location: str
    fold: Callable[[DataFrame], DataFrame]
    compact_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        generation_path, versions = self._last_generation()
        version_label = outputs.format_sequence_label(batch_id)
        if version_label <= max(versions, default=""):
            return
        if len(versions) >= self.compact_every:
            df = df.unionByName(self.parts())
        if not 0 < len(versions) < self.compact_every:
            generation_path = f"{self.location}/{version_label}"
        outputs.commit(self.fold(df), generation_path, version_label)

    def batches(self) -> int:
        """Return the last committed batch id plus one, or 0 if there is none."""
        return int(max(self._last_generation()[1], default=-1)) + 1

    def parts(self) -> DataFrame:
        """Read the latest snapshot and subsequent deltas without merging them."""
        _, versions = self._last_generation()
        if not versions:
            raise FileNotFoundError(f"No batch has reached {self.location}")
        return self.spark.read.parquet(*versions.values())

    def read(self) -> DataFrame:
        return self.fold(self.parts())

    def _last_generation(self) -> tuple[str, dict[str, str]]:
        for name in reversed(filesystem.list_names(self.spark, self.location)):
            if versions := outputs.list_versions(self.spark, f"{self.location}/{name}"):
                return f"{self.location}/{name}", versions
        return self.location, {}


@dataclass
class Backlog:
    """Table of a stream's pending rows, fully replaced by each batch."""

    location: str
    # The last version written by this run, deleted once a newer one is committed.
    own_version: filesystem.RunOwnedFolder | None = None

    def read(self, spark: SparkSession) -> DataFrame | None:
        return (
            outputs.read_current(spark, self.location)
            if outputs.list_versions(spark, self.location)
            else None
        )

    def added_to(self, df: DataFrame) -> DataFrame:
        pending = self.read(df.sparkSession)
        return df if pending is None else df.unionByName(pending)

    def keep(self, df: DataFrame) -> None:
        spark = df.sparkSession
        previous_version = self.own_version
        self.own_version = outputs.commit(
            df, self.location, outputs.get_next_version_label(spark, self.location)
        )
        if previous_version:
            filesystem.remove_run_owned_folder(spark, previous_version)
