"""Streaming job that maintains each container's last known state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.functions.text import bare
from fleetframe.operators import decode, quarantine
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.schemas import CAPTURE_ORDER, RECORD_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached
from fleetframe.streaming.source import CaptureStream
from fleetframe.streaming.upserts import UpsertTable


def container_state(stream: CaptureStream) -> DataFrame:
    """Upsert inspections and removals into ``container_state`` and write invalid records to ``quarantine``.

    The latest inspection and earliest removal are kept regardless of arrival order, so this job needs
    no streaming state. A removal is stored but not returned until the container has an inspection.
    """
    table = UpsertTable(stream.spark, f"{stream.output}/container_state", _merge_state)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        state = F.struct(
            *CAPTURE_ORDER,
            bare("name").alias("name"),
            "config.image",
            "state.running",
            "state.exit_code",
        )
        decoded = quarantine.clear_valid_bodies(decode.inspections(batch)).select(
            *RECORD_KEY,
            "op",
            "ts",
            "target",
            "body",
            "error_reason",
            "container_id",
            state.alias("seen"),
        )
        removals = batch.filter(
            is_ok("container_remove") & F.col("target").isNotNull()
        ).select(
            "host",
            F.col("target").alias("container_id"),
            F.col("ts").alias("removed_at"),
        )
        with cached(decoded):
            rejected = outputs.with_capture_date(
                quarantine.rejected(decoded).distinct()
            )
            outputs.append_missing(rejected, f"{stream.output}/quarantine", RECORD_KEY)
            inspections = decoded.filter(decode.is_valid()).select(
                *CONTAINER_KEY, "seen"
            )
            table.upsert(
                inspections.unionByName(removals, allowMissingColumns=True), batch_id
            )

    stream.run(
        stream.rows().filter(is_ok("container_inspect", "container_remove")),
        write_batch,
    )
    inspected = table.read().filter(F.col("seen").isNotNull())
    state_columns = [
        f"seen.{name}" for name in ("name", "image", "running", "exit_code")
    ]
    return inspected.select(
        *CONTAINER_KEY,
        *state_columns,
        F.col("seen.ts").alias("inspected_at"),
        "removed_at",
    )


def _merge_state(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*CONTAINER_KEY).agg(
        F.max("seen").alias("seen"), F.min("removed_at").alias("removed_at")
    )
