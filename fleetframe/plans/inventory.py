"""Incremental job that maintains the inventory of all containers ever listed, in daily batches."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.functions.times import timestamp_literal, to_utc_date
from fleetframe.operators import decode, inventory, quarantine
from fleetframe.plans import inputs
from fleetframe.schemas import RECORD_KEY, ROW_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, materialize
from fleetframe.sources.tables import read_captures
from fleetframe.streaming.upserts import UpsertTable

_BATCH_COLUMN = "arrival_day"


def upsert_container_inventory(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Upsert container lists into the ``inventory`` table, one batch per arrival date, and return it.

    Each batch stores only its changes and the keys of its lists. Later runs therefore decode only
    unmerged lists, regardless of arrival date, and read just the keys of those already merged.
    ``since`` (inclusive) and ``before`` (exclusive) limit the arrival dates to process.
    """
    output_root = inputs.resolve_output_folder(spark, output_dir)
    table = UpsertTable(spark, f"{output_root}/inventory", inventory.compacted)
    pending = (
        read_captures(spark, data_dir)
        .filter(is_ok("container_list"))
        .withColumn(_BATCH_COLUMN, to_utc_date("received_at"))
    )
    if since:
        pending = pending.filter(F.col("received_at") >= _utc_midnight(since))
    if before:
        pending = pending.filter(F.col("received_at") < _utc_midnight(before))
    if first_batch_id := table.batches():
        pending = pending.join(
            inventory.get_merged_list_keys(table.parts()), list(ROW_KEY), "left_anti"
        )
    arrival_days = sorted(
        row[_BATCH_COLUMN] for row in pending.select(_BATCH_COLUMN).distinct().collect()
    )

    list_captures = decode.deduplicate_captures(
        pending.filter(_build_arrival_filter(arrival_days))
    )
    elements = decode.containers(list_captures).drop(
        "command", "created", "names", "ports", "labels"
    )
    with cached(quarantine.clear_valid_bodies(elements)) as decoded:
        outputs.append_missing(
            outputs.with_capture_date(quarantine.rejected(decoded)),
            f"{output_root}/quarantine",
            RECORD_KEY,
        )
        changes = materialize(
            inventory.compute_changes(
                list_captures, quarantine.get_valid_records(decoded), _BATCH_COLUMN
            ),
            _BATCH_COLUMN,
        )
    for batch_id, day in enumerate(arrival_days, start=first_batch_id):
        table.upsert(
            changes.filter(F.col(_BATCH_COLUMN) == day).drop(_BATCH_COLUMN), batch_id
        )
    return inventory.containers(
        table.parts() if first_batch_id or arrival_days else changes.drop(_BATCH_COLUMN)
    )


def _build_arrival_filter(days: list[date]) -> Column:
    """Build a pushdown predicate with one ``received_at`` range per group of consecutive days."""
    one_day, day_set = timedelta(days=1), set(days)
    range_starts = [day for day in days if day - one_day not in day_set]
    range_ends = [day for day in days if day + one_day not in day_set]
    condition = F.lit(False)
    for start, end in zip(range_starts, range_ends):
        condition |= (F.col("received_at") >= _utc_midnight(start)) & (
            F.col("received_at") < _utc_midnight(end + one_day)
        )
    return condition


def _utc_midnight(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time(), timezone.utc))
