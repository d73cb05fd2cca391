"""Summaries of container and image commands: starts, stops, restarts and removals."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.operators import decode
from fleetframe.operators.calls import get_requests_with_coverage
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.lookups import resolve_containers, with_resolved_container
from fleetframe.operators.ordered import OrderedGroups
from fleetframe.operators.transfers import with_outcome
from fleetframe.schemas import RECORD_KEY, REQUEST_KEY
from fleetframe.sources.scratch import materialize

# Commands that change container state, keyed by their output count column.
CONTAINER_COMMANDS = {
    "starts": "container_start",
    "stops": "container_stop",
    "restarts": "container_restart",
    "removals": "container_remove",
}


def summarize_by_container(calls: DataFrame, inspections: DataFrame) -> DataFrame:
    """Count successful and failed commands per container and report the last successful one.

    ``calls`` comes from ``classify_calls``. Commands are counted together whether they reference the
    container by id, short id or name; an unknown or ambiguous name is left unresolved. Stopping a
    stopped container is neither a success nor a failure.
    """
    op = F.col("op")
    succeeded = F.col("outcome") == "ok"
    counts_by_target = (
        calls.filter(op.isin(*CONTAINER_COMMANDS.values()))
        .groupBy("host", F.col("target").alias("lookup_key"))
        .agg(
            *(
                F.count_if(succeeded & (op == command)).alias(name)
                for name, command in CONTAINER_COMMANDS.items()
            ),
            F.count_if(~F.col("outcome").isin("ok", "already_stopped")).alias("failed"),
            F.max(F.when(succeeded, F.struct("started_at", "request_id", "op"))).alias(
                "last"
            ),
        )
    )
    return (
        resolve_containers(
            counts_by_target, inspections, carried=counts_by_target.columns
        )
        .groupBy(
            "host", F.coalesce("container_id", "lookup_key").alias("container"), "image"
        )
        .agg(
            *(F.sum(name).alias(name) for name in (*CONTAINER_COMMANDS, "failed")),
            F.max("last")["op"].alias("last_command"),
            F.max("last")["started_at"].alias("last_command_at"),
        )
    )


def detect_restart_loops(
    captures: DataFrame, inspections: DataFrame, max_gap: timedelta, min_starts: int
) -> DataFrame:
    """Find series of at least ``min_starts`` successful starts or restarts, each within ``max_gap`` of the previous.

    Each call is attributed to the container its target resolved to at call time. ``failed_starts`` counts
    failed calls from a series' first start to its last; failures neither extend nor end a series.
    ``inspections`` comes from ``current.select_identities``.
    """
    calls = get_requests_with_coverage(
        captures, F.col("op").isin("container_start", "container_restart")
    )
    calls = materialize(
        calls.select("host", "target", "ok", F.col("started_at").alias("ts"))
    )
    starts = with_resolved_container(calls, "target", inspections, at="ts").dropna(
        subset="container_id"
    )
    counts_by_ts = starts.groupBy(*CONTAINER_KEY, "ts").agg(
        F.count_if("ok").alias("starts"), F.count_if(~F.col("ok")).alias("failures")
    )

    succeeded = F.col("starts") > 0
    ts_micros = F.unix_micros("ts")
    is_within_gap = F.coalesce(
        ts_micros - F.col("last_start") <= max_gap // timedelta(microseconds=1),
        F.lit(False),
    )
    series_start_flag = (succeeded & ~is_within_gap).cast("int")
    timeline = (
        OrderedGroups.by_range(counts_by_ts, CONTAINER_KEY, ["ts"])
        .looking_back(
            sums={"failed_before": F.col("failures")},
            latest={"last_start": F.when(succeeded, ts_micros)},
        )
        .looking_back(sums={"earlier_series": series_start_flag})
    )
    series = (
        timeline.rows.filter(succeeded)
        .groupBy(
            *CONTAINER_KEY,
            (F.col("earlier_series") + series_start_flag).alias("series"),
        )
        .agg(
            F.min("ts").alias("began_at"),
            F.max("ts").alias("ended_at"),
            F.sum("starts").alias("starts"),
            (
                F.max(F.col("failed_before") + F.col("failures"))
                - F.min("failed_before")
            ).alias("failed_starts"),
        )
    )
    container_details = inspections.select(*CONTAINER_KEY, "image", "restart_policy")
    return (
        series.filter(F.col("starts") >= min_starts)
        .drop("series")
        .join(container_details, list(CONTAINER_KEY))
    )


def summarize_image_removals(captures: DataFrame) -> DataFrame:
    """Return each image removal's outcome, classified as for transfers, and its untagged and deleted counts."""
    kinds = ("untagged", "deleted")
    error_details = F.struct(
        F.col("seq").alias("error_seq"), "pos", F.col("error_reason").alias("error")
    )
    summaries = (
        decode.removal_messages(captures)
        .select(*RECORD_KEY, "kind", "error_reason")
        .distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            F.min(F.when(~decode.is_valid(), error_details)).alias("fault"),
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds),
        )
    )
    removals = get_requests_with_coverage(captures, F.col("op") == "image_remove")
    return with_outcome(removals, summaries).select(
        *REQUEST_KEY,
        "target",
        "started_at",
        "outcome",
        "error",
        *(F.zeroifnull(kind).alias(kind) for kind in kinds),
    )
