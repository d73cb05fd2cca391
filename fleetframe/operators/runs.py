"""Timelines and outcomes of runs: the create, pull and start calls that share a ``run_id`` on a host."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.functions.image_names import try_canonicalize
from fleetframe.functions.times import millis_between
from fleetframe.operators import decode
from fleetframe.operators.calls import requests, get_requests_with_coverage
from fleetframe.operators.ordered import OrderedGroups, seq_slice
from fleetframe.operators.skew import hot_join
from fleetframe.operators.transfers import get_first_faults, filter_fault_candidates
from fleetframe.schemas import CAPTURE_ORDER, REQUEST_KEY, ROW_KEY
from fleetframe.sources.scratch import materialize

RUN_KEY = ("host", "run_id")


def extract_events(captures: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Emit a ``creating_image`` event per valid pull message and a ``container_started`` event per start.

    ``passthrough_cols`` are included in the output. This is stateless, so it also supports streaming DataFrames.
    """
    run_captures = captures.filter(
        is_ok("image_pull", "container_start") & F.col("run_id").isNotNull()
    )
    common_cols = [*ROW_KEY, "run_id", "ts", *passthrough_cols]
    pulls = (
        decode.transfer_messages(run_captures)
        .filter(decode.is_valid())
        .select(
            *common_cols,
            F.lit(0).alias("phase"),
            F.lit("creating_image").alias("kind"),
            F.col("kind").alias("message_kind"),
            F.coalesce("error", "status").alias("detail"),
        )
    )
    starts = run_captures.filter(F.col("op") == "container_start").select(
        *common_cols,
        F.lit(1).alias("phase"),
        F.lit("container_started").alias("kind"),
        F.col("target").alias("container_id"),
    )
    return pulls.unionByName(starts, allowMissingColumns=True)


def build_timeline(captures: DataFrame) -> DataFrame:
    """Number the events of each run, ordered by phase, request start time and seq.

    Only response slices are sorted across a run. An event's position is its index within its slice plus the
    event count of the preceding slices, so no single task processes all of a long pull.
    """
    slice_key = [*RUN_KEY, "phase", "request_id", "slice"]
    events = materialize(
        extract_events(captures).distinct().withColumn("slice", seq_slice())
    )
    start_times = requests(captures).select(*REQUEST_KEY, "started_at")
    slice_counts = hot_join(
        events.groupBy(*slice_key).count(), start_times, REQUEST_KEY
    )
    ordered_slices = OrderedGroups.by_range(
        slice_counts, RUN_KEY, ["phase", "started_at", "request_id", "slice"]
    )
    offsets = ordered_slices.looking_back(sums={"earlier": F.col("count")}).rows.select(
        *slice_key, "earlier"
    )
    index_in_slice = (
        F.row_number().over(Window.partitionBy(*slice_key).orderBy("seq")) - 1
    )
    return events.join(offsets, slice_key).select(
        *RUN_KEY,
        (F.col("earlier") + index_in_slice).cast("int").alias("pos"),
        "phase",
        "kind",
        "request_id",
        "seq",
        "ts",
        "message_kind",
        "detail",
        "container_id",
    )


def get_outcomes(captures: DataFrame) -> DataFrame:
    """Return each run's image, and either the container it started or the step at which it stopped."""
    is_create, is_pull, is_start = (
        F.col("op") == op
        for op in ("container_create", "image_pull", "container_start")
    )
    sortable_target = F.struct(*CAPTURE_ORDER, "target")
    steps = captures.filter(is_create | is_start).select(
        *REQUEST_KEY,
        F.when(is_create, sortable_target).alias("create"),
        F.when(is_start & is_ok(), sortable_target).alias("start"),
        is_start.alias("start_tried"),
        (is_create & is_ok()).alias("created"),
    )
    pull_faults = get_first_faults(
        decode.transfer_messages(filter_fault_candidates(captures.filter(is_pull)))
    )
    calls = get_requests_with_coverage(captures, F.col("run_id").isNotNull()).join(
        steps.unionByName(pull_faults, allowMissingColumns=True),
        list(REQUEST_KEY),
        "left",
    )
    per_run = calls.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("began_at"),
        F.min("create").alias("first_create"),
        F.min("start").alias("first_start"),
        F.bool_or(is_pull).alias("pulled"),
        F.bool_or(is_pull & (~F.col("ok") | F.col("fault").isNotNull())).alias(
            "pull_failed"
        ),
        *(F.bool_or(name).alias(name) for name in ("start_tried", "created")),
    )
    outcome = (
        F.when(F.col("first_start").isNotNull(), "started")
        .when(F.col("pull_failed"), "pull_failed")
        .when(F.col("start_tried"), "start_failed")
        .when(F.col("created"), "created")
        .otherwise("not_created")
    )
    return per_run.select(
        *RUN_KEY,
        try_canonicalize(F.col("first_create.target")).alias("image"),
        "pulled",
        outcome.alias("outcome"),
        F.col("first_start.target").alias("container_id"),
        millis_between("began_at", "first_start.ts").alias("wait_ms"),
    )
