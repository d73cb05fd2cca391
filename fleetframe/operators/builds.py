"""Image build outcomes, transcripts, steps and build contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.image_names import try_canonicalize
from fleetframe.functions.text import is_safe_path
from fleetframe.functions.times import millis_between
from fleetframe.operators import decode
from fleetframe.operators.calls import requests, get_requests_with_coverage
from fleetframe.operators.ordered import OrderedGroups, concat_in_order, seq_slice
from fleetframe.operators.skew import hot_join
from fleetframe.operators.transfers import (
    fault_text,
    get_first_faults,
    first_fault,
    filter_fault_candidates,
    with_outcome,
)
from fleetframe.schemas import REQUEST_KEY, ROW_KEY

# Defaults for options omitted from a build request.
OPTION_DEFAULTS = {"use_cache": True, "remove_intermediate": True, "always_pull": False}

_STEP_PATTERN = r"(?s)\AStep [0-9]+ : (.+)"
_CACHE_HIT = "=> cached"


def get_outcomes(captures: DataFrame) -> DataFrame:
    """Return one row per build, with its outcome and first error."""
    fault_candidates = filter_fault_candidates(
        captures.filter(F.col("op") == "image_build")
    )
    return with_outcome(
        _get_build_requests(captures),
        get_first_faults(decode.build_messages(fault_candidates)),
    )


def get_outcomes_with_transcripts(captures: DataFrame) -> DataFrame:
    """Like ``get_outcomes``, but include the first error's code and each build's full output as one string.

    Long output is sorted and concatenated per slice first, so the final task only concatenates the slices.
    """
    messages = decode.build_messages(captures).select(
        *ROW_KEY, "text", "error", "error_code", "error_reason"
    )
    slices = (
        messages.distinct()
        .groupBy(*REQUEST_KEY, seq_slice().alias("slice"))
        .agg(
            first_fault("error_code"),
            F.count("text").alias("outputs"),
            concat_in_order(F.col("text"), "\n", F.col("seq")).alias("text"),
        )
    )
    summaries = slices.groupBy(*REQUEST_KEY).agg(
        F.min("fault").alias("fault"),
        F.sum("outputs").alias("outputs"),
        concat_in_order(F.col("text"), "\n", F.col("slice")).alias("transcript"),
    )
    has_output = F.col("ok") & (F.col("outputs") > 0)
    return with_outcome(_get_build_requests(captures), summaries).select(
        *REQUEST_KEY,
        "target",
        "outcome",
        "error",
        "fault.error_code",
        F.when(has_output, F.col("outputs")).otherwise(0).alias("outputs"),
        F.when(has_output, F.col("transcript")).otherwise("").alias("transcript"),
        millis_between("started_at", "ended_at").alias("duration_ms"),
    )


def extract_steps(captures: DataFrame) -> DataFrame:
    """Return one row per build step, with its instruction, cached and failed flags, and duration.

    A step lasts from its ``Step N : ...`` line to the next one, or to the end of the response.
    """
    is_step_start = F.col("instruction").isNotNull()
    step_events = (
        decode.build_messages(captures)
        .select(
            *ROW_KEY,
            "ts",
            F.nullif(F.regexp_extract("text", _STEP_PATTERN, 1), F.lit("")).alias(
                "instruction"
            ),
            F.col("text").eqNullSafe(_CACHE_HIT).alias("cached"),
            fault_text().isNotNull().alias("failed"),
        )
        .filter(is_step_start | F.col("cached") | F.col("failed"))
        .distinct()
    )
    with_open_step = OrderedGroups.by_seq(step_events, REQUEST_KEY).looking_back(
        latest={"open_step": F.when(is_step_start, F.col("seq"))}
    )
    # A step's first line also ends the previous step, so assign it to both.
    assigned_events = with_open_step.rows.withColumn(
        "step",
        F.explode(
            F.array_compact(F.array("open_step", F.when(is_step_start, F.col("seq"))))
        ),
    )
    starts_this_step = F.col("step") == F.col("seq")
    per_step = assigned_events.groupBy(*REQUEST_KEY, "step").agg(
        F.max(F.when(starts_this_step, F.col("instruction"))).alias("instruction"),
        F.bool_or("cached").alias("cached"),
        F.bool_or("failed").alias("failed"),
        F.max(F.when(starts_this_step, F.col("ts"))).alias("began_at"),
        F.max(F.when(is_step_start & ~starts_this_step, F.col("ts"))).alias("next_at"),
    )
    build_end_times = (
        requests(captures)
        .filter(F.col("op") == "image_build")
        .select(*REQUEST_KEY, "ended_at")
    )
    duration = F.greatest(
        millis_between("began_at", F.coalesce("next_at", "ended_at")), F.lit(0)
    )
    return hot_join(per_step, build_end_times, REQUEST_KEY).select(
        *REQUEST_KEY,
        "step",
        "instruction",
        "cached",
        "failed",
        duration.alias("duration_ms"),
    )


def summarize_step_times(steps: DataFrame) -> DataFrame:
    """Aggregate duration, cache hits and failures per instruction across all builds."""
    return steps.groupBy("instruction").agg(
        F.count("*").alias("runs"),
        F.count_if("cached").alias("cached"),
        F.count_if("failed").alias("failed"),
        F.sum("duration_ms").alias("total_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def match_pushes_to_builds(pushes: DataFrame, builds: DataFrame) -> DataFrame:
    """Match each push to the latest preceding successful build of the same image on the same host, if any.

    Both inputs are outcome tables. This as-of join unions them into one timeline per host and image
    to avoid comparing each push with every build.
    """
    image = try_canonicalize(F.col("target")).alias("image")
    push_events = pushes.select(
        *REQUEST_KEY, image, F.col("started_at").alias("ts"), "outcome"
    )
    build_events = builds.filter(F.col("outcome") == "succeeded").select(
        *REQUEST_KEY, image, F.col("ended_at").alias("ts")
    )
    events = push_events.unionByName(build_events.dropna(), allowMissingColumns=True)

    is_push = F.col("outcome").isNotNull()
    timeline = OrderedGroups.by_range(
        events.withColumn("is_push", is_push),
        ["host", "image"],
        ["ts", "is_push", "request_id"],
    )
    with_latest_build = timeline.looking_back(
        latest={"build": F.when(~is_push, F.struct("request_id", "ts"))}
    )
    return with_latest_build.rows.filter(is_push).select(
        *REQUEST_KEY,
        "image",
        "outcome",
        F.col("ts").alias("pushed_at"),
        F.col("build.request_id").alias("build_request_id"),
        F.col("build.ts").alias("built_at"),
        millis_between("build.ts", "ts").alias("age_ms"),
    )


def get_requested_files(
    context_files: DataFrame, build_requests: DataFrame
) -> DataFrame:
    """Return the files of the contexts referenced by at least one build request."""
    return hot_join(
        context_files,
        build_requests.select("context").distinct(),
        ["context"],
        "left_semi",
    )


def summarize_contexts(context_files: DataFrame) -> DataFrame:
    """Return each context's member count, file count, content size and first unsafe path, if any.

    ``delivered_bytes`` is the approximate size of the context's rows, including duplicates.
    """
    is_file = ~F.col("is_dir")
    length = F.when(is_file, F.zeroifnull(F.octet_length("content"))).otherwise(0)
    members = context_files.groupBy(
        "context", "path", "is_dir", length.alias("length")
    ).count()
    return members.groupBy("context").agg(
        F.count("*").alias("members"),
        F.count_if(is_file).alias("files"),
        F.sum("length").alias("content_bytes"),
        F.sum(
            (F.col("length") + F.octet_length("path").cast("long")) * F.col("count")
        ).alias("delivered_bytes"),
        F.min(F.when(~is_safe_path("path"), F.col("path"))).alias("unsafe_path"),
    )


def create_report(
    build_requests: DataFrame, contexts: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each requested build with its effective options, context summary and recorded outcome."""
    status = (
        F.when(F.col("members").isNull(), "missing")
        .when(F.col("unsafe_path").isNotNull(), "unsafe")
        .otherwise("packed")
    )
    return (
        build_requests.distinct()
        .join(
            outcomes.select(*REQUEST_KEY, "outcome", "error"), list(REQUEST_KEY), "left"
        )
        .join(contexts, "context", "left")
        .select(
            *REQUEST_KEY,
            "context",
            try_canonicalize(F.col("image_ref")).alias("image"),
            *(
                F.coalesce(name, F.lit(default)).alias(name)
                for name, default in OPTION_DEFAULTS.items()
            ),
            status.alias("context_status"),
            *(
                F.when(status == "packed", F.col(name)).alias(name)
                for name in ("files", "content_bytes")
            ),
            F.coalesce("outcome", F.lit("not_captured")).alias("outcome"),
            "error",
        )
    )


def _get_build_requests(captures: DataFrame) -> DataFrame:
    return get_requests_with_coverage(captures, F.col("op") == "image_build")
