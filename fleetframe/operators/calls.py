"""Request-level API call summaries: outcomes, host availability and capture completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import classify_call_outcome, is_ok
from fleetframe.functions.text import trim_ascii
from fleetframe.functions.times import millis_between, to_utc_date
from fleetframe.operators.ordered import OrderedGroups, concat_in_order
from fleetframe.schemas import REQUEST_KEY

LATE_AFTER_SECONDS = 3600
_FIRST_ROW_COLUMNS = ("op", "run_id", "target", "http_status", "chunked")


def seq_word_index(seq_col: str) -> Column:
    """Return the index of the 64-bit word that holds a seq value's bit in the response bitmap."""
    return F.shiftright(seq_col, 6)


def seq_bit_mask(seq_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({seq_col} & 63))")


def requests(captures: DataFrame) -> DataFrame:
    """Aggregate captures to one row per request, with ``started_at``, ``ended_at`` and ``ok``.

    The op, run_id, target and status come from the row with the lowest seq. Duplicates do not affect
    these aggregates, so no deduplication is needed. Bodies are never read.
    """
    return (
        captures.groupBy(*REQUEST_KEY)
        .agg(*_request_aggregates("seq", "ts", "ts"))
        .withColumn("ok", is_ok())
    )


def get_requests_with_coverage(
    captures: DataFrame, predicate: Column | None = None
) -> DataFrame:
    """Return the same summary as ``requests``, plus capture coverage metrics for each response.

    ``chunks`` counts distinct seq values, and ``complete`` is true if the final chunk and all earlier ones
    arrived. If ``predicate`` is given, only requests whose lowest-seq row matches it are included.
    The predicate is pushed down to the scan. Only key and numeric columns are read from non-matching
    rows, to find the few that belong to a matching request.
    """
    if predicate is None:
        return _summarize_coverage(_words(captures, *_FIRST_ROW_COLUMNS))
    remaining_bitmaps = _words(captures.filter(~predicate)).join(
        captures.filter(predicate).select(*REQUEST_KEY).distinct(),
        list(REQUEST_KEY),
        "left_semi",
    )
    bitmaps = _words(captures.filter(predicate), *_FIRST_ROW_COLUMNS).unionByName(
        remaining_bitmaps, allowMissingColumns=True
    )
    return _summarize_coverage(bitmaps).filter(F.col("op").isNotNull())


def _words(captures: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate seq values into 64-bit bitmaps to deduplicate them and shrink long responses before the shuffle."""
    bit_mask = seq_bit_mask("seq")
    delay_micros = F.unix_micros("received_at") - F.unix_micros("ts")
    # Grouping by the string columns and aggregating only numbers lets Spark use hash instead of sort aggregation.
    return captures.groupBy(
        *REQUEST_KEY, *group_cols, seq_word_index("seq").alias("word")
    ).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.bool_or("is_last").alias("ended"),
        F.count("*").alias("deliveries"),
        F.bit_or(bit_mask).alias("seen"),
        F.bit_or(
            F.when(delay_micros > LATE_AFTER_SECONDS * 1_000_000, bit_mask).otherwise(0)
        ).alias("late"),
        F.max(millis_between("ts", "received_at")).alias("max_delay_ms"),
    )


def _summarize_coverage(bitmaps: DataFrame) -> DataFrame:
    totals = bitmaps.groupBy(*REQUEST_KEY).agg(
        *_request_aggregates("first_seq", "started_at", "ended_at"),
        F.sum(F.bit_count("seen")).alias("chunks"),
        (F.max("last_seq") - F.sum(F.bit_count("seen")) + 1).alias("missing_chunks"),
        F.bool_or("ended").alias("ended"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(F.bit_count("late")).alias("late_chunks"),
        F.max("max_delay_ms").alias("max_delay_ms"),
    )
    is_complete = F.col("ended") & (F.col("missing_chunks") == 0)
    return totals.withColumns({"ok": is_ok(), "complete": is_complete}).drop("ended")


def classify_calls(captures: DataFrame) -> DataFrame:
    """Classify the outcome of each request using only its status."""
    return requests(captures).select(
        *REQUEST_KEY,
        "op",
        "target",
        "http_status",
        "started_at",
        classify_call_outcome().alias("outcome"),
    )


def roll_up_errors(captures: DataFrame) -> DataFrame:
    """Count calls and failures by (op, day), op, day, host and overall; ``all`` marks a rolled-up dimension."""
    calls = requests(captures).withColumn(
        "day", to_utc_date("started_at").cast("string")
    )
    levels = {
        "op_day": ("op", "day"),
        "op": ("op",),
        "day": ("day",),
        "host": ("host",),
        "total": (),
    }
    dimensions = ("op", "day", "host")
    level_name = F.concat_ws(
        "_", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    totals = calls.groupingSets(
        [list(level) for level in levels.values()], *dimensions
    ).agg(
        F.coalesce(F.nullif(level_name, F.lit("")), F.lit("total")).alias("level"),
        F.count("*").alias("calls"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.count_if(F.col("http_status") == 500).alias("server_errors"),
    )
    return totals.select(
        "level",
        *(F.coalesce(name, F.lit("all")).alias(name) for name in dimensions),
        "calls",
        "failures",
        "server_errors",
        (F.col("failures") / F.col("calls")).alias("failure_rate"),
    )


def summarize_failure_messages(captures: DataFrame) -> DataFrame:
    """Summarize failed calls by op, outcome and message, with call counts, host counts and time range.

    A call's outcome and timestamp come from its lowest-seq row. The message is the concatenated, trimmed
    text of all its failed rows. It is normalized by replacing each run of digits with ``#`` and each
    whole-word match of the target with ``<target>``.
    """
    failed_chunks = (
        captures.filter(~is_ok()).select(*REQUEST_KEY, "seq", "ts", "body").distinct()
    )
    error_bodies = failed_chunks.groupBy(*REQUEST_KEY).agg(
        concat_in_order(F.col("body"), "", F.col("seq")).alias("text"),
        F.min_by("ts", "seq").alias("ts"),
    )
    text = F.coalesce(trim_ascii("text"), F.lit(""))
    escaped_target = F.regexp_replace(
        F.nullif("target", F.lit("")), r"\p{Punct}", r"\\$0"
    )
    target_pattern = F.concat(
        F.lit(r"(?<![\p{L}\p{N}_-])"), escaped_target, F.lit(r"(?![\p{L}\p{N}_-])")
    )
    message = F.regexp_replace(
        F.coalesce(F.regexp_replace(text, target_pattern, "<target>"), text),
        "[0-9]+",
        "#",
    )
    return (
        get_requests_with_coverage(captures, ~is_ok())
        .join(error_bodies, list(REQUEST_KEY))
        .groupBy(
            "op",
            "http_status",
            classify_call_outcome().alias("outcome"),
            message.alias("message"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct("host").alias("hosts"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )


def capture_completeness(captures: DataFrame) -> DataFrame:
    """Count duplicate, missing and late rows per host and request start date."""
    return (
        get_requests_with_coverage(captures)
        .groupBy("host", to_utc_date("started_at").alias("day"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~F.col("complete")).alias("incomplete"),
            F.sum("chunks").alias("distinct_rows"),
            F.sum(F.col("deliveries") - F.col("chunks")).alias("repeated_rows"),
            F.try_sum("missing_chunks").alias("missing_chunks"),
            F.sum("late_chunks").alias("late_rows"),
            F.max("max_delay_ms").alias("max_delay_ms"),
        )
    )


def detect_host_outages(captures: DataFrame) -> DataFrame:
    """Find runs of consecutive failed pings per host and count the other calls that failed before recovery.

    Pings and failed calls are unioned into one timeline to avoid a range join of calls and outages. A call
    sorts after pings with the same timestamp and belongs to an outage if the preceding ping failed.
    """
    pings = captures.filter(F.col("op") == "ping").select(
        "host",
        "ts",
        F.lit(False).alias("is_call"),
        "request_id",
        "seq",
        (F.col("http_status") != 200).alias("down"),
    )
    failed_calls = (
        requests(captures)
        .filter((F.col("op") != "ping") & ~F.col("ok"))
        .select(
            "host",
            F.col("started_at").alias("ts"),
            F.lit(True).alias("is_call"),
            "request_id",
        )
    )
    events = pings.distinct().unionByName(failed_calls, allowMissingColumns=True)

    is_down = F.col("down")
    was_down = F.coalesce("was_down", F.lit(False))
    outage_start_flag = F.when(is_down & ~was_down, 1).otherwise(0)
    timeline = (
        OrderedGroups.by_range(events, ["host"], ["ts", "is_call", "request_id", "seq"])
        .looking_back(latest={"was_down": is_down})
        .looking_back(sums={"earlier_outages": outage_start_flag})
    )
    outages = (
        timeline.rows.filter(is_down | was_down)
        .groupBy(
            "host",
            (F.col("earlier_outages") + outage_start_flag)
            .cast("int")
            .alias("outage_no"),
        )
        .agg(
            F.min(F.when(is_down, F.col("ts"))).alias("began_at"),
            F.min(F.when(~is_down, F.col("ts"))).alias("recovered_at"),
            F.count_if(is_down).alias("failed_pings"),
            F.count_if("is_call").alias("failed_calls"),
        )
    )
    duration = millis_between("began_at", "recovered_at").alias("duration_ms")
    return outages.select(
        "host",
        "outage_no",
        "began_at",
        "recovered_at",
        duration,
        "failed_pings",
        "failed_calls",
    )


def _request_aggregates(seq_col: str, start_col: str, end_col: str) -> list[Column]:
    return [
        *(F.min_by(name, seq_col).alias(name) for name in _FIRST_ROW_COLUMNS),
        F.min(start_col).alias("started_at"),
        F.max(end_col).alias("ended_at"),
    ]
