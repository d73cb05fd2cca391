"""Container log operators. Volume can be heavily skewed, so no step collects all of a container's logs in one task."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.functions.text import bare, short_id, trim_ascii
from fleetframe.functions.times import (
    timestamp_literal,
    format_iso_timestamp,
    millis_between,
)
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.lookups import resolve_containers, with_resolved_container
from fleetframe.operators.ordered import (
    OrderedGroups,
    concat_in_order,
    get_last_per_group,
    with_row_number,
)
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import CAPTURE_ORDER, CHANNELS, REQUEST_KEY, ROW_KEY

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def delivered_chunks(captures: DataFrame) -> DataFrame:
    """Return every successful log row, including duplicates. ``container`` is the raw request target."""
    return captures.filter(is_ok("container_logs")).select(
        *ROW_KEY,
        F.col("target").alias("container"),
        "channel",
        "ts",
        F.coalesce("body", F.lit("")).alias("text"),
    )


def chunks(captures: DataFrame) -> DataFrame:
    """Return the deduplicated log chunks."""
    return delivered_chunks(captures).distinct()


def matches_log_filter(
    stdout: bool = True, stderr: bool = False, since: datetime | None = None
) -> Column:
    """Match rows on the selected channels at or after ``since``. Both predicates are pushed down to the scan."""
    on_channel = F.col("channel").isin(
        [name for name, enabled in zip(CHANNELS, (stdout, stderr)) if enabled]
    )
    return (
        on_channel
        if since is None
        else on_channel & (F.col("ts") >= timestamp_literal(since))
    )


def fetch_logs(
    chunks: DataFrame,
    containers: DataFrame | None = None,
    stdout: bool = True,
    stderr: bool = False,
    since: datetime | None = None,
    timestamps: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """Return the logs for the (host, container) pairs in ``containers``, or for all containers if omitted.

    ``line`` is the chunk's text, prefixed with its UTC timestamp if ``timestamps`` is set. ``limit``
    keeps only that many of each container's latest matching chunks.
    """
    filtered = chunks.filter(matches_log_filter(stdout, stderr, since))
    if containers is not None:
        join_keys = ["host", "container"]
        filtered = hot_join(
            filtered, containers.select(*join_keys).distinct(), join_keys, "left_semi"
        )
    if limit is not None:
        filtered = tail(filtered, limit)
    return filtered.select(*ROW_KEY, "container", "ts", line(timestamps))


def line(timestamps: bool) -> Column:
    """Return a chunk's text, prefixed with its UTC timestamp if ``timestamps`` is set."""
    return (
        F.concat_ws(" ", format_iso_timestamp("ts", 6), "text")
        if timestamps
        else F.col("text")
    ).alias("line")


def filter_by_containers(
    chunks: DataFrame, containers: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Keep chunks written by the given (host, container_id) pairs under any alias, and add ``container_id``."""
    names = F.array("container_id", short_id("container_id"), "name")
    selected_inspections = inspections.join(
        containers, list(CONTAINER_KEY), "left_semi"
    )
    aliases = selected_inspections.select(
        "host", F.explode(F.transform(names, bare)).alias("known_as")
    ).distinct()
    # Only chunks that match a current or past alias of a selected container need the point-in-time lookup.
    candidates = hot_join(
        chunks.withColumn("known_as", bare("container")),
        aliases,
        ["host", "known_as"],
        "left_semi",
    )
    resolved = with_resolved_container(candidates, "container", inspections, at="ts")
    return hot_join(resolved, selected_inspections, CONTAINER_KEY, "left_semi").select(
        *chunks.columns, "container_id"
    )


def tail(chunks: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the last ``limit`` distinct chunks per container, or all if omitted. ``from_end`` is 1 for the latest."""
    keys = ["host", "container"]
    chunks = chunks.select(*ROW_KEY, "container", "channel", "ts", "text")
    within_limit = F.lit(True) if limit is None else F.col("from_end") <= limit
    if limit is not None and limit < int(
        chunks.sparkSession.conf.get(_GROUP_LIMIT_SETTING)
    ):
        # Below this threshold Spark applies the limit in each input task, before the shuffle. Duplicates share a rank.
        newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, CAPTURE_ORDER))
        latest_chunks = (
            chunks.withColumn("from_end", F.dense_rank().over(newest_first))
            .filter(within_limit)
            .distinct()
        )
    else:
        chunks = chunks.distinct()
        totals = chunks.groupBy(F.struct(*keys).alias("owner")).agg(
            F.count("*").alias("total")
        )
        latest_chunks = (
            with_row_number(chunks, keys, CAPTURE_ORDER, "earlier")
            .withColumn("owner", F.struct(*keys))
            .transform(hot_join, totals, ["owner"])
            .withColumn("from_end", (F.col("total") - F.col("earlier")).cast("int"))
            .filter(within_limit)
        )
    return latest_chunks.select(
        *ROW_KEY, "container", "from_end", "channel", "ts", "text"
    )


def first_match(
    messages: DataFrame, requests: DataFrame, condition: Column
) -> DataFrame:
    """Find each request's first message (by seq) that meets ``condition``, with the time since the request started.

    ``messages`` must have the row key, op, target, ts and text; ``requests`` provides ``started_at``.
    """
    output_cols = ["op", "target", "seq", "ts", "text"]
    first_matches = (
        messages.filter(condition)
        .groupBy(*REQUEST_KEY)
        .agg(F.min_by(F.struct(*output_cols), "seq").alias("first"))
    )
    return first_matches.join(
        requests.select(*REQUEST_KEY, "started_at"), list(REQUEST_KEY)
    ).select(
        *REQUEST_KEY,
        "first.*",
        millis_between("started_at", "first.ts").alias("after_ms"),
    )


def assemble_lines(chunks: DataFrame) -> DataFrame:
    """Reassemble lines per response and channel from chunks that hold partial or multiple lines.

    A fragment's line number is the count of line feeds before it, so only the fragments of split lines
    are aggregated. A line takes ``container`` and ``ts`` from the chunk that holds its first character.
    """
    stream_key = [*REQUEST_KEY, "channel"]
    text, offset = F.col("text"), F.col("offset")
    line_feed_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"))
    )
    is_terminated = text.endswith("\n")
    ordered_chunks = OrderedGroups.by_seq(
        chunks.filter(F.col("channel").isin(*CHANNELS) & (text != "")), stream_key
    )
    with_line_counts = ordered_chunks.looking_back(
        sums={"lines_before": line_feed_count},
        latest={"after_line_feed": is_terminated},
    )
    exploded_text = F.posexplode(
        F.regexp_extract_all(text, F.lit(r"[^\n]*+\n|[^\n]++"), 0)
    ).alias("offset", "piece")
    fragments = with_line_counts.rows.select("*", exploded_text).select(
        *stream_key,
        "seq",
        (F.col("lines_before") + offset).alias("line_no"),
        F.struct("container", "ts").alias("origin"),
        F.col("piece").alias("text"),
        ((offset > 0) | F.coalesce("after_line_feed", F.lit(True))).alias(
            "begins_line"
        ),
    )
    is_complete_line = F.col("begins_line") & is_terminated
    reassembled = (
        fragments.filter(~is_complete_line)
        .groupBy(*stream_key, "line_no")
        .agg(
            F.min_by("origin", "seq").alias("origin"),
            concat_in_order(text, "", F.col("seq")).alias("text"),
        )
    )
    lines = (
        fragments.filter(is_complete_line)
        .select(*reassembled.columns)
        .union(reassembled)
    )
    stripped_text = F.regexp_replace(text, r"\r?\n\z", "")
    return lines.select(
        *stream_key,
        "line_no",
        "origin.*",
        stripped_text.alias("line"),
        is_terminated.alias("terminated"),
    )


def find_frequent_patterns(chunks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the patterns that make up at least ``min_share`` of a channel, using exact counts.

    A chunk's pattern is its trimmed text with each run of digits replaced by ``#``.
    """
    pattern = F.regexp_replace(trim_ascii("text"), "[0-9]+", "#")
    counts = (
        chunks.filter(F.col("channel").isin(*CHANNELS))
        .groupBy("channel", pattern.alias("pattern"))
        .agg(F.count("*").alias("chunks"))
        .filter(F.col("pattern") != "")
    )
    totals = counts.groupBy("channel").agg(F.sum("chunks").alias("channel_chunks"))
    # Safe to broadcast: there is one row per channel, so at most two.
    return counts.join(F.broadcast(totals), "channel").filter(
        F.col("chunks") / F.col("channel_chunks") >= min_share
    )


def summarize_volume_by_image(chunks: DataFrame, inspections: DataFrame) -> DataFrame:
    """Aggregate log volume per image, resolving containers by id, short id or name.

    Logs whose container is unknown or ambiguous are counted under a null image.
    """
    log_volume = chunks.groupBy("host", F.col("container").alias("lookup_key")).agg(
        F.count("*").alias("chunks"),
        F.count_if(F.col("channel") == "stderr").alias("stderr_chunks"),
        F.sum(F.octet_length("text")).alias("bytes"),
    )
    resolved = resolve_containers(log_volume, inspections, carried=log_volume.columns)
    container = F.when(F.col("container_id").isNotNull(), F.struct(*CONTAINER_KEY))
    return resolved.groupBy("image").agg(
        F.count_distinct(container).alias("containers"),
        *(F.sum(name).alias(name) for name in ("chunks", "stderr_chunks", "bytes")),
    )


def find_crashes(all_inspections: DataFrame) -> DataFrame:
    """Return one row per distinct exit with a non-zero code, taken from its latest inspection."""
    failed_exits = all_inspections.select(
        *CONTAINER_KEY, *CAPTURE_ORDER, "name", "config.image", "state.*"
    ).filter(
        ~F.col("running") & (F.col("exit_code") != 0) & F.col("finished_at").isNotNull()
    )
    crash_key = [*CONTAINER_KEY, "finished_at"]
    return get_last_per_group(failed_exits, crash_key).select(
        *crash_key, "exit_code", "image", "name"
    )


def with_pre_crash_stderr(
    crashes: DataFrame, chunks: DataFrame, lookback: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Add the stderr chunk count and the latest stderr chunk from the ``lookback`` interval before each crash.

    Logs may reference the container by id, short id or name. To avoid a range join with chunks, each
    crash inserts a marker at both ends of its interval into the timeline of each alias. Its count is
    the difference between the running counts at those markers.
    """
    crash_key = [*CONTAINER_KEY, "finished_at"]
    lookback_ms = lookback // timedelta(milliseconds=1)
    end_ms = F.unix_millis("finished_at")
    names = F.array_distinct(
        F.array("container_id", short_id("container_id"), bare("name"))
    )
    crash_aliases = crashes.select(*crash_key, F.explode(names).alias("known_as"))
    markers = crash_aliases.withColumn("sign", F.explode(F.lit([-1, 1]))).withColumn(
        "ms", F.when(F.col("sign") > 0, end_ms + 1).otherwise(end_ms - lookback_ms)
    )
    stderr_per_ms = (
        chunks.filter(F.col("channel") == "stderr")
        .groupBy(
            "host", bare("container").alias("known_as"), F.unix_millis("ts").alias("ms")
        )
        .agg(
            F.count("*").alias("written"),
            F.max(F.struct(*CAPTURE_ORDER, "text")).alias("newest"),
        )
        .transform(
            hot_join,
            crash_aliases.select("host", "known_as").distinct(),
            ["host", "known_as"],
            "left_semi",
        )
    )
    events = markers.unionByName(stderr_per_ms, allowMissingColumns=True).withColumn(
        "is_output", F.col("sign").isNull()
    )
    timeline = OrderedGroups.by_range(
        events, ["host", "known_as"], ["ms", "is_output", "container_id", "finished_at"]
    ).looking_back(
        sums={"written_before": F.col("written")}, latest={"last": F.col("newest")}
    )

    in_interval = (F.col("sign") > 0) & (
        F.unix_millis("last.ts") >= end_ms - lookback_ms
    )
    stderr_stats = (
        timeline.rows.filter(~F.col("is_output"))
        .groupBy(*crash_key)
        .agg(
            F.sum(F.col("sign") * F.col("written_before")).alias("stderr_chunks"),
            F.max(F.when(in_interval, F.col("last"))).alias("last"),
        )
    )
    return crashes.join(stderr_stats, crash_key).select(
        *crash_key,
        "exit_code",
        "image",
        "stderr_chunks",
        F.col("last.text").alias("last_text"),
        F.col("last.ts").alias("last_ts"),
    )
