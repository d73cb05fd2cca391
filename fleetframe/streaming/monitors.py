"""Event-time streaming metrics: call volumes, start latencies and stderr bursts.

Each job stores a deduplicated projection of its input in the ``events`` table and appends a new version
of each result that a batch affects. Results are monotonic: new events can only increase a count, move a
start earlier or extend a burst, so the current version can be identified even after replays. No state
is held in memory between batches, and unaffected results are never reread.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from fleetframe.functions.calls import is_ok
from fleetframe.functions.times import millis_between, to_utc_date
from fleetframe.operators import decode, logs
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import ROW_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import materialize
from fleetframe.streaming.source import CaptureStream, as_interval
from fleetframe.streaming.upserts import Backlog

_CALL_WINDOW_SCHEMA = "window_start timestamp, op string, calls bigint, failures bigint"
_LATENCY_SCHEMA = (
    "host string, request_id string, seq bigint, container_id string, created_at timestamp, "
    "received_at timestamp, started_at timestamp"
)
_BURST_SCHEMA = "host string, container string, began_at timestamp, ended_at timestamp, chunks bigint, bytes bigint"
_LOG_SOURCE_KEY = ("host", "container")


def call_windows(
    stream: CaptureStream,
    window_size: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Maintain call and failure counts per sliding window and op in the ``call_windows`` table.

    The first row of each response counts as one call. Partial totals are visible before a window closes.
    """
    key_columns = ["window_start", "op"]

    def assign_windows(calls: DataFrame) -> DataFrame:
        windowed = calls.withColumn(
            "window", F.window("ts", as_interval(window_size), as_interval(slide))
        )
        return windowed.withColumn("window_start", F.col("window.start"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_events, all_events, time_ranges = _store_events(stream, batch, batch_id)
        totals = (
            assign_windows(all_events.filter(time_ranges.widened(window_size).times()))
            .groupBy(*key_columns)
            .agg(
                F.count("*").alias("calls"), F.count_if(~F.col("ok")).alias("failures")
            )
            .join(
                assign_windows(batch_events).select(*key_columns).distinct(),
                key_columns,
                "left_semi",
            )
        )
        outputs.append(
            outputs.with_capture_date(totals, "window_start"),
            f"{stream.output}/call_windows",
            key_columns,
        )

    stream.run(
        stream.rows()
        .filter(F.col("seq") == 0)
        .select(*ROW_KEY, "op", "ts", is_ok().alias("ok")),
        write_batch,
    )
    grouped_versions = stream.table("call_windows", _CALL_WINDOW_SCHEMA).groupBy(
        *key_columns
    )
    latest_totals = grouped_versions.agg(
        *(F.max(name).alias(name) for name in ("calls", "failures"))
    )
    return latest_totals.withColumn("failure_rate", F.col("failures") / F.col("calls"))


def start_latency(
    stream: CaptureStream, timeout: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Record each container creation and its first start in the ``start_latency`` table.

    An unmatched creation stays in the ``waiting`` table until rows arrive more than ``timeout`` after it,
    and is then reported as timed out. A late-arriving start with an event time within the timeout corrects that.
    """
    backlog = Backlog(f"{stream.output}/waiting")
    timeout_micros = timeout // timedelta(microseconds=1)

    def emit_latencies(latencies: DataFrame, is_ready: Column) -> None:
        ready = outputs.with_capture_date(latencies.filter(is_ready), "created_at")
        outputs.append(ready, f"{stream.output}/start_latency", ROW_KEY)
        backlog.keep(latencies.filter(~is_ready))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        common_columns = [*ROW_KEY, "op", "ts", "received_at"]
        creations = decode.create_responses(batch, valid_only=True).select(
            *common_columns, "container_id"
        )
        starts = batch.filter(
            is_ok("container_start") & F.col("target").isNotNull()
        ).select(*common_columns, "target")
        batch_events, all_events, time_ranges = _store_events(
            stream, creations.union(starts), batch_id
        )
        affected = hot_join(
            all_events,
            batch_events.select(*CONTAINER_KEY).distinct(),
            CONTAINER_KEY,
            "left_semi",
        )
        joined = _join_starts(
            affected.filter(
                (F.col("op") == "container_create")
                & time_ranges.widened(timeout).times()
            ),
            affected.filter(
                (F.col("op") == "container_start")
                & time_ranges.widened(2 * timeout).times()
            ),
            timeout_micros,
        )
        latest_arrival_micros = batch.agg(
            F.zeroifnull(F.max(F.unix_micros("received_at")))
        ).first()[0]
        is_timed_out = (
            F.unix_micros("received_at") + timeout_micros < latest_arrival_micros
        )
        emit_latencies(
            materialize(_get_earliest_starts(backlog.added_to(joined))),
            F.col("started_at").isNotNull() | is_timed_out,
        )

    stream.run(stream.rows(), write_batch)
    if stream.end_of_input and (pending := backlog.read(stream.spark)) is not None:
        emit_latencies(pending, F.lit(True))
    latencies = _get_earliest_starts(
        stream.table("start_latency", _LATENCY_SCHEMA)
    ).drop("received_at")
    return latencies.withColumns(
        {
            "latency_ms": millis_between("created_at", "started_at"),
            "timed_out": F.col("started_at").isNull(),
        }
    )


def stderr_bursts(
    stream: CaptureStream,
    max_gap: timedelta = timedelta(minutes=5),
    min_chunks: int = 3,
) -> DataFrame:
    """Sessionize each container's stderr into ``stderr_bursts`` and return bursts of at least ``min_chunks``.

    A burst ends after a gap longer than ``max_gap``, and an arbitrarily late chunk can still merge two
    bursts. New chunks are merged with adjacent stored bursts, and each burst is written to every date
    partition it spans, so the cost of a batch does not depend on how many chunks a burst already has.
    """
    table = f"{stream.output}/stderr_bursts"
    gap_micros = max_gap // timedelta(microseconds=1)

    def get_latest_bursts(versions: DataFrame) -> DataFrame:
        return _aggregate_bursts(_sessionize_bursts(versions, gap_micros), F.max)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _, all_events, time_ranges = _store_events(stream, batch, batch_id)
        chunks = all_events.filter(
            time_ranges.times() & (F.col("batch") == batch_id)
        ).withColumns(
            {"began_at": F.col("ts"), "ended_at": F.col("ts"), "chunks": F.lit(1)}
        )
        # Pre-aggregate chunks into gap-sized time buckets so that a noisy container shuffles few rows.
        buckets = chunks.groupBy(
            *_LOG_SOURCE_KEY, _time_bucket("ts", gap_micros).alias("slot")
        )
        new_bursts = materialize(_aggregate_bursts(buckets, F.sum).drop("slot"))
        adjacent_bursts = outputs.read_or_empty(
            outputs.with_capture_date(new_bursts, "began_at"), table
        ).filter(time_ranges.widened(max_gap).days() & (F.col("batch") < batch_id))
        existing_bursts = get_latest_bursts(
            adjacent_bursts.join(new_bursts, list(_LOG_SOURCE_KEY), "left_semi")
        )
        merged = _aggregate_bursts(
            _sessionize_bursts(existing_bursts.unionByName(new_bursts), gap_micros),
            F.sum,
        )
        days = F.explode(F.sequence(to_utc_date("began_at"), to_utc_date("ended_at")))
        outputs.append(
            merged.filter(F.col("batch") == batch_id).withColumn(
                outputs.DAY_COLUMN, days
            ),
            table,
            _LOG_SOURCE_KEY,
        )

    stderr = logs.delivered_chunks(stream.rows()).filter(
        (F.col("channel") == "stderr") & F.col("container").isNotNull()
    )
    stream.run(
        stderr.select(
            *ROW_KEY, "container", "ts", F.octet_length("text").alias("bytes")
        ),
        write_batch,
    )
    bursts = get_latest_bursts(
        stream.table("stderr_bursts", f"{_BURST_SCHEMA}, batch bigint")
    )
    return bursts.filter(F.col("chunks") >= min_chunks).drop("batch")


def _store_events(
    stream: CaptureStream, batch: DataFrame, batch_id: int
) -> tuple[DataFrame, DataFrame, outputs.DailyTimeRanges]:
    """Store new events; return the deduplicated batch, all events with their ``batch`` id, and the batch's time ranges."""
    batch_events = materialize(
        outputs.with_capture_date(batch.distinct()).withColumn(
            "batch", F.lit(batch_id).cast("long")
        )
    )
    table = f"{stream.output}/events"
    time_ranges = outputs.DailyTimeRanges.of(batch_events)
    outputs.append(
        outputs.find_missing_rows(batch_events, table, ROW_KEY, time_ranges),
        table,
        ["ts"],
    )
    return batch_events, outputs.read_or_empty(batch_events, table), time_ranges


def _time_bucket(ts_column: str, micros: int) -> Column:
    return F.expr(
        f"unix_micros({ts_column}) div {micros + 1}L - int(unix_micros({ts_column}) % {micros + 1}L < 0)"
    )


def _join_starts(
    create_events: DataFrame, start_events: DataFrame, timeout_micros: int
) -> DataFrame:
    """Left join creations to starts, leaving ``started_at`` null unless the start is within the timeout.

    The join key includes a time bucket as wide as the timeout. This reduces skew by spreading a container
    in a restart loop over many tasks, and each creation only has to match its own bucket and the next.
    """
    bucket = _time_bucket("ts", timeout_micros)
    creations = create_events.withColumn(
        "slot", F.explode(F.array(bucket, bucket + 1))
    ).withColumnRenamed("ts", "created_at")
    starts = start_events.select(*CONTAINER_KEY, bucket.alias("slot"), "ts")
    within_timeout = (F.unix_micros("ts") - F.unix_micros("created_at")).between(
        0, timeout_micros
    )
    return creations.join(starts, [*CONTAINER_KEY, "slot"], "left").select(
        *ROW_KEY,
        "container_id",
        "created_at",
        "received_at",
        F.when(within_timeout, F.col("ts")).alias("started_at"),
    )


def _get_earliest_starts(latencies: DataFrame) -> DataFrame:
    creations = latencies.groupBy(*ROW_KEY, "container_id", "created_at", "received_at")
    return creations.agg(F.min("started_at").alias("started_at"))


def _sessionize_bursts(bursts: DataFrame, gap_micros: int) -> GroupedData:
    """Group each container's bursts that overlap or are at most ``gap_micros`` apart."""
    window_micros = F.unix_micros("ended_at") - F.unix_micros("began_at") + gap_micros
    gap_duration = F.make_interval(secs=window_micros.cast("decimal(18)") / 10**6)
    return bursts.groupBy(*_LOG_SOURCE_KEY, F.session_window("began_at", gap_duration))


def _aggregate_bursts(
    groups: GroupedData, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return one burst per group, combining sizes with ``agg_func``: sum for disjoint parts, max for versions."""
    return groups.agg(
        F.min("began_at").alias("began_at"),
        F.max("ended_at").alias("ended_at"),
        *(agg_func(name).alias(name) for name in ("chunks", "bytes")),
        F.max("batch").alias("batch"),
    ).drop("session_window")
