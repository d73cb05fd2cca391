"""Streaming jobs that read a data directory's ``captures`` table as new files arrive.

With an ``output_dir``, a job processes only the data added since its last run there and retains
pending state. Without one, it runs once over a bounded table and flushes that state. ``options`` sets
the remaining ``CaptureStream`` fields, such as ``lateness``, ``interval`` and ``end_of_input``.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from fleetframe.plans import inputs
from fleetframe.sources.tables import table_path
from fleetframe.streaming import feeds, monitors, state, transfers
from fleetframe.streaming.source import CaptureStream


def follow_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stdout: bool = True,
    stderr: bool = True,
    since: datetime | None = None,
    **options: Any,
) -> DataFrame:
    """Stream deduplicated logs for all containers."""
    return feeds.follow_logs(
        _create_capture_stream(spark, data_dir, output_dir, options),
        stdout,
        stderr,
        since,
    )


def follow_container_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    containers: inputs.Containers | None = None,
    stdout: bool = True,
    stderr: bool = False,
    since: datetime | None = None,
    timestamps: bool = False,
    inspections_dir: str | None = None,
    **options: Any,
) -> DataFrame:
    """Stream logs for the given containers, matched by ID, short ID or name.

    ``containers`` defaults to those in ``lookup_keys``. Container name history is loaded once at
    startup, from ``inspections_dir`` if set and otherwise from ``data_dir``.
    """
    requested_containers = inputs.load_requested_containers(spark, data_dir, containers)
    identities = inputs.load_identities(spark, inspections_dir or data_dir)
    stream = _create_capture_stream(spark, data_dir, output_dir, options)
    return feeds.follow_containers(
        stream, requested_containers, identities, stdout, stderr, since, timestamps
    )


def stream_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Decode pull, push, build and removal messages into typed tables."""
    return feeds.messages(_create_capture_stream(spark, data_dir, output_dir, options))


def stream_run_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Publish the pull messages and container start events for each run."""
    return feeds.run_events(
        _create_capture_stream(spark, data_dir, output_dir, options)
    )


def stream_transfer_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    wait: timedelta = timedelta(days=7),
    **options: Any,
) -> DataFrame:
    """Emit one outcome per pull or push, when its result is known or it times out."""
    return transfers.transfer_outcomes(
        _create_capture_stream(spark, data_dir, output_dir, options), wait
    )


def stream_container_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Maintain a table of each container's last known state, with removals applied."""
    return state.container_state(
        _create_capture_stream(spark, data_dir, output_dir, options)
    )


def stream_call_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Monitor call volumes and failure rates per operation over one-hour sliding windows."""
    return monitors.call_windows(
        _create_capture_stream(spark, data_dir, output_dir, options)
    )


def stream_start_latency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Match create events to start events, and flag containers not started within ten minutes."""
    return monitors.start_latency(
        _create_capture_stream(spark, data_dir, output_dir, options)
    )


def stream_stderr_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options: Any
) -> DataFrame:
    """Detect bursts of stderr output per container."""
    return monitors.stderr_bursts(
        _create_capture_stream(spark, data_dir, output_dir, options)
    )


def _create_capture_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, options: dict[str, Any]
) -> CaptureStream:
    options = {"end_of_input": output_dir is None, **options}
    return CaptureStream(
        spark,
        table_path(data_dir, "captures"),
        inputs.resolve_output_folder(spark, output_dir),
        **options,
    )
