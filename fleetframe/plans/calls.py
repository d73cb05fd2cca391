"""Jobs for API calls: outcomes, transfers, runs and host health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetframe.operators import calls, commands, current, runs, transfers
from fleetframe.plans import inputs
from fleetframe.schemas import REQUEST_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import materialize
from fleetframe.sources.tables import read_captures


def classify_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each recorded call."""
    return calls.classify_calls(read_captures(spark, data_dir))


def api_error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up call counts and error rates by operation, day and host, with subtotals."""
    return calls.roll_up_errors(read_captures(spark, data_dir))


def failed_call_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error messages that hosts returned for failed calls, grouped by message text."""
    return calls.summarize_failure_messages(read_captures(spark, data_dir))


def capture_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate, late and missing capture data per host and day."""
    return calls.capture_completeness(read_captures(spark, data_dir))


def host_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each host's outages from its pings, and report the calls that failed during them."""
    return calls.detect_host_outages(read_captures(spark, data_dir))


def transfer_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every pull and push to ``transfer_outcomes`` as succeeded, failed or incomplete."""
    outcomes = transfers.outcomes(read_captures(spark, data_dir)).select(
        *REQUEST_KEY,
        "op",
        "target",
        "outcome",
        "error",
        "error_seq",
        "chunks",
        "started_at",
        "ended_at",
    )
    return outputs.publish(
        outcomes, f"{inputs.resolve_output_folder(spark, output_dir)}/transfer_outcomes"
    )


def layer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest progress of each layer in every pull and push."""
    return transfers.get_layer_progress(
        inputs.records(spark, data_dir, "transfer_messages", may_repeat=True)
    )


def layer_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's download count and the bytes that retaining or caching it would save."""
    return transfers.summarize_layer_downloads(
        inputs.records(spark, data_dir, "transfer_messages", may_repeat=True)
    )


def registry_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfer failures, the most frequent error and bytes transferred per registry and day."""
    return transfers.registry_reliability(
        transfers.get_outcomes_with_bytes(read_captures(spark, data_dir))
    )


def approx_transfer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations of successful pulls and pushes per registry."""
    return transfers.compute_duration_quantiles(
        transfers.outcomes(read_captures(spark, data_dir))
    )


def run_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run to ``run_outcomes`` with the container it started or the stage at which it stopped."""
    outcomes = runs.get_outcomes(read_captures(spark, data_dir))
    return outputs.publish(
        outcomes, f"{inputs.resolve_output_folder(spark, output_dir)}/run_outcomes"
    )


def run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's events in order: its pull messages, then the container it started."""
    return runs.build_timeline(read_captures(spark, data_dir))


def container_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the starts, stops, restarts and removals of each container across all of its names."""
    classified_calls = calls.classify_calls(read_captures(spark, data_dir))
    return commands.summarize_by_container(
        classified_calls, inputs.load_current_inspections(spark, data_dir)
    )


def restart_loops(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = timedelta(minutes=5),
    min_starts: int = 5,
) -> DataFrame:
    """Detect periods of repeated container starts within ``gap`` of each other, including on staging hosts."""
    captures = inputs.load_captures_with_staging(spark, data_dir)
    inspections = materialize(current.select_identities(current.inspections(captures)))
    return commands.detect_restart_loops(captures, inspections, gap, min_starts)


def image_removal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image removal's outcome and the number of tags and layers it removed."""
    return commands.summarize_image_removals(read_captures(spark, data_dir))
