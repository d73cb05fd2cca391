"""Batch jobs that process container logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import calls, decode, logs, lookups
from fleetframe.plans import inputs
from fleetframe.schemas import ROW_KEY
from fleetframe.sources.scratch import materialize
from fleetframe.sources.tables import read_captures


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log chunks, deduplicated but otherwise unchanged."""
    return inputs.load_log_chunks(spark, data_dir)


def filter_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    containers: inputs.Containers | None = None,
    any_name: bool = False,
    stdout: bool = True,
    stderr: bool = False,
    since: datetime | None = None,
    timestamps: bool = False,
    tail: int | None = None,
) -> DataFrame:
    """Return the logs for ``containers``, defaulting to the containers in ``lookup_keys``.

    Containers are matched exactly as given. With ``any_name``, logs match whether they were requested
    by ID, short ID or name, and are reported under the container ID. ``tail`` keeps the last N chunks
    per container after the other filters are applied.
    """
    requested_containers = inputs.load_requested_containers(spark, data_dir, containers)
    chunks = inputs.load_log_chunks(spark, data_dir)
    if any_name:
        identities = inputs.load_identities(spark, data_dir)
        resolved_containers = lookups.with_resolved_container(
            requested_containers, "container", identities
        )
        matched_chunks = logs.filter_by_containers(
            chunks.filter(logs.matches_log_filter(stdout, stderr, since)),
            resolved_containers,
            identities,
        )
        requested_containers = None
        chunks = matched_chunks.withColumn("container", F.col("container_id"))
    return logs.fetch_logs(
        chunks, requested_containers, stdout, stderr, since, timestamps, tail
    )


def tail_logs(
    spark: SparkSession, data_dir: str, *, limit: int | None = None
) -> DataFrame:
    """Return the last ``limit`` chunks per container from stdout and stderr, or all chunks if no limit is set."""
    chunks = inputs.load_log_chunks(spark, data_dir, may_repeat=True)
    return logs.tail(
        chunks.filter(logs.matches_log_filter(stdout=True, stderr=True)), limit
    )


def first_match(
    spark: SparkSession, data_dir: str, *, log_phrase: str, build_phrase: str
) -> DataFrame:
    """Find the first chunk containing the given phrase in each log or build response, with the elapsed time."""
    captures = read_captures(spark, data_dir)
    columns = [*ROW_KEY, "op", "target", "ts", "text"]
    request_columns = {"op": F.lit("container_logs"), "target": F.col("container")}
    log_chunks = logs.delivered_chunks(captures).withColumns(request_columns)
    messages = log_chunks.select(*columns).union(
        decode.build_messages(captures).select(*columns)
    )
    phrase = F.when(F.col("op") == "container_logs", log_phrase).otherwise(build_phrase)
    return logs.first_match(
        messages, calls.requests(captures), F.col("text").contains(phrase)
    )


def assemble_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble complete log lines from chunks that contain partial or multiple lines."""
    return logs.assemble_lines(inputs.load_log_chunks(spark, data_dir))


def frequent_log_patterns(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent message patterns in each channel."""
    return logs.find_frequent_patterns(
        inputs.load_log_chunks(spark, data_dir), min_share
    )


def log_volume_by_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate log volume by image: chunk count, error chunk count and total bytes."""
    return logs.summarize_volume_by_image(
        inputs.load_log_chunks(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
    )


def crash_last_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container crash with the last stderr output from the preceding five minutes."""
    crashes = materialize(
        logs.find_crashes(inputs.load_all_inspections(spark, data_dir))
    )
    return logs.with_pre_crash_stderr(crashes, inputs.load_log_chunks(spark, data_dir))
