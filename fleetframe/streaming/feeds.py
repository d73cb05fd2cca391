"""Streaming feeds of logs, messages and run events that combine the batch decoders with deduplication."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.operators import decode, logs, quarantine, runs
from fleetframe.operators.lookups import with_resolved_container
from fleetframe.schemas import MESSAGE_OPS, RECORD_KEY, ROW_KEY
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, run_concurrently, materialize
from fleetframe.streaming.source import CaptureStream

_LOG_LINE_SCHEMA = "host string, request_id string, seq bigint, container_id string, channel string, ts timestamp, line string"


def follow_logs(
    stream: CaptureStream,
    stdout: bool = True,
    stderr: bool = False,
    since: datetime | None = None,
) -> DataFrame:
    """Append the log chunks that match the filters to the ``logs`` table, without duplicates."""
    return stream.append_once(
        logs.delivered_chunks(stream.rows()).filter(
            logs.matches_log_filter(stdout, stderr, since)
        ),
        "logs",
    )


def follow_containers(
    stream: CaptureStream,
    keys: DataFrame,
    inspections: DataFrame,
    stdout: bool = True,
    stderr: bool = False,
    since: datetime | None = None,
    timestamps: bool = False,
) -> DataFrame:
    """Append matching log chunks for each (host, container) in ``keys`` to ``container_logs``, without duplicates.

    Keys that do not resolve to a container in ``inspections`` are written to the ``unresolved`` table.
    """
    lookup_df = materialize(
        with_resolved_container(
            keys.select("host", "container").distinct(), "container", inspections
        )
    )
    outputs.publish(
        lookup_df.filter(F.col("outcome") != "found").drop("container_id"),
        f"{stream.output}/unresolved",
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        chunks_df = logs.filter_by_containers(batch_df, lookup_df, inspections)
        lines_df = chunks_df.select(
            *ROW_KEY, "container_id", "channel", "ts", logs.line(timestamps)
        ).distinct()
        with cached(outputs.with_capture_date(lines_df)) as cached_df:
            outputs.append_missing(
                cached_df, f"{stream.output}/container_logs", ROW_KEY
            )

    stream.run(
        logs.delivered_chunks(stream.rows()).filter(
            logs.matches_log_filter(stdout, stderr, since)
        ),
        write_batch,
    )
    return stream.table("container_logs", _LOG_LINE_SCHEMA).drop(outputs.DAY_COLUMN)


def run_events(stream: CaptureStream) -> DataFrame:
    """Append each run's pull messages and container starts to the ``run_events`` table, without duplicates."""
    return stream.append_once(runs.extract_events(stream.rows()), "run_events")


def messages(stream: CaptureStream) -> DataFrame:
    """Append pull, push, build and removal messages to their typed tables, and rejects to ``quarantine``.

    Returns the union of the three message tables in a common schema.
    """

    def append_records(records: DataFrame, table: str) -> None:
        outputs.append_missing(
            outputs.with_capture_date(records), f"{stream.output}/{table}", RECORD_KEY
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with ExitStack() as stack:
            decoded = {
                table: stack.enter_context(
                    cached(quarantine.clear_valid_bodies(decoder(batch_df.distinct())))
                )
                for table, decoder in decode.MESSAGE_TABLES.items()
            }
            run_concurrently(
                batch_df.sparkSession,
                lambda table: append_records(
                    quarantine.get_valid_records(decoded[table]), table
                ),
                decoded,
            )
            append_records(
                reduce(DataFrame.union, map(quarantine.rejected, decoded.values())),
                "quarantine",
            )

    def read_table(table: str) -> DataFrame:
        schema_df = outputs.with_capture_date(
            quarantine.get_valid_records(decode.MESSAGE_TABLES[table](rows))
        )
        return outputs.read_or_empty(schema_df, f"{stream.output}/{table}")

    rows = stream.rows().filter(is_ok(*MESSAGE_OPS))
    stream.run(rows, write_batch)
    return _union_messages(*map(read_table, decode.MESSAGE_TABLES))


def _union_messages(
    transfers: DataFrame, builds: DataFrame, removals: DataFrame
) -> DataFrame:
    common_cols = [*RECORD_KEY, "op", "target", "ts", "kind"]
    message_dfs = [
        transfers.select(
            *common_cols,
            F.coalesce("error", "status").alias("detail"),
            "layer_id",
            "current_bytes",
        ),
        builds.select(*common_cols, F.coalesce("error", "text").alias("detail")),
        removals.select(*common_cols, F.coalesce("image", "image_id").alias("detail")),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), message_dfs)
