"""Outcomes, layer progress and registry metrics for image pulls and pushes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import http_error_label
from fleetframe.functions.image_names import registry_label
from fleetframe.functions.messages import matches_fast_path
from fleetframe.functions.times import millis_between, to_utc_date
from fleetframe.operators import decode
from fleetframe.operators.calls import (
    get_requests_with_coverage,
    seq_bit_mask,
    seq_word_index,
)
from fleetframe.schemas import REQUEST_KEY, TRANSFER_OPS


def filter_fault_candidates(captures: DataFrame) -> DataFrame:
    """Return the rows that must be decoded to find every pull, push and build fault."""
    return captures.filter(~matches_fast_path(F.col("op"), F.col("body")))


def fault_text() -> Column:
    """Return a decoded message's error text or reject reason, or null if it is not a fault."""
    return F.coalesce("error", "error_reason")


def first_fault(*extra_columns: str) -> Column:
    """Aggregate decoded messages to the ``fault`` with the lowest seq, as (error_seq, error, *extra_columns).

    Partial results can be merged with ``min``, which again yields the first fault.
    """
    fault = F.struct(
        F.col("seq").alias("error_seq"), fault_text().alias("error"), *extra_columns
    )
    return F.min(F.when(fault_text().isNotNull(), fault)).alias("fault")


def get_first_faults(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first ``fault`` of each request that has one."""
    return (
        messages.filter(fault_text().isNotNull())
        .groupBy(*REQUEST_KEY)
        .agg(first_fault(*extra_columns))
    )


def with_outcome(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Classify each request as failed, succeeded or incomplete, adding ``outcome``, ``error`` and ``error_seq``.

    ``requests`` comes from ``get_requests_with_coverage``. ``summaries`` has at most one row per request,
    with its first ``fault``; its columns are preserved.
    """
    ok, fault = F.col("ok"), F.col("fault")
    outcome = (
        F.when(~ok | fault.isNotNull(), "failed")
        .when(F.col("complete"), "succeeded")
        .otherwise("incomplete")
    )
    return requests.join(summaries, list(REQUEST_KEY), "left").withColumns(
        {
            "fault": F.when(ok, fault),
            "outcome": outcome,
            "error": F.when(ok, fault["error"]).otherwise(http_error_label()),
            "error_seq": F.when(ok, fault["error_seq"]),
        }
    )


def outcomes(captures: DataFrame, ops: Sequence[str] = TRANSFER_OPS) -> DataFrame:
    """Return each transfer with its outcome, ``registry`` and ``duration_ms``. ``ops`` selects pulls or pushes."""
    fault_candidates = filter_fault_candidates(captures.filter(F.col("op").isin(*ops)))
    return _classify_transfers(
        captures, get_first_faults(decode.transfer_messages(fault_candidates)), ops
    )


def get_outcomes_with_bytes(captures: DataFrame) -> DataFrame:
    """Return ``outcomes`` plus ``bytes``, the sum of each layer's last reported count. Messages are decoded once."""
    layers = (
        decode.transfer_messages(captures)
        .filter(F.col("current_bytes").isNotNull() | fault_text().isNotNull())
        .groupBy(*REQUEST_KEY, "layer_id")
        .agg(first_fault(), _last_non_null("current_bytes").alias("bytes"))
    )
    totals = layers.groupBy(*REQUEST_KEY).agg(
        F.min("fault").alias("fault"), F.try_sum("bytes").alias("bytes")
    )
    return _classify_transfers(captures, totals)


def get_layer_progress(messages: DataFrame) -> DataFrame:
    """Return the latest status and byte counts for each layer of each transfer.

    Messages are counted in 64-bit bitmaps, which deduplicates them and compacts long transfers before the shuffle.
    """
    byte_columns = ("current_bytes", "total_bytes")
    bitmaps = (
        messages.filter(F.col("layer_id").isNotNull())
        .groupBy(*REQUEST_KEY, "layer_id", "status", seq_word_index("seq"))
        .agg(
            F.bit_or(seq_bit_mask("seq")).alias("seen"),
            F.max("seq").alias("last_seq"),
            *(_last_non_null(column).alias(column) for column in byte_columns),
            *(
                F.max(_seq_if_not_null(column)).alias(f"{column}_seq")
                for column in byte_columns
            ),
        )
    )
    return bitmaps.groupBy(*REQUEST_KEY, "layer_id").agg(
        F.max_by("status", "last_seq").alias("last_status"),
        *(F.max_by(column, f"{column}_seq").alias(column) for column in byte_columns),
        F.sum(F.bit_count("seen")).alias("messages"),
    )


def summarize_layer_downloads(messages: DataFrame) -> DataFrame:
    """Aggregate pull messages into download counts and potential cache savings per registry and layer.

    ``refetched_bytes`` measures repeat downloads of the layer by the same host. ``cacheable_bytes``
    is the registry egress that a fleet-wide shared cache would have saved.
    """
    registry = registry_label(F.max_by("target", "seq"))
    downloads = (
        messages.filter(
            (F.col("op") == "image_pull") & F.col("current_bytes").isNotNull()
        )
        .groupBy(*REQUEST_KEY, "layer_id")
        .agg(
            registry.alias("registry"), F.max_by("current_bytes", "seq").alias("bytes")
        )
    )
    per_host = downloads.groupBy("registry", "layer_id", "host").agg(
        F.count("*").alias("downloads"),
        F.try_sum("bytes").alias("bytes"),
        F.max("bytes").alias("needed"),
    )
    total_bytes = F.try_sum("bytes")
    return per_host.groupBy("registry", "layer_id").agg(
        F.sum("downloads").alias("downloads"),
        F.count("*").alias("hosts"),
        total_bytes.alias("bytes"),
        F.try_subtract(total_bytes, F.try_sum("needed")).alias("refetched_bytes"),
        F.try_subtract(total_bytes, F.max("needed")).alias("cacheable_bytes"),
    )


def registry_reliability(outcomes: DataFrame) -> DataFrame:
    """Aggregate ``get_outcomes_with_bytes`` into outcome counts, top error and bytes per registry, op and day."""
    group_keys = ["registry", "op", "day"]
    per_error = (
        outcomes.withColumn("day", to_utc_date("started_at"))
        .groupBy(*group_keys, "outcome", "error")
        .agg(
            F.count("*").alias("transfers"),
            F.try_sum(F.zeroifnull("bytes")).alias("bytes"),
        )
    )

    def count_transfers(outcome: str) -> Column:
        return F.sum(
            F.when(F.col("outcome") == outcome, F.col("transfers")).otherwise(0)
        )

    error_sort_key = F.when(
        F.col("outcome") == "failed", F.struct(-F.col("transfers"), "error")
    )
    return per_error.groupBy(*group_keys).agg(
        F.sum("transfers").alias("transfers"),
        *(
            count_transfers(outcome).alias(outcome)
            for outcome in ("succeeded", "failed", "incomplete")
        ),
        F.try_divide(
            count_transfers("failed"),
            count_transfers("succeeded") + count_transfers("failed"),
        ).alias("failure_rate"),
        F.min_by("error", error_sort_key).alias("top_error"),
        F.try_sum("bytes").alias("bytes"),
    )


def compute_duration_quantiles(
    outcomes: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50, p90 and p99 durations of successful transfers, with a relative rank error of at most 1/accuracy."""
    quantiles = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        outcomes.filter(F.col("outcome") == "succeeded")
        .groupBy("registry", "op")
        .agg(
            F.count("*").alias("transfers"),
            *(
                quantiles[i].alias(name)
                for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def _classify_transfers(
    captures: DataFrame, summaries: DataFrame, ops: Sequence[str] = TRANSFER_OPS
) -> DataFrame:
    transfers = get_requests_with_coverage(captures, F.col("op").isin(*ops))
    return with_outcome(transfers, summaries).withColumns(
        {
            "registry": registry_label(F.col("target")),
            "duration_ms": millis_between("started_at", "ended_at"),
        }
    )


def _last_non_null(column: str) -> Column:
    return F.max_by(column, _seq_if_not_null(column))


def _seq_if_not_null(column: str) -> Column:
    return F.when(F.col(column).isNotNull(), F.col("seq"))
