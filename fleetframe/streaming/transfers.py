"""Emit the outcome of each pull and push exactly once, as soon as it is final.

State is stored in a table of pending transfers, so every step is an aggregation or a join.
``applyInPandasWithState`` would spend milliseconds per transfer on conversions alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import verdicts
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import REQUEST_KEY, TRANSFER_OPS
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, materialize, staged
from fleetframe.streaming.source import CaptureStream
from fleetframe.streaming.upserts import Backlog

_BUCKET, _BUCKETS = "key_bucket", 16
_OUTCOME_SCHEMA = (
    "host string, request_id string, op string, target string, outcome string, error string, "
    f"error_seq bigint, {_BUCKET} int"
)
# Placeholder timestamp for newly read chunks, replaced once the job has caught up and knows the current time.
_JUST_READ_SENTINEL = datetime(9999, 1, 1, tzinfo=timezone.utc)


def transfer_outcomes(stream: CaptureStream, timeout: timedelta) -> DataFrame:
    """Append one row per transfer to the ``transfer_outcomes`` table.

    An outcome is final once every chunk up to the transfer's first error or its end has arrived. Until
    then the transfer stays in the ``undecided`` table; after ``timeout`` of inactivity it is classified from
    the chunks so far. The current time is the latest arrival read once the job has caught up, and inactivity
    is measured from when a chunk is read, so neither host clock skew nor a late file can cause a timeout.

    The output table is partitioned by a hash of the transfer key and also tracks which outcomes have been
    emitted, so chunks that arrive after an outcome never produce a duplicate, however late they are.
    """
    emitter = _OutcomeEmitter(
        f"{stream.output}/transfer_outcomes",
        Backlog(f"{stream.output}/undecided"),
        timeout,
    )
    chunks = stream.rows().where(F.col("op").isin(*TRANSFER_OPS))
    stream.run(
        chunks, lambda batch, _: emitter.take(batch, caught_up=bool(stream.interval))
    )
    if (spans := emitter.undecided.read(stream.spark)) is not None:
        emitter.announce(spans, caught_up=True, end_of_input=stream.end_of_input)
    return emitter.announced(stream.spark).drop(_BUCKET)


@dataclass
class _OutcomeEmitter:
    table: str
    undecided: Backlog
    wait: timedelta
    # Latest arrival time seen in this run, in epoch milliseconds.
    now_ms: int = 0

    def announced(self, spark: SparkSession) -> DataFrame:
        return outputs.read_or_empty(
            spark.createDataFrame([], _OUTCOME_SCHEMA), self.table
        )

    def take(self, batch: DataFrame, caught_up: bool) -> None:
        """Emit the outcomes that ``batch`` finalizes and store the remaining transfers. Idempotent on replay."""
        self.now_ms = max(
            self.now_ms, batch.agg(F.max(F.unix_millis("received_at"))).first()[0] or 0
        )
        new_spans = verdicts.build_spans(batch).withColumn(
            "last_chunk_at", F.lit(_JUST_READ_SENTINEL)
        )
        self.announce(
            materialize(verdicts.merge_spans(self.undecided.added_to(new_spans))),
            caught_up,
        )

    def announce(
        self, spans: DataFrame, caught_up: bool, end_of_input: bool = False
    ) -> None:
        """Emit final or timed-out outcomes that have not been emitted yet, and update the backlog.

        Emitted keys are read once and semi-joined to ``spans``, so a small batch filters them before any shuffle.
        """
        last_seen = F.col("last_chunk_at")
        is_ready = F.col("decided") | F.lit(end_of_input)
        if caught_up and self.now_ms:
            now = F.timestamp_millis(F.lit(self.now_ms))
            spans = spans.withColumn(
                "last_chunk_at",
                F.when(last_seen == F.lit(_JUST_READ_SENTINEL), now).otherwise(
                    last_seen
                ),
            )
            is_ready |= F.unix_millis(last_seen) < self.now_ms - self.wait // timedelta(
                milliseconds=1
            )
        buckets = spans.agg(F.collect_set(_request_bucket())).first()[0]
        emitted_keys = (
            self.announced(spans.sparkSession)
            .where(F.col(_BUCKET).isin(buckets))
            .select(*REQUEST_KEY)
        )
        matched_keys = emitted_keys.join(spans, list(REQUEST_KEY), "left_semi")
        with (
            staged(hot_join(spans, matched_keys, REQUEST_KEY, "left_anti")) as pending,
            cached(
                verdicts.classify_transfers(pending)
                .where(is_ready)
                .drop("decided", "last_chunk_at")
            ) as ready,
        ):
            outputs.append(
                ready.withColumn(_BUCKET, _request_bucket()),
                self.table,
                REQUEST_KEY,
                partition_by=_BUCKET,
            )
            self.undecided.keep(hot_join(pending, ready, REQUEST_KEY, "left_anti"))


def _request_bucket() -> Column:
    return F.pmod(F.xxhash64(*REQUEST_KEY), F.lit(_BUCKETS)).cast("int")
