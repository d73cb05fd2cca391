"""Incrementally classify transfers whose chunks are still arriving.

State is stored as *spans*: one row per 64 consecutive seq values, with a bitmap of the chunks
received, plus one row per fault. Merging spans is order-independent and idempotent, and a long
transfer's spans are distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import http_error_label, is_ok
from fleetframe.operators import decode
from fleetframe.operators.calls import seq_bit_mask, seq_word_index
from fleetframe.operators.skew import hot_join
from fleetframe.operators.transfers import fault_text, filter_fault_candidates
from fleetframe.schemas import REQUEST_KEY, TRANSFER_OPS

_REQUEST_ATTRIBUTES = ("op", "target", "refusal")


def build_spans(captures: DataFrame) -> DataFrame:
    """Build one span per pull or push row, plus one for each fault among those rows."""
    transfer_rows = captures.filter(F.col("op").isin(*TRANSFER_OPS))
    common_columns = [
        *REQUEST_KEY,
        seq_word_index("seq").alias("word"),
        "op",
        "target",
        F.when(~is_ok(), http_error_label()).alias("refusal"),
        F.col("seq").alias("first_seq"),
        F.col("seq").alias("last_seq"),
        F.col("is_last").alias("ended"),
        F.col("received_at").alias("last_chunk_at"),
    ]
    fault = F.struct(F.col("seq").alias("error_seq"), fault_text().alias("error"))
    fault_candidates = decode.transfer_messages(filter_fault_candidates(transfer_rows))
    faults = fault_candidates.filter(fault_text().isNotNull()).select(
        *common_columns, fault.alias("fault")
    )
    return transfer_rows.select(
        *common_columns, seq_bit_mask("seq").alias("seen")
    ).unionByName(faults, allowMissingColumns=True)


def merge_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*REQUEST_KEY, "word", *_REQUEST_ATTRIBUTES, "fault").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.bool_or("ended").alias("ended"),
        F.max("last_chunk_at").alias("last_chunk_at"),
        F.bit_or("seen").alias("seen"),
    )


def classify_transfers(spans: DataFrame) -> DataFrame:
    """Derive each transfer's outcome from its merged spans, and flag final outcomes as ``decided``.

    An outcome is final once the first row has an HTTP error, or every chunk up to the first fault
    or the end of the transfer has arrived.
    """
    seen = F.col("seen")
    word = F.col("word")
    error_seq = F.col("error_seq")
    first_faults = (
        spans.dropna(subset="fault")
        .groupBy(*REQUEST_KEY)
        .agg(F.min("fault").alias("first"))
    )
    truncated_bitmap = F.expr("shiftleft(seen, 63 - int(error_seq & 63))")
    seen_up_to_fault = F.when(word < seq_word_index("error_seq"), seen).when(
        word == seq_word_index("error_seq"), truncated_bitmap
    )
    transfers = (
        hot_join(
            spans, first_faults.select(*REQUEST_KEY, "first.*"), REQUEST_KEY, "left"
        )
        .groupBy(*REQUEST_KEY, "error_seq", "error")
        .agg(
            *(
                F.min_by(column, "first_seq").alias(column)
                for column in _REQUEST_ATTRIBUTES
            ),
            F.max("last_chunk_at").alias("last_chunk_at"),
            (F.min("first_seq") == 0).alias("begun"),
            (
                F.bool_or("ended") & (F.sum(F.bit_count(seen)) - 1 == F.max("last_seq"))
            ).alias("complete"),
            (F.sum(F.bit_count(seen_up_to_fault)) - 1 == error_seq).alias(
                "whole_up_to_fault"
            ),
        )
    )
    has_http_error = F.col("refusal").isNotNull()
    is_complete = F.col("complete")
    outcome = (
        F.when(has_http_error | error_seq.isNotNull(), "failed")
        .when(is_complete, "succeeded")
        .otherwise("incomplete")
    )
    is_final = (
        (has_http_error & F.col("begun"))
        | is_complete
        | F.coalesce("whole_up_to_fault", F.lit(False))
    )
    return transfers.select(
        *REQUEST_KEY,
        "op",
        "target",
        outcome.alias("outcome"),
        F.coalesce("refusal", "error").alias("error"),
        F.when(~has_http_error, error_seq).alias("error_seq"),
        "last_chunk_at",
        is_final.alias("decided"),
    )
