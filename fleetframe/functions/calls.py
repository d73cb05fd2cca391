"""Classify API call outcomes by HTTP response status."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engine API operations, keyed by the HTTP status they return on success.
SUCCESS_STATUS = {
    200: (
        "container_list",
        "container_inspect",
        "container_logs",
        "image_list",
        "image_get",
        "image_pull",
        "image_push",
        "image_build",
        "image_remove",
        "ping",
    ),
    201: ("container_create", "image_tag"),
    204: ("container_start", "container_stop", "container_restart", "container_remove"),
}
# These succeed only if the response is chunked.
STREAMED_OPS = ("container_logs", "image_pull", "image_push", "image_build")
# Operations keyed by the outcome that a 404 maps to.
NOT_FOUND_OPS = {
    "container_not_found": (
        "container_inspect",
        "container_start",
        "container_stop",
        "container_restart",
        "container_remove",
        "container_logs",
    ),
    "image_not_found": (
        "container_create",
        "image_get",
        "image_push",
        "image_tag",
        "image_remove",
    ),
}


@cache
def is_ok(*ops: str) -> Column:
    """Check whether a row is a successful response to one of ``ops`` (any operation by default).

    The predicate only compares plain columns, so Spark pushes it down to the scan.
    """
    op = F.col("op")
    conditions = []
    for status, op_names in SUCCESS_STATUS.items():
        for streamed in (False, True):
            matching_ops = [
                name
                for name in op_names
                if (name in STREAMED_OPS) == streamed and (not ops or name in ops)
            ]
            if matching_ops:
                is_success = op.isin(matching_ops) & (F.col("http_status") == status)
                conditions.append(
                    is_success & F.col("chunked") if streamed else is_success
                )
    return reduce(or_, conditions)


def expected_success_status() -> Column:
    """Return the HTTP success status for the row's ``op``, or null for an unknown operation."""
    return F.coalesce(
        *(
            F.when(F.col("op").isin(*ops), status)
            for status, ops in SUCCESS_STATUS.items()
        )
    )


def classify_call_outcome() -> Column:
    """Classify a call as ``ok`` or a failure type based on its ``op`` and ``http_status``."""
    op, status = F.col("op"), F.col("http_status")
    outcome = (
        F.when(is_ok(), "ok")
        .when(op == "ping", "server_error")
        .when((op == "container_stop") & (status == 304), "already_stopped")
    )
    for name, ops in NOT_FOUND_OPS.items():
        outcome = outcome.when(op.isin(*ops) & (status == 404), name)
    return outcome.when(status == 500, "server_error").otherwise("unknown_response")


def http_error_label() -> Column:
    return F.concat(F.lit("http_"), F.col("http_status").cast("string"))
