"""Decoders for image pull, push, build and removal messages.

A message is classified as the first kind whose fields are present and correctly typed, and only that
kind's fields are populated. Each decoder returns a list of stages: projections that build on earlier
ones, so no field is extracted twice. The last stage is the decoded message.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions import image_names
from fleetframe.functions.reasons import Check, first_error_reason
from fleetframe.functions.strict_json import INT, LONG, TEXT, JsonPath, any_true
from fleetframe.functions.text import trim_ascii

Stages = list[dict[str, Column]]

# Fast-path patterns for the common format of non-error messages, and the maximum message size they apply to.
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u00[0-9a-fA-F]{2})*+"'
_COUNT_FIELD_PATTERN = r'"[A-Za-z]++": ?(?:0|[1-9][0-9]{0,17}+)'
_OPTIONAL_FIELD_PATTERN = rf'(?:"(?:[iI]d|[pP]rogress)": ?{_JSON_STRING_PATTERN}|"[pP]rogressDetail": ?\{{(?:{_COUNT_FIELD_PATTERN}(?:, ?{_COUNT_FIELD_PATTERN})*+)?\}})'
_FAST_PATH_TRANSFER_PATTERN = rf'(?:{_OPTIONAL_FIELD_PATTERN}, ?)*+"[sS]tatus": ?{_JSON_STRING_PATTERN}(?:, ?{_OPTIONAL_FIELD_PATTERN})*+'
_FAST_PATH_BUILD_PATTERN = rf'"[sS]tream": ?{_JSON_STRING_PATTERN}'
_FAST_PATH_MAX_BYTES = 4096


def matches_fast_path(op: Column, body: Column) -> Column:
    """Check by regex whether a pull, push or build chunk is a valid non-error message.

    Nearly all chunks match, and matching is much cheaper than decoding. A false result is inconclusive.
    """

    def matches_json_object(fields_pattern: str) -> Column:
        return body.rlike(rf"\A\{{{fields_pattern}\}}[\r\n]*+\z")

    is_match = F.when(
        op == "image_build", matches_json_object(_FAST_PATH_BUILD_PATTERN)
    ).otherwise(matches_json_object(_FAST_PATH_TRANSFER_PATTERN))
    return (F.octet_length(body) <= _FAST_PATH_MAX_BYTES) & is_match


def transfer(doc: JsonPath) -> Stages:
    """Decode a pull or push message as ``progress``, ``error``, ``image_status`` or ``status``."""
    detail = JsonPath(F.col("_detail"))
    string_fields = {
        "status": "status",
        "layer_id": "id",
        "progress": "progress",
        "error": "error",
    }
    numeric_fields = {
        "current_bytes": "current",
        "total_bytes": "total",
        "start_epoch": "start",
    }
    is_progress = _all_not_null(
        "status", "layer_id", "progress", "current_bytes"
    ) & ~F.col("_mistyped")
    return [
        {
            **{
                name: doc.either_case(key).variant()
                for name, key in string_fields.items()
            },
            "_detail": doc.either_case("progressDetail").variant(),
        },
        {
            name: detail.either_case(key).variant()
            for name, key in numeric_fields.items()
        },
        {
            **{
                name: JsonPath(F.col(name)).read_exactly(TEXT) for name in string_fields
            },
            **{
                name: JsonPath(F.col(name)).read_exactly(LONG)
                for name in numeric_fields
            },
            "_mistyped": any_true(
                JsonPath(F.col(name)).is_mistyped(LONG)
                for name in ("total_bytes", "start_epoch")
            ),
        },
        {
            "kind": F.when(is_progress, "progress")
            .when(_all_not_null("error"), "error")
            .when(_all_not_null("status", "layer_id"), "image_status")
            .when(_all_not_null("status"), "status")
        },
        {
            "kind": F.col("kind"),
            "status": _null_unless_kind("status", "progress", "image_status", "status"),
            "layer_id": _null_unless_kind("layer_id", "progress", "image_status"),
            "progress": _null_unless_kind("progress", "progress"),
            "error": _null_unless_kind("error", "error"),
            **{name: _null_unless_kind(name, "progress") for name in numeric_fields},
            "error_reason": _message_error_reason(doc),
        },
    ]


def build(doc: JsonPath) -> Stages:
    """Decode a build message as ``output`` or ``error``."""
    detail = doc.either_case("errorDetail")
    code = detail.either_case("code")
    is_error = _all_not_null("error", "error_message") & ~any_true(
        [code.is_mistyped(INT)]
    )
    return [
        {
            "stream": doc.either_case("stream").read_exactly(TEXT),
            "error": doc.either_case("error").read_exactly(TEXT),
            "error_message": detail.either_case("message").read_exactly(TEXT),
        },
        {"kind": F.when(_all_not_null("stream"), "output").when(is_error, "error")},
        {
            "kind": F.col("kind"),
            "stream": F.col("stream"),
            "text": trim_ascii("stream"),
            "error": _null_unless_kind("error", "error"),
            "error_code": _null_unless_kind(code.read(INT), "error"),
            "error_message": _null_unless_kind("error_message", "error"),
            "error_reason": _message_error_reason(doc),
        },
    ]


def removal(doc: JsonPath) -> Stages:
    """Decode a removal message as ``untagged`` or ``deleted``. Unlike in other messages, keys are case-sensitive."""
    is_valid = F.col("error_reason").isNull()
    return [
        {
            "image": doc["Untagged"].read_exactly(TEXT),
            "image_id": doc["Deleted"].read_exactly(TEXT),
        },
        {
            "kind": F.when(_all_not_null("image"), "untagged").when(
                _all_not_null("image_id"), "deleted"
            )
        },
        {
            "error_reason": _message_error_reason(
                doc, *image_names.checks(F.col("image"))
            )
        },
        {
            "kind": F.when(is_valid, F.col("kind")),
            "image": F.when(is_valid, image_names.canonical(F.col("image"))),
            "image_id": _null_unless_kind("image_id", "deleted"),
            "error_reason": F.col("error_reason"),
        },
    ]


def _message_error_reason(doc: JsonPath, *extra_checks: Check) -> Column:
    is_unknown_kind = F.col("kind").isNull()
    return first_error_reason(
        [
            ("malformed_json", doc.is_malformed()),
            ("wrong_type", is_unknown_kind & ~doc.is_object()),
            ("unknown_message", is_unknown_kind),
            *extra_checks,
        ]
    )


def _null_unless_kind(value: Column | str, *kinds: str) -> Column:
    return F.when(
        F.col("kind").isin(*kinds), F.col(value) if isinstance(value, str) else value
    )


def _all_not_null(*col_names: str) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in col_names))
