"""Error reasons for records that fail validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error reasons in order of precedence: if several apply, the first is reported.
ERROR_REASONS = (
    "malformed_json",
    "wrong_type",
    "missing_field",
    "invalid_registry",
    "invalid_namespace",
    "invalid_repository",
    "invalid_tag",
    "bad_timestamp",
    "bad_port",
    "bad_bind",
    "bad_link",
    "bad_restart_policy",
    "bad_login",
    "unknown_message",
)

Check = tuple[str, Column]


def first_error_reason(checks: Iterable[Check]) -> Column:
    """Return the highest-precedence reason whose condition is true, or null if there is none."""
    (reason, condition), *remaining_checks = sorted(
        checks, key=lambda check: ERROR_REASONS.index(check[0])
    )
    case_expr = F.when(condition, reason)
    for reason, condition in remaining_checks:
        case_expr = case_expr.when(condition, reason)
    return case_expr
