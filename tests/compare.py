"""Compare a job's result with expected rows, ignoring row order."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout

from tests.model import inventory, records, traffic
from tests.model.records import to_canonical_json

# Columns that are compared as JSON values, not as text.
JSON_COLUMNS = {
    **dict.fromkeys(
        (
            "export_containers",
            "export_images",
            "export_inspections",
            "export_messages",
            "export_create_requests",
        ),
        ("body",),
    ),
    "migrate_specs": ("config", "host_config"),
}


def collect_rows(df, json_columns=()):
    """Collect rows as tuples, with timestamps in UTC."""
    rows = df.toArrow().to_pylist()
    return [
        tuple(
            to_canonical_json(json.loads(value)) if name in json_columns else value
            for name, value in row.items()
        )
        for row in rows
    ]


def get_physical_plan(df):
    """Return the formatted physical plan. After ``df`` is collected, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_same_rows(actual, expected):
    actual, expected = (
        Counter(tuple(map(_to_hashable, row)) for row in rows)
        for rows in (actual, expected)
    )
    unexpected = actual - expected
    missing = expected - actual
    assert not unexpected and not missing, (
        f"{unexpected.total()} surplus and {missing.total()} missing of {expected.total()} rows\n"
        f"surplus: {sorted(unexpected, key=repr)[:3]}\nmissing: {sorted(missing, key=repr)[:3]}"
    )


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def get_reference_model(job_name):
    """Return a job's pure Python reference implementation, or None. Only jobs with exact results have one."""
    return next(
        (
            getattr(module, job_name)
            for module in (records, inventory, traffic)
            if hasattr(module, job_name)
        ),
        None,
    )


def assert_matches_model(job_name, result, fleet):
    assert_same_rows(
        collect_rows(result, JSON_COLUMNS.get(job_name, ())),
        get_reference_model(job_name)(fleet),
    )
