"""Quarantine records that failed to decode, with their error reason and raw text, in a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.decode import SHORT_BODY_BYTES, is_valid
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import RECORD_KEY, ROW_KEY

_SPEC_DETAILS = ("config_json", "config_error", "host_config_json", "host_config_error")


def get_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the valid records without their raw text and error columns."""
    return decoded.filter(is_valid()).drop(
        "error_reason", "body", "long_body", *_SPEC_DETAILS
    )


def clear_valid_bodies(decoded: DataFrame) -> DataFrame:
    """Set ``body`` to null on valid capture records, in preparation for caching or storage."""
    return decoded.withColumn("body", F.when(~is_valid(), F.col("body")))


def rejected(decoded: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Return the invalid capture records, each with the full body of its source row.

    A long list's body comes from its first element, or from the deduplicated capture ``rows`` if provided.
    Without ``rows``, ``decoded`` is scanned twice, so cache or materialize it first.
    """
    invalid = decoded.filter(~is_valid()).select(
        *RECORD_KEY, "op", "ts", "target", "error_reason", "body"
    )
    if "long_body" not in decoded.columns:
        return invalid
    if rows is not None:
        long_rows = rows.filter(F.octet_length("body") > SHORT_BODY_BYTES).join(
            invalid, list(ROW_KEY), "left_semi"
        )
        long_bodies = long_rows.select(*ROW_KEY, F.col("body").alias("long_body"))
    else:
        long_bodies = decoded.select(*ROW_KEY, "long_body").dropna().distinct()
    restored = hot_join(invalid, long_bodies, ROW_KEY, "left").withColumn(
        "body", F.coalesce("body", "long_body")
    )
    return restored.select(*invalid.columns)


def get_capture_rejects(decoded: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Return one quarantine row per invalid capture record, with its ``op`` as the origin."""
    source_key = F.concat_ws(":", "request_id", F.col("seq").cast("string"))
    return _to_quarantine_schema(
        rejected(decoded, rows), F.col("op"), source_key, F.col("pos"), F.col("body")
    )


def get_spec_rejects(specs: DataFrame) -> DataFrame:
    """Return one quarantine row per invalid document from ``decode.specs``, so a spec can appear twice."""
    documents = F.array(
        *(
            F.struct(
                F.lit(name).alias("origin"),
                F.col(f"{name}_error").alias("error_reason"),
                F.col(f"{name}_json").alias("body"),
            )
            for name in ("config", "host_config")
        )
    )
    invalid = specs.select("spec_id", "host", F.inline(documents)).filter(~is_valid())
    return _to_quarantine_schema(
        invalid,
        F.col("origin"),
        F.col("spec_id").cast("string"),
        F.lit(0),
        F.col("body"),
    )


def get_login_rejects(logins: DataFrame) -> DataFrame:
    """Return one quarantine row per invalid login. The raw text is omitted because it may contain passwords."""
    null_body = F.lit(None).cast("string")
    return _to_quarantine_schema(
        logins.filter(~is_valid()),
        F.lit("login"),
        F.col("host"),
        F.col("ordinal"),
        null_body,
    )


def _to_quarantine_schema(
    invalid: DataFrame, origin: Column, source_key: Column, pos: Column, body: Column
) -> DataFrame:
    return invalid.select(
        origin.alias("origin"),
        "host",
        source_key.alias("source_key"),
        pos.alias("pos"),
        "error_reason",
        body.alias("body"),
    )
