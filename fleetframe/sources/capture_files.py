"""Load capture files of mixed formats into one validated, deduplicated table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe import schemas
from fleetframe.functions.reasons import Check
from fleetframe.functions.records import RecordSpec
from fleetframe.functions.strict_json import (
    FLAG,
    INT,
    LONG,
    TEXT,
    JsonPath,
    any_true,
    shape,
)
from fleetframe.operators import decode
from fleetframe.sources import outputs
from fleetframe.sources.scratch import staged

_TIMESTAMP_COLUMNS = ("ts", "received_at")
_REQUIRED_FIELDS = {
    **dict.fromkeys(("host", "op", "request_id", *_TIMESTAMP_COLUMNS), TEXT),
    "seq": LONG,
    "http_status": INT,
    "chunked": FLAG,
    "is_last": FLAG,
}
_OPTIONAL_FIELDS = dict.fromkeys(("run_id", "target", "channel", "body"), TEXT)
_COLUMNS = schemas.column_names("captures")


def load(
    spark: SparkSession,
    output_dir: str,
    json_dirs: Sequence[str] = (),
    parquet_dirs: Sequence[str] = (),
) -> DataFrame:
    """Append rows from JSON Lines and Parquet directories to ``captures.parquet`` in ``output_dir``.

    The table is partitioned by ``capture_date`` and deduplicated across redeliveries and repeated
    loads. Lines that are malformed or missing a required column go to ``quarantine``.
    Rows are clustered by ``op`` because nearly every job filters on it.
    """
    source_dfs = [read_json_lines(spark, folder) for folder in json_dirs] + [
        read_parquet(spark, folder) for folder in parquet_dirs
    ]
    if not source_dfs:
        raise ValueError("Name at least one folder to load.")
    with staged(reduce(DataFrame.unionByName, source_dfs)) as staged_df:
        rejects = (
            staged_df.filter(~decode.is_valid())
            .select("file", "line", "error_reason")
            .distinct()
        )
        outputs.append_missing(rejects, f"{output_dir}/quarantine", ["file", "line"])
        captures = outputs.with_capture_date(
            staged_df.filter(decode.is_valid()).select(*_COLUMNS)
        )
        return outputs.deduplicate_and_append(
            captures,
            f"{output_dir}/captures.parquet",
            schemas.ROW_KEY,
            cluster_by=["op"],
        )


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines captures, adding ``error_reason`` and, for rejected rows only, ``file`` and ``line``."""
    lines = spark.read.text(folder).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    )
    return _with_reject_details(
        decode.decode_documents(lines, "line", _CAPTURE_LINE), F.col("line")
    )


def read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet captures into the ``read_json_lines`` schema; ``line`` holds each rejected row as JSON."""
    raw_df = (
        spark.read.schema(schemas.CAPTURES)
        .parquet(folder)
        .select(*_COLUMNS, F.col("_metadata.file_path").alias("file"))
    )
    has_missing_field = any_true(F.col(name).isNull() for name in _REQUIRED_FIELDS)
    validated_df = raw_df.withColumn(
        "error_reason", F.when(has_missing_field, "missing_field")
    )
    return _with_reject_details(validated_df, F.to_json(F.struct(*_COLUMNS)))


def _with_reject_details(validated_df: DataFrame, line: Column) -> DataFrame:
    is_rejected = ~decode.is_valid()
    return validated_df.select(
        *_COLUMNS,
        "error_reason",
        F.when(is_rejected, F.col("file")).alias("file"),
        F.when(is_rejected, line).alias("line"),
    )


def _parse_timestamp(value: JsonPath) -> Column:
    """Parse an ISO 8601 timestamp with a time zone at microsecond precision, returning null if invalid."""
    timestamp_str = F.regexp_extract(
        value.read(TEXT), r"\A\d{4}-\d\d-\d\d[T ][\d:.]+(?:Z|[+-]\d\d:?\d\d)\z", 0
    )
    return timestamp_str.try_cast("timestamp")


def _line_rules(doc: JsonPath) -> list[Check]:
    return [
        ("bad_timestamp", _parse_timestamp(doc[name]).isNull())
        for name in _TIMESTAMP_COLUMNS
    ]


def _line_fields(doc: JsonPath) -> dict[str, Column]:
    field_types = {**_REQUIRED_FIELDS, **_OPTIONAL_FIELDS}
    return {
        name: (
            _parse_timestamp(doc[name])
            if name in _TIMESTAMP_COLUMNS
            else doc[name].read(field_types[name])
        )
        for name in _COLUMNS
    }


_CAPTURE_LINE = RecordSpec(
    shape(_REQUIRED_FIELDS, _OPTIONAL_FIELDS), _line_rules, _line_fields
)
