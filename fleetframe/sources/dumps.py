"""Read response dumps: one complete response per file, each with its own charset."""

from __future__ import annotations

import codecs

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.calls import STREAMED_OPS, expected_success_status
from fleetframe.functions.strict_json import PARSED, JsonPath, with_parsed_json
from fleetframe.schemas import REQUEST_KEY, TRANSFER_OPS
from fleetframe.sources import filesystem
from fleetframe.sources.files import with_contents

# Supported dump charsets, in upper case.
CHARSETS = ("UTF-8", "UTF-16", "UTF-16LE", "UTF-16BE", "ISO-8859-1", "US-ASCII")


def read_dumps(index_df: DataFrame, folder: str) -> DataFrame:
    """Read each index row's ``file_name`` from ``folder`` and decode it with the row's ``charset``.

    Returns the remaining index columns plus ``body``, its record count in ``records``, and an
    ``error_reason``: unknown_charset, unreadable_file or malformed_json. No rows are dropped.
    """
    spark = index_df.sparkSession
    root = F.lit(filesystem.qualify_path(spark, folder))
    paths_df = index_df.withColumns(
        {"root": root, "path": F.concat(F.lit("/"), "file_name")}
    )
    decoded_df = with_contents(
        paths_df.repartition(spark.sparkContext.defaultParallelism)
    ).withColumn("body", _decoded_text())

    error_reason = (
        F.when(~_charset().isin(*CHARSETS), "unknown_charset")
        .when(F.col("body").isNull(), "unreadable_file")
        .when(F.col("doc").isNull(), "malformed_json")
    )
    elements = JsonPath(F.col("doc"), PARSED).elements()
    record_count = F.when(
        F.col("doc").isNotNull(), F.coalesce(F.array_size(elements), F.lit(1))
    )
    return with_parsed_json(decoded_df, "body", "doc").select(
        *index_df.drop("file_name", "charset").columns,
        "body",
        record_count.alias("records"),
        error_reason.alias("error_reason"),
    )


def to_captures(response_dumps: DataFrame) -> DataFrame:
    """Convert the ``response_dumps`` with a supported charset to successful capture rows for the decoders.

    The ``request_id`` is ``dump-<dump_id>``. Pull, push and build dumps contain one message per
    line, so each line becomes a chunk. Any other dump produces a single row.
    """
    op = F.col("op")
    text = F.col("text")
    null_string = F.lit(None).cast("string")
    lines = F.when(op.isin(*TRANSFER_OPS, "image_build"), F.split(text, r"\r?\n"))
    chunks_df = (
        _with_request_id(response_dumps.where(_charset().isin(*CHARSETS)))
        .withColumn("text", _decoded_text())
        .withColumn("bodies", F.coalesce(lines, F.array(text)))
        .select(
            *REQUEST_KEY,
            "op",
            "ts",
            "target",
            F.size("bodies").alias("chunks"),
            "bodies",
        )
        .select("*", F.posexplode("bodies").alias("seq", "body"))
    )
    return chunks_df.select(
        "host",
        "op",
        "request_id",
        F.col("seq").cast("long").alias("seq"),
        null_string.alias("run_id"),
        "ts",
        "target",
        expected_success_status().alias("http_status"),
        op.isin(*STREAMED_OPS).alias("chunked"),
        (F.col("seq") == F.col("chunks") - 1).alias("is_last"),
        null_string.alias("channel"),
        "body",
        F.col("ts").alias("received_at"),
    )


def get_unknown_charset_rejects(response_dumps: DataFrame) -> DataFrame:
    """Return the dumps that ``to_captures`` skips as rejects, with the raw bytes decoded as ISO-8859-1 in ``body``."""
    return _with_request_id(response_dumps.where(~_charset().isin(*CHARSETS))).select(
        *REQUEST_KEY,
        F.lit(0).cast("long").alias("seq"),
        F.lit(0).alias("pos"),
        "op",
        "ts",
        "target",
        F.lit("unknown_charset").alias("error_reason"),
        F.decode("content", "ISO-8859-1").alias("body"),
    )


def _with_request_id(response_dumps: DataFrame) -> DataFrame:
    return response_dumps.withColumn(
        "request_id", F.format_string("dump-%d", "dump_id")
    )


def _charset() -> Column:
    return F.upper(F.coalesce("charset", F.lit("UTF-8")))


def _decoded_text() -> Column:
    """Decode ``content`` natively, falling back to a pandas UDF only where Spark's decoder might fail."""
    as_utf8 = F.col("content").cast("string")
    is_utf8 = (_charset() == "UTF-8") | (
        (_charset() == "US-ASCII") & (F.length(as_utf8) == F.length("content"))
    )
    native_text = F.when(is_utf8 & F.is_valid_utf8(as_utf8), as_utf8).when(
        _charset() == "ISO-8859-1", F.decode("content", "ISO-8859-1")
    )
    return F.coalesce(
        native_text,
        F.pandas_udf(_decode_batch, "string")(
            F.when(native_text.isNull(), F.col("content")), _charset()
        ),
    )


def _decode_batch(contents: pd.Series, charsets: pd.Series) -> pd.Series:
    return pd.Series(list(map(_decode, contents, charsets)), dtype=object)


def _decode(content: bytes | None, charset: str) -> str | None:
    """Decode ``content``, replacing invalid bytes with U+FFFD. Spark's ``decode`` would fail the job on them."""
    if content is None or charset not in CHARSETS:
        return None
    if charset == "UTF-16" and not content.startswith(
        (codecs.BOM_UTF16_BE, codecs.BOM_UTF16_LE)
    ):
        charset = "UTF-16BE"
    return content.decode(charset, errors="replace")
