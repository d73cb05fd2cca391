"""Decode raw JSON into typed, defaulted and validated records.

Every decoder gives one row per record with an ``error_reason``, which is null for valid records;
invalid ones have null in every decoded column. A bad list element spoils only itself. Decoders are
narrow and stateless, so they serve batches and streams alike, and they keep repeated capture rows:
put ``distinct_rows`` before them where repeats matter.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import messages, records
from fleetframe.functions.calls import is_ok
from fleetframe.functions.reasons import first_error_reason
from fleetframe.functions.strict_json import (
    PARSED,
    ROOT,
    JsonPath,
    ShreddedObject,
    shred_fields,
    with_parsed_json,
)
from fleetframe.schemas import MESSAGE_OPS, TRANSFER_OPS

# Each element of a list carries the list's ``body`` up to this size. A longer one would be copied
# thousands of times, so it goes with the first element alone, as ``long_body``.
SHORT_BODY_BYTES = 32 << 10

_DOC, _FIELDS = "_doc", "_fields"


def deduplicate_captures(captures: DataFrame) -> DataFrame:
    """Drop redelivered rows.

    Copies are equal in every column, so this is a hash aggregation that collapses them before the
    shuffle. Filters on its result still reach the scan.
    """
    return captures.distinct()


def is_valid() -> Column:
    return F.col("error_reason").isNull()


def containers(captures: DataFrame, valid_only: bool = False) -> DataFrame:
    """One row per element of every successful container list."""
    docs = _explode_records(
        captures.filter(is_ok("container_list")), listed=F.lit(True)
    )
    return _decode(docs, ROOT, records.CONTAINER, valid_only)


def images(captures: DataFrame, valid_only: bool = False) -> DataFrame:
    """One row per element of every successful image list, and per single-image response."""
    docs = _explode_records(
        captures.filter(is_ok("image_list", "image_get")),
        listed=F.col("op") == "image_list",
    )
    return _decode(docs, ROOT, records.IMAGE, valid_only)


def inspections(captures: DataFrame, valid_only: bool = False) -> DataFrame:
    """One nested row per successful inspection: config, host config, mounts, state, network, node."""
    docs = _parse_bodies(captures.filter(is_ok("container_inspect")))
    return _decode(docs, PARSED, records.INSPECTION, valid_only)


def create_responses(captures: DataFrame, valid_only: bool = False) -> DataFrame:
    """The id and warnings of every container that was created."""
    docs = _parse_bodies(captures.filter(is_ok("container_create")))
    return _decode(docs, PARSED, records.CREATE_RESPONSE, valid_only)


def decode_documents(
    df: DataFrame, text: Column | str, kind: records.RecordSpec
) -> DataFrame:
    """Decode a column of JSON documents of one kind, beside the other columns."""
    return _decode(with_parsed_json(df, text, _DOC), PARSED, kind)


def decode_configs(df: DataFrame, column: str = "config") -> DataFrame:
    """Decode a column of container config documents into the struct ``config``.

    The text moves to ``config_json``.
    """
    return decode_documents(
        df.withColumnRenamed(column, "config_json"), "config_json", records.CONFIG
    )


def decode_host_configs(df: DataFrame, column: str = "host_config") -> DataFrame:
    """Decode a column of host config documents into the struct ``host_config``.

    Null text means all defaults. The text moves to ``host_config_json``.
    """
    text = F.coalesce("host_config_json", F.lit("{}"))
    return decode_documents(
        df.withColumnRenamed(column, "host_config_json"), text, records.HOST_CONFIG
    )


def specs(container_specs: DataFrame) -> DataFrame:
    """Decode both documents of each spec.

    ``config_error`` and ``host_config_error`` judge them separately; ``error_reason`` is the first.
    """
    with_config = decode_configs(container_specs).withColumnRenamed(
        "error_reason", "config_error"
    )
    both = decode_host_configs(with_config).withColumnRenamed(
        "error_reason", "host_config_error"
    )
    return both.withColumn(
        "error_reason", F.coalesce("config_error", "host_config_error")
    )


def logins(login_files: DataFrame) -> DataFrame:
    """One (host, ordinal, url, username, error_reason) per entry of each host's login file.

    An unreadable file gives one row without ``url``. No password or file text is in the result.
    """

    def entry(url: Column, ordinal: Column, doc: Column) -> Column:
        return F.struct(ordinal.alias("ordinal"), url.alias("url"), doc.alias(_DOC))

    # A variant sorts its keys, so the order of the entries comes from the text.
    urls = F.array_distinct(F.json_object_keys("login_json"))
    ordinals = F.map_from_entries(
        F.transform(urls, lambda url, ordinal: F.struct(url, ordinal))
    )
    entries = F.map_values(
        F.map_zip_with(ordinals, JsonPath(F.col(_DOC), PARSED).members(), entry)
    )
    unreadable = F.array(
        entry(F.lit(None).cast("string"), F.lit(0), _invalid_document_placeholder())
    )
    docs = with_parsed_json(login_files, "login_json", _DOC).select(
        "host", F.inline(F.coalesce(entries, unreadable))
    )
    return _decode(docs, ROOT, records.LOGIN)


def transfer_messages(captures: DataFrame) -> DataFrame:
    """Classify pull and push chunks as progress, error, image_status or status: the first that fits."""
    return _classify(
        _parse_bodies(captures.filter(is_ok(*TRANSFER_OPS) & _has_body())),
        PARSED,
        messages.transfer,
    )


def build_messages(captures: DataFrame) -> DataFrame:
    """Classify build chunks as output or error."""
    return _classify(
        _parse_bodies(captures.filter(is_ok("image_build") & _has_body())),
        PARSED,
        messages.build,
    )


def removal_messages(captures: DataFrame) -> DataFrame:
    """Untagged and deleted events of image removals, sent one per chunk or as one list."""
    listed = ~F.col("chunked")
    docs = _explode_records(
        captures.filter(is_ok("image_remove") & (listed | _has_body())), listed
    )
    return _classify(docs, ROOT, messages.removal)


# The decoders of captures, by the name of the table that each fills.
MESSAGE_TABLES = {
    "transfer_messages": transfer_messages,
    "build_messages": build_messages,
    "removal_messages": removal_messages,
}
RECORD_TABLES = {
    "containers": containers,
    "inspections": inspections,
    "images": images,
    "create_responses": create_responses,
    **MESSAGE_TABLES,
}
DECODED_OPS = (
    "container_list",
    "container_inspect",
    "image_list",
    "image_get",
    "container_create",
    *MESSAGE_OPS,
)


def _has_body() -> Column:
    return F.col("body") != ""


def _parse_bodies(rows: DataFrame) -> DataFrame:
    """Each row's body as its one record, at the path ``PARSED``."""
    return with_parsed_json(rows, "body", _DOC).withColumn("pos", F.lit(0))


def _explode_records(rows: DataFrame, listed: Column) -> DataFrame:
    """One row per record, at the path ``ROOT``: a body's elements where a list is due, else the body."""
    body = JsonPath(F.col(_DOC), PARSED)
    docs = F.when(
        listed, F.coalesce(body.elements(), F.array(_invalid_document_placeholder()))
    ).otherwise(F.array(body.variant()))
    elements = with_parsed_json(rows, "body", _DOC).select(
        *rows.columns, F.posexplode(docs).alias("pos", _DOC)
    )
    text = F.col("body")
    is_long = F.octet_length("body") > SHORT_BODY_BYTES
    return elements.withColumns(
        {
            "body": F.when(~is_long, text),
            "long_body": F.when(is_long & (F.col("pos") == 0), text),
        }
    )


def _invalid_document_placeholder() -> Column:
    """The record that stands for a whole unusable document: no JSON if that was none, else no object."""
    return F.when(F.col(_DOC).isNotNull(), F.parse_json(F.lit("null")))


def _decode(
    docs: DataFrame, path: str, kind: records.RecordSpec, valid_only: bool = False
) -> DataFrame:
    """Judge every document, then read the fields that the rest of the query asks for."""
    split = docs.withColumn(
        _FIELDS, shred_fields(JsonPath(F.col(_DOC), path), kind.shape)
    )
    judged = _add_pushdown_barrier(
        split.withColumn("error_reason", _error_reason(kind, path)),
        _DOC,
        _FIELDS,
        "error_reason",
    )
    carried = [name for name in docs.columns if name != _DOC]
    fields = _fields(kind, path).items()
    if valid_only:
        return judged.filter(is_valid()).select(
            *carried, *(value.alias(name) for name, value in fields)
        )
    return judged.select(
        *carried,
        *(F.when(is_valid(), value).alias(name) for name, value in fields),
        "error_reason",
    )


def _classify(
    docs: DataFrame, path: str, decoder: Callable[[JsonPath], messages.Stages]
) -> DataFrame:
    carried = [name for name in docs.columns if name != _DOC]
    stages = _build_decoder_stages(decoder, path)
    staged = reduce(lambda df, stage: df.withColumns(stage), stages, docs)
    return _add_pushdown_barrier(staged.select(*carried, *stages[-1]), *stages[-1])


def _add_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Pass columns through a one-row generator.

    Otherwise a later filter on them is pushed down by copying their definitions into it, and the
    JSON is parsed again for every mention. Filters on other columns still reach the scan.
    """
    others = [name for name in df.columns if name not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))


# Building these expressions takes thousands of calls into the JVM, so each is built once.
@cache
def _error_reason(kind: records.RecordSpec, path: str) -> Column:
    return first_error_reason(
        kind.checks(ShreddedObject(F.col(_DOC), F.col(_FIELDS), kind.shape, path))
    )


@cache
def _fields(kind: records.RecordSpec, path: str) -> dict[str, Column]:
    return kind.fields(ShreddedObject(F.col(_DOC), F.col(_FIELDS), kind.shape, path))


@cache
def _build_decoder_stages(
    decoder: Callable[[JsonPath], messages.Stages], path: str
) -> messages.Stages:
    return decoder(JsonPath(F.col(_DOC), path))
