"""Loaders for the decoded inputs shared by multiple jobs.

Records and logs are decoded from the raw captures in a data directory. If the directory contains the
typed tables written by ``ingest_fleet`` instead, they are read from those tables without parsing JSON.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.operators import current, decode, logs, quarantine
from fleetframe.schemas import RECORD_KEY, ROW_KEY
from fleetframe.sources import filesystem, outputs, typed_tables
from fleetframe.sources.scratch import materialize, new_folder
from fleetframe.sources.tables import read_captures, read_table, table_path

# A DataFrame of (host, container), or strings such as ``web-1/api``.
Containers = DataFrame | Sequence[str]

_MAX_PUSHDOWN_HOSTS = 1_000


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_folder(spark, "output")


def load_current_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from each host's latest container list."""
    if _has_only_typed_tables(spark, data_dir):
        return current.get_latest_containers(
            typed_tables.read_latest_list_records(
                spark, data_dir, "containers", "container_list"
            )
        )
    return current.containers(read_captures(spark, data_dir))


def load_current_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from each host's latest image list."""
    if _has_only_typed_tables(spark, data_dir):
        return current.get_latest_images(
            typed_tables.read_latest_list_records(
                spark, data_dir, "images", "image_list"
            )
        )
    return current.images(read_captures(spark, data_dir))


def load_current_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid inspection for each container."""
    return current.get_latest_inspections(load_all_inspections(spark, data_dir))


def load_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each container's name and creation time, materialized because key lookups read them repeatedly."""
    return materialize(
        current.select_identities(load_current_inspections(spark, data_dir))
    )


def load_all_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid inspections. The result may contain duplicates from redelivery."""
    if _has_only_typed_tables(spark, data_dir):
        return typed_tables.read(spark, data_dir, "inspections")
    return decode.inspections(read_captures(spark, data_dir), valid_only=True)


def records(
    spark: SparkSession, data_dir: str, table: str, *, may_repeat: bool = False
) -> DataFrame:
    """Load the valid records of a table in ``decode.RECORD_TABLES``. Allowing duplicates avoids a shuffle."""
    if _has_only_typed_tables(spark, data_dir):
        return typed_tables.read(spark, data_dir, table)
    captures = (
        read_captures(spark, data_dir)
        if may_repeat
        else load_distinct_captures(spark, data_dir)
    )
    return quarantine.get_valid_records(decode.RECORD_TABLES[table](captures))


def load_list_history(
    spark: SparkSession, data_dir: str, op: str, *fields: str
) -> tuple[DataFrame, DataFrame]:
    """Load the distinct ``container_list`` or ``image_list`` responses and the given fields of their elements.

    Elements include invalid records and duplicates from redelivered lists. Deduplication is left to
    the caller so that response bodies are never shuffled.
    """
    list_captures = read_captures(spark, data_dir).filter(is_ok(op))
    decoder = {"container_list": decode.containers, "image_list": decode.images}[op]
    elements = decoder(list_captures).select(*RECORD_KEY, *fields, "error_reason")
    return list_captures.select(*ROW_KEY, "ts").distinct(), materialize(elements)


def load_log_chunks(
    spark: SparkSession, data_dir: str, *, may_repeat: bool = False
) -> DataFrame:
    """Load deduplicated log chunks. Set ``may_repeat`` to allow duplicates and avoid a shuffle."""
    if _has_only_typed_tables(spark, data_dir):
        return typed_tables.read(spark, data_dir, "logs").drop(
            "target", outputs.DAY_COLUMN
        )
    return (logs.delivered_chunks if may_repeat else logs.chunks)(
        read_captures(spark, data_dir)
    )


def load_distinct_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw captures and deduplicate redelivered rows."""
    return decode.deduplicate_captures(read_captures(spark, data_dir))


def specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each spec with its decoded config and host config, or with a rejection reason."""
    return decode.specs(read_table(spark, data_dir, "container_specs"))


def logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entries from all login files, excluding passwords."""
    return decode.logins(read_table(spark, data_dir, "login_files"))


def lookup_keys(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the lookup keys of the given kind, either ``container`` or ``image``."""
    return read_table(spark, data_dir, "lookup_keys").filter(F.col("kind") == kind)


def load_requested_containers(
    spark: SparkSession, data_dir: str, containers: Containers | None
) -> DataFrame:
    """Return ``containers`` as a (host, container) DataFrame, defaulting to those in ``lookup_keys``."""
    if containers is None:
        containers = lookup_keys(spark, data_dir, "container").withColumnRenamed(
            "lookup_key", "container"
        )
    elif not isinstance(containers, DataFrame):
        if not all("/" in name for name in containers):
            raise ValueError("Name each container as host/container.")
        pairs = [name.split("/", 1) for name in containers]
        containers = spark.createDataFrame(pairs, "host string, container string")
    return containers.select("host", "container")


def build_host_filter(keys: DataFrame) -> Column:
    """Build a pushdown predicate for the hosts in ``keys``. Above ``_MAX_PUSHDOWN_HOSTS`` hosts, it matches all rows."""
    hosts = [
        host for (host,) in keys.select("host").distinct().take(_MAX_PUSHDOWN_HOSTS + 1)
    ]
    return (
        F.col("host").isin(hosts) if len(hosts) <= _MAX_PUSHDOWN_HOSTS else F.lit(True)
    )


def removal_requests(
    spark: SparkSession, data_dir: str, kind: str, **defaults: bool
) -> DataFrame:
    """Load the removal requests of the given kind, filling null options from ``defaults``."""
    requests = read_table(spark, data_dir, "removal_requests").filter(
        F.col("kind") == kind
    )
    return requests.withColumnRenamed("removal_key", "lookup_key").fillna(defaults)


def load_captures_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the captures, unioned with ``staging_captures`` if that table exists."""
    captures = read_captures(spark, data_dir)
    if not filesystem.exists(spark, table_path(data_dir, "staging_captures")):
        return captures
    return captures.unionByName(read_table(spark, data_dir, "staging_captures"))


def _has_only_typed_tables(spark: SparkSession, data_dir: str) -> bool:
    return typed_tables.is_load_complete(spark, data_dir) and not filesystem.exists(
        spark, table_path(data_dir, "captures")
    )
