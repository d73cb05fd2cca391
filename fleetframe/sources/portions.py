"""Deduplicate rows before writing, in partitions of bounded byte size.

Range partitioning balances row counts, but a list response is a hundred times the size of a message, and
the partition count is either fixed by config or coalesced by compressed size. This module estimates row sizes first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.session import setting

# Uncompressed size. A task needs several times this much memory to deduplicate and sort.
TASK_BYTES = 64 << 20

_MIN_TASK_BYTES = 1 << 20
_FIELD_BYTES = 12
_JSON_COMPRESSION_RATIO = 8
_GROUP = "_group"
_START = "_start"
_SIZE = "_size"
_TASK = "_task"


def distinct(
    rows: DataFrame,
    group_cols: Sequence[Column],
    key: Sequence[str],
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` in a single shuffle, into partitions of at most roughly ``TASK_BYTES``.

    ``group_cols`` should have low cardinality, with one group per output folder. Groups get consecutive byte ranges
    and the total is split evenly, so a small group stays co-located and a large one is split by the hash of ``key``.
    If given, ``part_of`` is a superset of ``rows`` that is cheaper to scan and is used for the size estimate instead.
    """
    spark = rows.sparkSession
    group_key = F.concat_ws("/", *(column.cast("string") for column in group_cols))
    group_sizes_df = (
        (rows if part_of is None else part_of)
        .groupBy(group_key)
        .agg(F.sum(_estimate_row_bytes(rows)))
    )
    sizes = dict(sorted(group_sizes_df.collect()))
    if not sizes:
        return rows.distinct()
    *offsets, total_bytes = accumulate(sizes.values(), initial=0)
    min_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    num_partitions = max(math.ceil(total_bytes / TASK_BYTES), min_partitions)

    offsets_df = spark.createDataFrame(
        pa.table({_GROUP: list(sizes), _START: offsets, _SIZE: list(sizes.values())})
    )
    row_offset = F.col(_START) + F.pmod(F.xxhash64(*key), F.col(_SIZE))
    joined_df = rows.withColumn(_GROUP, group_key).join(
        F.broadcast(offsets_df), _GROUP, "left"
    )
    assigned_df = joined_df.select(
        *rows.columns,
        (row_offset / total_bytes * num_partitions).cast("int").alias(_TASK),
    )
    return assigned_df.repartitionById(num_partitions, _TASK).distinct().drop(_TASK)


@contextmanager
def read_apart(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's scan tasks to one file each, or about ``TASK_BYTES`` of JSON from a large file.

    Spark bin-packs files by compressed size, which would otherwise merge dozens of written partitions into one task.
    """
    split_bytes = str(TASK_BYTES // _JSON_COMPRESSION_RATIO)
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes),
        setting(spark, "spark.sql.files.openCostInBytes", split_bytes),
    ):
        yield


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the in-memory size of a flat row, in bytes."""
    byte_lengths = (
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    )
    return sum(byte_lengths, F.lit(_FIELD_BYTES * len(rows.columns)).cast("long"))
