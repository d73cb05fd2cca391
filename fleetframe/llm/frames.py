"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.session import setting
from fleetframe.sources.scratch import materialize

BROADCAST_THRESHOLD_BYTES = 64 << 20

_ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SAMPLE_RANGE = 1 << 53


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df)


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a join hint to a checkpointed DataFrame: broadcast up to an estimated ``max_bytes``, otherwise sort-merge."""
    estimated_bytes = df.agg(
        F.zeroifnull(
            F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
        )
    ).first()[0]
    return df.hint("broadcast" if estimated_bytes <= max_bytes else "merge")


def column(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name), F.lit(""))


def text_join_key(id_col: str, text_col: str) -> Column:
    """Build an (id, text hash) join key that identifies a text even when ids are null or not unique."""
    return F.struct(
        column(id_col).alias("id"), F.hash(text_or_empty(text_col)).alias("check")
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def proportional_slice_count(
    spark: SparkSession, group_sizes: Sequence[int], group_index: Column
) -> Column:
    """Return a slice count proportional to the group's size, giving about two slices per task regardless of skew."""
    slices_per_unit = 2 * get_shuffle_partitions(spark) / max(sum(group_sizes), 1)
    return F.get(
        F.lit([math.ceil(size * slices_per_unit) for size in group_sizes]).cast(
            "array<int>"
        ),
        group_index,
    )


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest key hashes, so the result is independent of partitioning.

    A prefilter keeps about twice that many rows, so the cost of the final sort does not grow with the table.
    """
    key_hash = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(_SAMPLE_RANGE))
    fraction = min(1.0, (2 * limit + 50) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_RANGE))
        .orderBy(key_hash)
        .limit(limit)
    )
