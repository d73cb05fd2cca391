"""Assign records to shards using weighted rendezvous hashing.

Each key is scored against every shard and assigned to the one with the lowest score. A score depends
only on the key, the shard index and the shard weight. Adding a shard or increasing its weight therefore
only moves records into that shard, and retiring one (weight 0) only moves that shard's records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.frames import column, proportional_slice_count
from fleetframe.operators.ordered import OrderedGroups

_DRAW_BITS = 52


def shard_for_key(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard for a key as an index into ``weights``. Null is treated like any other key.

    Scores are exponentially distributed with the weights as rates, so the probability that a shard
    has the lowest score equals its share of the total weight.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one at least must be positive."
        )

    def score_shard(weight: Column, shard: Column, key_hash: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, shard), 64 - _DRAW_BITS) + 0.5
        ) / float(1 << _DRAW_BITS)
        score = F.when(weight > 0, -F.log(uniform) / weight).otherwise(math.inf)
        return F.struct(score.alias("wait"), shard.alias("shard"))

    def select_shard(key_hash: Column) -> Column:
        rates = F.lit([float(weight) for weight in weights])
        return F.array_min(
            F.transform(
                rates, lambda weight, shard: score_shard(weight, shard, key_hash)
            )
        )["shard"]

    # Bind the hash as a lambda argument so a long key is hashed once rather than once per shard.
    return F.transform(F.array(F.xxhash64(key.cast("string"))), select_shard)[0]


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    id_col: str = "doc_id",
    key_col: str | None = None,
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its position within that shard.

    Slots are consecutive from 0 and follow a deterministic pseudorandom order of the ids. Records are
    sharded by id, unless ``key_col`` is given to co-locate rows with equal values in that column. Slots
    are computed over slices of a shard, so a shard does not have to fit in a single task.

    All rows are preserved. Rows with null or duplicate ids get adjacent slots, empty input produces
    empty output, and existing ``shard`` or ``slot`` columns are replaced.
    """
    sharded = records.select(
        F.struct("*").alias("record"),
        shard_for_key(column(key_col or id_col), weights).alias("shard"),
        F.xxhash64(column(id_col).cast("string"), F.lit("slot")).alias("place"),
        column(id_col).alias("id"),
    )
    counts = dict(sharded.groupBy("shard").count().collect())
    shard_sizes = [counts.get(shard, 0) for shard in range(len(weights))]
    n_slices = proportional_slice_count(
        records.sparkSession, shard_sizes, F.col("shard")
    )
    ranked = OrderedGroups.by_hash(
        sharded, ["shard"], ["place", "id"], n_slices
    ).looking_back(sums={"slot": F.lit(1)})
    record_cols = [
        F.col("record")[name].alias(name)
        for name in records.drop("shard", "slot").columns
    ]
    return ranked.rows.select(*record_cols, "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new folder as Parquet partitioned by shard, and read it back."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder, compression="zstd"
    )
    return (
        sharded.sparkSession.read.schema(sharded.schema)
        .parquet(folder)
        .select(*map(column, sharded.columns))
    )


def plan_rebalance(
    records: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key_col: str = "doc_id",
) -> DataFrame:
    """Return the records that move under ``new_weights``, with their current ``shard`` and their ``new_shard``."""
    key = column(key_col)
    sharded = records.withColumns(
        {
            "shard": shard_for_key(key, weights),
            "new_shard": shard_for_key(key, new_weights),
        }
    )
    return sharded.filter(F.col("shard") != F.col("new_shard"))
