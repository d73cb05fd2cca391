"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH_COLUMN = "_key_hash"


def hot_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``rows.join(lookup, keys, how)`` so that adaptive query execution (AQE) can split skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on its partitioning. A lookup just aggregated by the join keys does not qualify,
    so the hot key silently stays in one task. Adding the keys' hash as an extra join key gives the
    join its own partitioning. Spark still broadcasts the lookup if it is small enough.
    """
    if any(
        rows.schema[key].dataType.simpleString()
        != lookup.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The keys {', '.join(keys)} must have the same types on both sides."
        )
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn(_KEY_HASH_COLUMN, key_hash)
        .join(
            lookup.withColumn(_KEY_HASH_COLUMN, key_hash),
            [_KEY_HASH_COLUMN, *keys],
            how,
        )
        .drop(_KEY_HASH_COLUMN)
    )
