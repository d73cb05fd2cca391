"""Skew-resistant, order-dependent operations on groups of any size.

A plain window processes each group in a single task, and one busy container can account for a third of
all rows. Here each group is split into contiguous slices in sort order. Windows run per slice, and one
summary row per slice carries forward the aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetframe.schemas import CAPTURE_ORDER
from fleetframe.sources.scratch import materialize

SEQ_SLICE_BITS = 16
_SLICE, _PART = "_slice", "_part"


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = CAPTURE_ORDER
) -> DataFrame:
    """Return the last row of each group.

    Spark plans this as a group limit before the shuffle, so even the hottest key shuffles only one row
    per input task.
    """
    reverse_rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    return (
        df.withColumn("_from_end", reverse_rank)
        .filter(F.col("_from_end") == 1)
        .drop("_from_end")
    )


def seq_slice() -> Column:
    """Return a row's slice index within its response. Each slice has a bounded number of distinct rows."""
    return F.shiftright("seq", SEQ_SLICE_BITS)


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order_by``, which must be unique within a group."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._order = list(order_by)

    @classmethod
    def by_seq(cls, rows: DataFrame, keys: Sequence[str]) -> OrderedGroups:
        """Slice groups within a single response by ``seq``. The slicing itself needs no shuffle."""
        return cls(rows.withColumn(_SLICE, seq_slice()), keys, ["seq"])

    @classmethod
    def by_hash(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_slices: Column,
    ) -> OrderedGroups:
        """Slice each group into ``n_slices`` equal hash ranges. The first sort column must be a 64-bit hash."""
        unsigned_hash = F.shiftright(order_by[0], 32) + F.lit(1 << 31)
        return cls(
            rows.withColumn(_SLICE, F.shiftright(unsigned_hash * n_slices, 32)),
            keys,
            order_by,
        )

    @classmethod
    def by_range(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition groups into evenly sized slices, for any sort order and value distribution.

        Range boundaries are sampled, so the sliced rows are materialized to keep the boundaries stable.
        """
        sliced = rows.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
        return cls(materialize(sliced), keys, order_by)

    def looking_back(
        self,
        sums: dict[str, Column] | None = None,
        latest: dict[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add running aggregates over the preceding rows of each group, excluding the current row.

        ``sums`` defines running totals, which are 0 for the first row. ``latest`` takes the last non-null value.
        """
        sums, latest = sums or {}, latest or {}
        # A struct key makes the join null-safe and lets the join and the window share one shuffle.
        keyed = self._rows.withColumn(_PART, F.struct(*self._keys, _SLICE))
        sort_key = (
            F.struct(*self._order) if len(self._order) > 1 else F.col(*self._order)
        )
        summaries = keyed.groupBy(_PART).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in latest.items()
            ),
        )
        group_window = Window.partitionBy(
            *(F.col(_PART)[key] for key in self._keys)
        ).orderBy(F.col(_PART)[_SLICE])
        preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            summaries.select(
                _PART,
                F.row_number().over(group_window).alias("_slice_no"),
                *(
                    F.sum(name).over(preceding_slices).alias(f"_carried_{name}")
                    for name in sums
                ),
                *(
                    F.last(name, True).over(preceding_slices).alias(f"_carried_{name}")
                    for name in latest
                ),
            )
            .filter(F.col("_slice_no") > 1)
            .drop("_slice_no")
        )
        preceding_rows = (
            Window.partitionBy(_PART)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        result = keyed.join(prefix_aggregates, _PART, "left").select(
            *self._rows.columns,
            *(
                (
                    F.zeroifnull(F.sum(value).over(preceding_rows))
                    + F.zeroifnull(f"_carried_{name}")
                ).alias(name)
                for name, value in sums.items()
            ),
            *(
                F.coalesce(
                    F.last(value, True).over(preceding_rows), f"_carried_{name}"
                ).alias(name)
                for name, value in latest.items()
            ),
        )
        return OrderedGroups(result, self._keys, self._order)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    first: int = 0,
) -> DataFrame:
    """Number the rows of each group, starting at ``first``."""
    numbered = OrderedGroups.by_range(rows, keys, order_by).looking_back(
        sums={name: F.lit(1)}
    )
    return numbered.rows.withColumn(name, F.col(name) + first)


def concat_in_order(text: Column, separator: str, order_by: Column) -> Column:
    """Return an aggregate expression that concatenates a group's non-null strings, sorted by ``order_by``."""
    parts = F.collect_list(
        F.when(text.isNotNull(), F.struct(order_by.alias("place"), text.alias("text")))
    )
    return F.when(
        F.count(text) > 0, F.array_join(F.sort_array(parts)["text"], separator)
    )
