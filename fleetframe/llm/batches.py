"""Hand Arrow batches to NumPy in portions of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from fleetframe.llm.frames import get_shuffle_partitions

Columns = Sequence[Any]

_CHUNK_BYTES = 1 << 19


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array back to back, and the bounds between its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(items: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``items`` between two bounds."""
    offsets = np.asarray(bounds, np.int64) * items.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(items))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, taking the columns together."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for values in columns:
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeat each index as often as its count says, and number its repeats from 0."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def iter_chunk_slices(values: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of whole values, each of ``size`` bytes plus at most one value."""
    _, bounds = flatten_bytes(values)
    return (
        slice(start, end)
        for start, end in pairwise([*find_run_starts(bounds[:-1] // size), len(values)])
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Python strings, with null read as empty and invalid UTF-8 replaced."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def apply_text_udf(
    work: Callable[[list[str]], Iterable[Any]], result_type: str, text: Column
) -> Column:
    """A column of what ``work`` gives for each text. It gets whole texts, about half a megabyte at a time."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def each_text(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                result
                for part in iter_chunk_slices(texts)
                for result in work(to_python_strings(texts[part]))
            ],
            arrow_type,
        )

    return F.arrow_udf(each_text, spark_type)(text)


def map_batches(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns, which are given the types of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            arrays = [
                (
                    values.cast(field.type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, field.type)
                )
                for values, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # The worker outlives its task, and would otherwise hold on to its peak.
        pa.default_memory_pool().release_unused()

    typed.__name__ = work.__name__
    return df.mapInArrow(typed, schema)


def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys next to each other. The partitions are not merged, as few bytes can mean much work."""
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def groups(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    min_rows: int = 1,
    max_rows: int | None = None,
) -> Iterator[pa.RecordBatch]:
    """The runs of rows with equal numeric ``keys``.

    Runs are put together until they have ``min_rows``. A run is cut only if it is longer than ``max_rows``.
    """
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        cuts = find_run_starts(*(rows[key].to_numpy() for key in keys))
        if max_rows:
            run, piece = expand_counts(-(-np.diff(cuts, append=len(rows)) // max_rows))
            cuts = cuts[run] + piece * max_rows
        done = 0
        for cut in cuts.tolist():
            if cut - done >= min_rows:
                yield rows.slice(done, cut - done)
                done = cut
        held = rows.slice(done)
    if held is not None and len(held):
        yield held
