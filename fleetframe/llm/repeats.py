"""Exact substring deduplication: remove every long byte sequence that occurs more than once in a corpus.

A corpus-wide suffix array does not fit on one machine, but only equal windows need to be co-located.
Each window is keyed by its core, a content-defined substring of about two thirds of its bytes. Equal
windows have equal cores, and adjacent windows usually share one. A segment is a run of windows with
the same core. Segments with a unique core cannot contain duplicates, so their bytes are not shuffled.
The rest are partitioned by core and indexed in a suffix array, where equal windows are adjacent.

A hot core, shared by too many segments, is salted across several suffix arrays. One representative of
each distinct window is then reprocessed with longer cores, until the core spans the whole window.
Hashes are used only for partitioning. Window equality is always decided by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetframe.llm.batches import (
    repartition_and_sort,
    flatten_bytes,
    groups,
    map_batches,
    find_run_starts,
)
from fleetframe.llm.frames import (
    checkpoint_and_cleanup,
    text_join_key,
    text_or_empty,
    temp_column_name,
)
from fleetframe.llm.suffixes import build_lcp_array, build_suffix_array
from fleetframe.operators.skew import hot_join

_GRAM_BYTES = 8
_SCAN_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MERGED_WINDOWS = 256
_ROW_BATCH_SIZE = 4096
_SPANS_SCHEMA = "array<struct<start long, end long>>"


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    id_col: str = "doc_id",
    text_col: str = "text",
    array_segments: int = 1_000,
) -> DataFrame:
    """Add ``removed``, the maximal spans (start, end) of duplicated UTF-8 bytes, and ``kept``, the remaining bytes.

    A byte is removed if it lies in a window of ``length`` bytes that also occurs at another position,
    in the same text or another. All occurrences are removed, including overlapping ones, and windows
    never cross text boundaries. ``kept`` is binary because a span can end mid-character. Each suffix
    array holds about ``array_segments`` segments, which bounds memory without affecting the result.

    Null texts are treated as empty, and long texts are not truncated. Every row is preserved and treated
    as a separate text, so duplicate rows match each other, and null or duplicate ids are safe. Existing
    ``removed`` or ``kept`` columns are replaced.
    """
    if not _GRAM_BYTES <= length <= _SCAN_WINDOWS or array_segments < 4:
        raise ValueError(
            f"A window has {_GRAM_BYTES} to {_SCAN_WINDOWS} bytes, and an array 4 segments at least."
        )
    join_key = text_join_key(id_col, text_col)
    content = text_or_empty(text_col).cast("binary")
    chunks = docs.select(
        join_key.alias("key"),
        F.lit(0).cast("long").alias("start"),
        content.alias("content"),
    )
    stride = max((length - _GRAM_BYTES + 1) // 3, 1)
    results = []
    for seed in count():
        segments = _find_shared_segments(chunks, length, stride, seed, array_segments)
        results.append(
            checkpoint_and_cleanup(_classify_segments(segments, length, array_segments))
        )
        chunks = results[-1].filter(F.col("content").isNotNull()).drop("end")
        stride = max(stride // 12, 1)
        if chunks.isEmpty():
            break

    key_col = temp_column_name()
    spans_col = temp_column_name()
    result_col = temp_column_name()
    spans_by_text = (
        reduce(DataFrame.unionByName, results)
        .filter(F.col("content").isNull())
        .groupBy(F.col("key").alias(key_col))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias(spans_col))
    )
    return (
        docs.join(
            checkpoint_and_cleanup(spans_by_text), join_key == F.col(key_col), "left"
        )
        .withColumn(
            result_col,
            _remove_spans(
                F.when(F.col(spans_col).isNotNull(), content), F.col(spans_col)
            ),
        )
        .withColumns(
            {
                "removed": F.col(result_col)["removed"],
                "kept": F.coalesce(F.col(result_col)["kept"], content),
            }
        )
        .drop(key_col, spans_col, result_col)
    )


def _find_shared_segments(
    chunks: DataFrame, length: int, stride: int, seed: int, array_segments: int
) -> DataFrame:
    """Return the segments of ``chunks`` with a non-unique ``core``, and the number of suffix ``arrays`` it needs."""
    key_type = chunks.schema["key"].dataType.simpleString()

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            segment_blocks = list(
                _iter_segments(*flatten_bytes(batch["content"]), length, stride, seed)
            )
            if segment_blocks:
                row_idx, *columns = np.hstack(segment_blocks)
                yield batch["key"].take(row_idx), batch["start"].take(row_idx), *columns

    def fetch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            parent_idx = batch["wanted"].value_parent_indices().to_numpy()
            candidates = batch["wanted"].flatten()
            for i in range(0, len(parent_idx), _ROW_BATCH_SIZE):
                row_idx = parent_idx[i : i + _ROW_BATCH_SIZE]
                first, n_windows, core, n_arrays = map(
                    np.asarray, candidates.slice(i, len(row_idx)).flatten()
                )
                start = offsets[row_idx] + first
                content = _slice_bytes(
                    data,
                    start,
                    np.minimum(start + n_windows + length - 1, offsets[row_idx + 1]),
                )
                yield batch["key"].take(row_idx), batch["start"].to_numpy()[
                    row_idx
                ] + first, content, core, n_arrays

    schema = f"key {key_type}, start long, first int, windows int, core long, occurrences int"
    segments = checkpoint_and_cleanup(
        map_batches(chunks.filter(F.length("content") >= length), list_segments, schema)
    )
    shared_cores = (
        segments.groupBy("core")
        .agg(
            F.sum("occurrences").alias("total"),
            F.ceil(F.count("*") / array_segments).alias("arrays"),
        )
        .filter("total > 1")
    )
    chunk_candidates = (
        hot_join(segments, shared_cores, ["core"])
        .groupBy("key", "start")
        .agg(
            F.collect_set(F.struct("first", "windows", "core", "arrays")).alias(
                "wanted"
            )
        )
    )
    schema = f"key {key_type}, start long, content binary, core long, arrays long"
    return map_batches(
        chunks.join(checkpoint_and_cleanup(chunk_candidates), ["key", "start"]),
        fetch_segments,
        schema,
    )


def _iter_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, stride: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield blocks of segments, with rows for chunk index, first window, window count, core hash and core count."""
    content = memoryview(data)
    core_bytes = length - stride + 1
    limits = np.sort(np.concatenate([offsets, offsets - length + 1]))
    for start in range(0, len(data) - length + 1, _SCAN_WINDOWS):
        core_pos = start + _find_core_starts(
            data[start : start + _SCAN_WINDOWS + length - 1], length, stride
        )
        stop = start + len(core_pos)
        first = np.union1d(
            start + find_run_starts(core_pos),
            limits[slice(*np.searchsorted(limits, [start, stop]))],
        )
        n_windows = np.diff(first, append=stop)
        chunk_idx = np.searchsorted(offsets, first, side="right") - 1
        first, n_windows, chunk_idx = np.stack([first, n_windows, chunk_idx])[
            :, first + length <= offsets[chunk_idx + 1]
        ]
        hashes = [
            xxh3_64_intdigest(content[pos : pos + core_bytes], seed)
            for pos in core_pos[first - start].tolist()
        ]
        core_hashes = np.array(hashes, np.uint64).view(np.int64)
        # Merge runs of equal cores: in periodic text the core moves every few windows, but its bytes are the same.
        runs = find_run_starts(core_hashes, chunk_idx, first // _MERGED_WINDOWS)
        occurrences = np.diff(runs, append=len(core_hashes))
        n_windows = np.add.reduceat(n_windows, runs)
        yield np.stack(
            [
                chunk_idx[runs],
                (first - offsets[chunk_idx])[runs],
                n_windows,
                core_hashes[runs],
                occurrences,
            ]
        )


def _find_core_starts(data: np.ndarray, length: int, stride: int) -> np.ndarray:
    """Return the start position of each window's core.

    Within a window, the core's offset is that of the 8-byte n-gram with the smallest hash, modulo
    ``stride``. This is the mod-minimizer of Groot Koerkamp and Pibiri (2024).
    """
    ngrams = np.ndarray(len(data) - _GRAM_BYTES + 1, "<u8", data, strides=1)
    minimizers = (ngrams * np.uint64(0x9E3779B97F4A7C15)) & ~_POSITION_MASK | np.arange(
        len(ngrams), dtype=np.uint64
    )
    covered, width = 1, length - _GRAM_BYTES + 1
    while covered < width:
        step = min(covered, width - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    positions = (minimizers & _POSITION_MASK).astype(np.int32)
    return (
        positions
        - (positions - np.arange(len(positions), dtype=np.int32)) // stride * stride
    ).astype(np.int64)


def _classify_segments(
    segments: DataFrame, length: int, array_segments: int
) -> DataFrame:
    """Return duplicate spans (key, start, end), plus unresolved spans with their ``content`` for the next pass."""

    def find_duplicate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in groups(
            batches,
            ["core", "part"],
            min_rows=array_segments // 2,
            max_rows=array_segments,
        ):
            data, offsets = flatten_bytes(rows["content"])
            n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
            mask_run_lengths = np.stack(
                [n_windows, np.diff(offsets) - n_windows], axis=1
            ).ravel()
            suffixes = build_suffix_array(
                data, np.tile([True, False], len(rows)).repeat(mask_run_lengths), length
            )
            run_starts = np.flatnonzero(
                build_lcp_array(data, suffixes, length) < length
            )
            counts = np.diff(run_starts, append=len(suffixes))
            duplicates = suffixes[(counts > 1).repeat(counts)]
            distinct = np.minimum.reduceat(suffixes, run_starts)
            is_salted = (rows["arrays"].to_numpy() > 1).repeat(np.diff(offsets))

            for window_starts, is_unresolved in (duplicates, False), (
                distinct[is_salted[distinct]],
                True,
            ):
                start, end = _windows_to_byte_ranges(np.sort(window_starts), length)
                row_idx = np.searchsorted(offsets, start, side="right") - 1
                shift = rows["start"].to_numpy()[row_idx] - offsets[row_idx]
                content = (
                    _slice_bytes(data, start, end)
                    if is_unresolved
                    else pa.nulls(len(row_idx))
                )
                yield rows["key"].take(row_idx), start + shift, end + shift, content

    salted = segments.withColumn("part", F.pmod(F.xxhash64("key", "start"), "arrays"))
    schema = f"key {segments.schema['key'].dataType.simpleString()}, start long, end long, content binary"
    return map_batches(
        repartition_and_sort(salted, "core", "part"), find_duplicate_spans, schema
    )


def _windows_to_byte_ranges(
    window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each run of consecutive windows."""
    run_bounds = np.append(
        find_run_starts(window_starts - np.arange(len(window_starts))),
        len(window_starts),
    )
    return window_starts[run_bounds[:-1]], window_starts[run_bounds[1:] - 1] + length


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    content = memoryview(data)
    return [
        content[start:end].tobytes()
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _remove_spans(content: Column, spans: Column) -> Column:
    """Merge sorted spans that are adjacent or overlapping, and remove them from the content."""

    @F.udf(f"struct<removed {_SPANS_SCHEMA}, kept binary>", useArrow=True)
    def merge_and_remove(content: bytes | None, spans: list | None) -> tuple:
        removed = []
        for start, end in spans or ():
            if removed and start <= removed[-1][1]:
                removed[-1] = (removed[-1][0], max(end, removed[-1][1]))
            else:
                removed.append((start, end))
        gaps = zip(
            [0, *(end for _, end in removed)], [*(start for start, _ in removed), None]
        )
        return removed, content and b"".join(content[start:end] for start, end in gaps)

    return merge_and_remove(content, spans)
