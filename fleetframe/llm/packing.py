"""Pack tokenised documents into fixed-length sequences that each follow the target source mixture.

Each source's documents, in a deterministic random order, form a token queue. ``mixture.MixtureSchedule``
merges the queues by deficit round-robin, and the stream is split into context windows. A running sum gives
each document its queue offset, from which any task can compute its tokens' stream positions. This works
even when one source dominates the corpus, and only the final window can be partial.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetframe.llm.batches import (
    to_binary_array,
    flatten_bytes,
    groups,
    map_batches,
    iter_chunk_slices,
    find_run_starts,
    expand_counts,
)
from fleetframe.llm.frames import (
    column,
    get_shuffle_partitions,
    proportional_slice_count,
    checkpoint_and_cleanup,
    text_or_empty,
)
from fleetframe.llm.mixture import MixtureSchedule
from fleetframe.llm.tokenizing import TEXT_BATCH_BYTES, Encoder
from fleetframe.operators.ordered import OrderedGroups
from fleetframe.session import setting

MAX_QUEUES = 256


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Tokenise documents into a checkpointed DataFrame of ``doc_id``, ``source``, ``doc_tokens`` and ``ids``.

    ``ids`` holds the token ids followed by ``eos_id``, as little-endian uint16 if the vocabulary fits, else uint32.
    Null texts are treated as empty and produce only ``eos_id``. Texts are never truncated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = (
        "<u2"
        if max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for chunk in iter_chunk_slices(batch["text"], encoder.portion_bytes):
                encoded = encoder.encode(batch["text"][chunk])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(
                    encoded.values.to_numpy().astype(id_dtype), offsets[1:], eos_id
                )
                offsets = offsets + np.arange(len(offsets))
                yield batch["doc_id"][chunk], batch["source"][chunk], np.diff(
                    offsets
                ), to_binary_array(ids, offsets)

    texts_df = docs.select(
        column(id_col).alias("doc_id"),
        column(source_col).cast("string").alias("source"),
        text_or_empty(text_col).alias("text"),
    )
    with setting(
        docs.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(TEXT_BATCH_BYTES),
    ):
        return checkpoint_and_cleanup(
            map_batches(
                texts_df,
                encode,
                f"{_id_field_ddl(texts_df)}, source string, doc_tokens long, ids binary",
            )
        )


def pack(
    tokenized: DataFrame,
    window: int = 2048,
    weights: Mapping[str, float] | None = None,
    grain: int = 16,
    max_queues: int = MAX_QUEUES,
) -> DataFrame:
    """Split the documents from ``tokenize`` into segments, and assign each segment a position in a sequence.

    A segment has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` in the document, its ``length``,
    its ``ids`` as little-endian uint32, a ``sequence_id`` and its ``offset`` in that sequence.

    ``weights`` are the target source proportions. They default to the corpus proportions, so that no
    source is exhausted early. An exhausted source's share is redistributed among the others. Sources
    emit multiples of ``grain`` tokens, so a larger grain gives longer segments and a less precise mixture.
    Null sources, sources without a weight, and by default all but the ``max_queues`` largest share an
    overflow queue, whose target proportion is its share of the corpus.

    Every token is packed exactly once. Each row is treated as a document, including duplicates and rows
    with null ids. Empty input produces no segments.
    """
    if min(window, grain) < 1:
        raise ValueError("The window and the grain must hold a token at least.")
    queue_expr, totals, queue_weights = _assign_queues(tokenized, weights, max_queues)
    schedule = MixtureSchedule(totals, queue_weights, window, grain)
    queued_df = tokenized.withColumns(
        {"queue": queue_expr, "place": F.xxhash64("doc_id", F.lit("pack"))}
    )
    n_slices = proportional_slice_count(tokenized.sparkSession, totals, F.col("queue"))
    ordered_groups = OrderedGroups.by_hash(
        queued_df, ["queue"], ["place", "doc_id", "ids"], n_slices
    )
    offsets_df = ordered_groups.looking_back(
        sums={"before": F.col("doc_tokens")}
    ).rows.drop("place")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in groups(batches, ["queue"], max_rows=512):
            sizes = rows["doc_tokens"].to_numpy()
            offsets = rows["before"].to_numpy()
            row, start, length, position = _split_into_pieces(
                schedule, rows["queue"][0].as_py(), offsets, sizes, window
            )
            data, _ = flatten_bytes(rows["ids"])
            ids = data.view(f"<u{len(data) // sizes.sum()}").astype("<u4")
            doc_cols = rows["doc_id"].take(row), rows["source"].take(row), sizes[row]
            yield *doc_cols, start, length, to_binary_array(
                ids, np.append(0, np.cumsum(length))
            ), *divmod(position, window)

    fields = "source string, doc_tokens long, start long, length long, ids binary, sequence_id long, offset long"
    return map_batches(
        offsets_df, split_documents, f"{_id_field_ddl(tokenized)}, {fields}"
    )


def assemble_sequences(segments: DataFrame) -> DataFrame:
    """Assemble the segments from ``pack`` into one row per sequence, with unpadded ``token_ids``.

    ``doc_ids``, ``starts`` and ``lengths`` describe the segments in order, for building attention masks.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in groups(batches, ["sequence_id"], min_rows=2048):
            seq_starts = find_run_starts(rows["sequence_id"].to_numpy())
            seq_bounds = np.append(seq_starts, len(rows))
            data, byte_offsets = flatten_bytes(rows["ids"])
            token_ids = pa.ListArray.from_arrays(
                byte_offsets[seq_bounds] // 4, data.view("<i4")
            )
            metadata = (
                pa.ListArray.from_arrays(seq_bounds, rows[name])
                for name in ("doc_id", "start", "length")
            )
            yield rows["sequence_id"].take(seq_starts), np.diff(
                byte_offsets[seq_bounds]
            ) // 4, *metadata, token_ids

    sorted_df = (
        segments.select("sequence_id", "offset", "doc_id", "start", "length", "ids")
        .repartition(get_shuffle_partitions(segments.sparkSession), "sequence_id")
        .sortWithinPartitions("sequence_id", "offset")
    )
    doc_ids_field = (
        f"doc_ids array<{segments.schema['doc_id'].dataType.simpleString()}>"
    )
    array_fields = f"{doc_ids_field}, starts array<long>, lengths array<long>, token_ids array<int>"
    return map_batches(
        sorted_df, assemble, f"sequence_id long, n_tokens long, {array_fields}"
    )


def _id_field_ddl(df: DataFrame) -> str:
    return f"doc_id {df.schema['doc_id'].dataType.simpleString()}"


def _assign_queues(
    tokenized: DataFrame, weights: Mapping[str, float] | None, max_queues: int
) -> tuple[Column, list[int], list[float]]:
    """Return the queue index expression and each queue's token count and weight. The overflow queue is last."""
    if weights and (
        len(weights) > max_queues
        or not all(0 < weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            f"Give positive weights to {max_queues} sources at most, and filter out unwanted sources."
        )
    is_eligible = (
        F.col("source").isin(list(weights)) if weights else F.col("source").isNotNull()
    )
    source_totals_df = (
        tokenized.filter(is_eligible)
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    sizes = dict(
        sorted(
            source_totals_df.orderBy(F.desc("tokens"), "source")
            .limit(max_queues)
            .collect()
        )
    )
    n_assigned = sum(sizes.values())
    n_overflow = (tokenized.agg(F.sum("doc_tokens")).first()[0] or 0) - n_assigned
    raw_weights = [(weights or sizes)[source] for source in sizes]
    position = F.array_position(
        F.lit(list(sizes)).cast("array<string>"), F.col("source")
    )
    queue_expr = F.when(position > 0, position - 1).otherwise(len(sizes)).cast("int")
    return (
        queue_expr,
        [*sizes.values(), n_overflow],
        [*(w * n_assigned / sum(raw_weights) for w in raw_weights), n_overflow],
    )


def _split_into_pieces(
    schedule: MixtureSchedule,
    queue: int,
    doc_offsets: np.ndarray,
    sizes: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Split the documents at ``doc_offsets`` in ``queue`` into segments: (row, start, length, stream position)."""
    grain = schedule.grain
    row, block_idx = expand_counts(
        (doc_offsets + sizes - 1) // grain - doc_offsets // grain + 1
    )
    token_offsets = np.maximum(
        (doc_offsets[row] // grain + block_idx) * grain, doc_offsets[row]
    )
    cycle_starts = find_run_starts(row, schedule.cycle_of(queue, token_offsets))
    row = row[cycle_starts]
    token_offsets = token_offsets[cycle_starts]
    position = schedule.place_of(queue, token_offsets)

    # Merge a document's blocks that are contiguous in the stream into one run, split only at window boundaries.
    run_starts = find_run_starts(row, position - token_offsets)
    row, start, position = (
        row[run_starts],
        (token_offsets - doc_offsets[row])[run_starts],
        position[run_starts],
    )
    end = position + np.diff(
        (np.cumsum(sizes) - sizes)[row] + start, append=sizes.sum()
    )
    run, window_idx = expand_counts((end - 1) // window - position // window + 1)
    window_start = (position[run] // window + window_idx) * window
    segment_start = np.maximum(window_start, position[run])
    segment_end = np.minimum(window_start + window, end[run])
    return (
        row[run],
        start[run] + segment_start - position[run],
        segment_end - segment_start,
        segment_start,
    )
