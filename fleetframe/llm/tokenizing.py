"""Encode text from a ``tokenizers`` definition, several times faster than the library for word-level BPE.

If a tokenizer encodes words independently, each distinct word only needs encoding once per batch. Most
are plain Latin words, whose merges are vectorized over thousands of words at a time. The library is the
fallback for all other words, and for all text if this fast path would change the tokenizer's ids.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetframe.llm.batches import (
    to_binary_array,
    flatten_bytes,
    iter_chunk_slices,
    find_run_starts,
    to_python_strings,
)

# Latin letters unchanged by NFC, digits, and ASCII punctuation that cannot start a contraction or special token.
_PLAIN_WORD_PATTERN = r"\A[!-&(-;=-~À-ÖØ-öø-įı-ž]{1,40}\z"
_PROBE_TEXT = "The QUICK naïve Überfahrt, don't\tsplit: aaaaaaa mañana!?! Œuvre  x=12.5;\n\n(été) 東京 zzyzx."
_WORD_BATCH_SIZE = 1 << 14
TEXT_BATCH_BYTES = 12 << 20


class Encoder:
    """Encode text like ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        model = json.loads(tokenizer_json)["model"]
        self._merges = (
            _BpeMergeTable(model) if model.get("end_of_word_suffix") else None
        )
        if self._merges and self._by_words(pa.array([_PROBE_TEXT])) != self._by_library(
            [_PROBE_TEXT]
        ):
            self._merges = None

    @property
    def portion_bytes(self) -> int:
        """Recommended batch size for ``encode``, in bytes of text."""
        return TEXT_BATCH_BYTES if self._merges else 1 << 20

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        return (
            self._by_words(texts)
            if self._merges
            else self._by_library(to_python_strings(texts))
        )

    def _by_library(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        word_offsets = word_lists.offsets.to_numpy()
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain = words.dictionary.filter(is_plain)
        fallback = words.dictionary.filter(~is_plain)
        fallback_ids = [
            self._by_library(to_python_strings(fallback[chunk]))
            for chunk in iter_chunk_slices(fallback)
        ]
        encoded = pa.concat_arrays(
            [self._merges.encode(pc.utf8_lower(plain)), *fallback_ids]
        )
        encoded_idx = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain)
            ).astype(np.int32)
            - 1
        )
        return _concat_lists(
            encoded, encoded_idx[words.indices.to_numpy()], word_offsets
        )


class _BpeMergeTable:
    """Merge table for a byte-level BPE model with an end-of-word suffix."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._results = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )
        # Byte-level models map printable bytes to themselves and the rest to code points starting at U+0100.
        unprintable = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        chars = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        suffixes = ("", model["end_of_word_suffix"])
        self._symbols = np.array(
            [[vocab.get(char + suffix, 0) for char in chars] for suffix in suffixes],
            np.int32,
        )

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of lower-case plain words.

        Words are pre-tokenized into letter runs, punctuation runs and single digits, each merged independently.
        """
        data, offsets = flatten_bytes(words)
        is_letter = (data >= 128) | (data - ord("a") < 26)
        is_digit = data - ord("0") < 10
        is_boundary = np.append(is_digit, True)
        is_boundary[offsets] = is_boundary[find_run_starts(is_letter, is_digit)] = True
        boundaries = np.flatnonzero(is_boundary)
        pretokens = to_binary_array(data, boundaries).dictionary_encode()
        # Sort pre-tokens by length so that each chunk is merged in a few large matrices.
        order = np.argsort(
            np.diff(flatten_bytes(pretokens.dictionary)[1]).astype(np.uint8),
            kind="stable",
        )
        chunks = np.split(order, range(_WORD_BATCH_SIZE, len(order), _WORD_BATCH_SIZE))
        merged = pa.concat_arrays(
            [self._merged(pretokens.dictionary.take(chunk)) for chunk in chunks]
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return _concat_lists(
            merged,
            inverse_order[pretokens.indices.to_numpy()],
            np.searchsorted(boundaries, offsets),
        )

    def _merged(self, pretokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each pre-token and return its token ids.

        Pre-tokens of equal length form the columns of a matrix. Each step merges the top-ranked pair in
        every column, and the shortened columns are processed with the pre-tokens of the next length down.
        """
        data, offsets = flatten_bytes(pretokens)
        symbols = self._symbols[0, data]
        symbols[offsets[1:] - 1] = self._symbols[1, data[offsets[1:] - 1]]
        ids = np.full(len(data), -1, np.int32)
        lengths = np.diff(offsets)
        starts = np.empty(0, np.intp)
        matrix = np.empty((lengths.max(initial=0), 0), np.int32)
        for length in range(len(matrix), 0, -1):
            new_starts = offsets[:-1][lengths == length]
            positions = np.arange(length, dtype=np.uint32)[:, None]
            starts = np.append(starts, new_starts)
            matrix = np.hstack([matrix, symbols[new_starts + positions]])
            pairs = matrix[:-1].astype(np.int64) << 32 | matrix[1:]
            # Unknown pairs get -1, which ranks last once cast to unsigned. The low byte stores the pair's position.
            ranks = (
                self._pairs.get_indexer(pairs.ravel())
                .astype(np.uint32)
                .reshape(pairs.shape)
            )
            best = (ranks << 8 | positions[:-1]).min(axis=0, initial=0xFFFFFFFF)
            can_merge = best >> 8 < len(self._results)
            ids[starts[~can_merge] + positions] = matrix.compress(~can_merge, axis=1)
            starts = starts[can_merge]
            matrix = matrix.compress(can_merge, axis=1)
            best = best[can_merge]
            matrix = matrix[1:] + (positions[:-1] < best & 0xFF) * (
                matrix[:-1] - matrix[1:]
            )
            matrix[best & 0xFF, np.arange(len(best))] = self._results[best >> 8]
        token_positions = np.flatnonzero(ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, offsets), ids[token_positions]
        )


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate them into groups delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
