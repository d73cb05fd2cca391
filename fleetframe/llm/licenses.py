"""Detect licence texts and notices in documents, regardless of line wrapping, case or minor edits.

The templates are winnowed to a few fingerprints each (Schleimer et al., "Winnowing", 2003), which
form an inverted index. Every word trigram of a document is looked up in it. Hits that imply a similar
template start position form a candidate, and a banded local alignment around that position
measures template coverage. The index is shipped in the task closure, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from fleetframe.llm.batches import apply_text_udf, find_run_starts, expand_counts
from fleetframe.llm.frames import column
from fleetframe.llm.license_texts import FILLER_WORDS, TEMPLATES
from fleetframe.llm.words import TokenizedTexts, tokenize

GRAM_WORDS = 3
WINNOW_WINDOW = 2
MAX_TEMPLATE_CHARS = 20_000_000
MAX_NOTICE_WORDS = 20

_MATCH, _MISMATCH, _GAP = 2, -1, 1
_MATCHES_SCHEMA = "array<struct<license string, coverage double, identity double, start long, end long>>"


class Alignment(NamedTuple):
    """A template aligned to document words ``first`` to ``last``, with the ``matched`` template positions."""

    score: int
    matched: list[int]
    first: int
    last: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 24,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``licenses`` column with all matches of the (licence, text) ``templates``, in text order.

    A match has the ``license``, the fraction of template words found (``coverage``), the fraction of
    the span's words that match the template (``identity``), and its ``start`` and exclusive
    ``end`` in code points. Overlaps are resolved by highest alignment score, then highest
    coverage, then template order. A single insertion or deletion may span up to ``band`` words, capped
    at a quarter of the template. In notices of up to 20 words, a single word can distinguish two licences,
    so only filler words such as "the" and "version" may be missing.

    Texts are never truncated, and null or empty texts have no matches. Rows are processed
    independently, so duplicates are preserved. An existing ``licenses`` column is overwritten.
    """
    index = TemplateIndex(templates, min_coverage, band)
    return docs.withColumn(
        "licenses", apply_text_udf(index.matches, _MATCHES_SCHEMA, column(text_col))
    )


class TemplateIndex:
    """Tokenised templates and an inverted index from winnowed fingerprints to (template, position) postings."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int
    ):
        if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
            raise ValueError(
                f"Every task holds the templates, so scan for {MAX_TEMPLATE_CHARS} characters at a time."
            )
        words = tokenize([text for _, text in templates])
        bounds = words.bounds(len(templates))
        self._names = [name for name, _ in templates]
        self._words = [words.hash[start:end] for start, end in pairwise(bounds)]
        filler_hashes = tokenize([FILLER_WORDS]).hash
        self._essential = [
            set(
                np.flatnonzero(~np.isin(word_hashes, filler_hashes))
                if len(word_hashes) <= MAX_NOTICE_WORDS
                else ()
            )
            for word_hashes in self._words
        ]
        self._min_coverage = min_coverage
        self._slack = np.minimum(band, np.diff(bounds) // 4 + 1)

        gram_pos, hashes = words.grams(GRAM_WORDS)
        is_fingerprint = np.zeros(len(gram_pos), bool)
        for start, end in pairwise(np.searchsorted(gram_pos, bounds)):
            is_fingerprint[start + winnow(hashes[start:end], WINNOW_WINDOW)] = True
        order = np.flatnonzero(is_fingerprint)[
            np.argsort(hashes[is_fingerprint], kind="stable")
        ]
        starts = find_run_starts(hashes[order])
        self._fingerprints = pd.Index(hashes[order][starts])
        self._postings = np.append(starts, len(order))
        self._template = words.text[gram_pos[order]]
        self._place = gram_pos[order] - bounds[self._template]

        # A missing word invalidates at most GRAM_WORDS fingerprints. Require half of the rest to tolerate insertions.
        max_missing = GRAM_WORDS * np.ceil((1 - min_coverage) * np.diff(bounds))
        self._min_hits = (
            np.bincount(self._template, minlength=len(templates)) - max_missing
        ) // 2

    def matches(self, texts: list[str]) -> list[list[tuple]]:
        words = tokenize(texts)
        bounds = words.bounds(len(texts))
        matches_by_text = [[] for _ in texts]
        for text_idx, template_idx, min_diagonal, max_diagonal in self._candidates(
            words
        ):
            template_words = self._words[template_idx]
            offset = bounds[text_idx]
            slack = self._slack[template_idx]
            diagonals = range(
                min_diagonal - offset - slack, max_diagonal - offset + slack + 1
            )
            alignment = align(
                template_words, words.hash[offset : bounds[text_idx + 1]], diagonals
            )
            coverage = len(alignment.matched) / len(template_words)
            if coverage >= self._min_coverage and self._essential[
                template_idx
            ].issubset(alignment.matched):
                identity = len(alignment.matched) / (
                    alignment.last - alignment.first + 1
                )
                span = (
                    words.start[offset + alignment.first],
                    words.end[offset + alignment.last],
                )
                match = (self._names[template_idx], coverage, identity, *span)
                matches_by_text[text_idx].append(
                    ((-alignment.score, -coverage, template_idx), match)
                )
        return [
            _drop_overlapping_matches(scored_matches)
            for scored_matches in matches_by_text
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, template index, min start word, max start word) for each cluster with enough hits.

        A repeated phrase can produce an arbitrarily long cluster. Such clusters are split into overlapping
        bands, so the size of an alignment depends only on the template.
        """
        gram_pos, hashes = words.grams(GRAM_WORDS)
        fingerprint_idx = self._fingerprints.get_indexer(hashes)
        gram_pos = gram_pos[fingerprint_idx >= 0]
        fingerprint_idx = fingerprint_idx[fingerprint_idx >= 0]
        hit, posting_offset = expand_counts(
            self._postings[fingerprint_idx + 1] - self._postings[fingerprint_idx]
        )
        posting = self._postings[fingerprint_idx[hit]] + posting_offset
        hits = np.stack(
            [
                gram_pos[hit] - self._place[posting],
                self._template[posting],
                words.text[gram_pos[hit]],
            ]
        )
        diagonals, template_indices, text_indices = hits[:, np.lexsort(hits)]
        cluster_ids = np.cumsum(
            np.diff(diagonals, prepend=0) > self._slack[template_indices]
        )
        for start, end in pairwise(
            [
                *find_run_starts(text_indices, template_indices, cluster_ids),
                len(text_indices),
            ]
        ):
            template_idx = template_indices[start]
            if end - start >= self._min_hits[template_idx]:
                step = len(self._words[template_idx])
                max_diagonal = diagonals[end - 1]
                for band_start in range(
                    diagonals[start],
                    max(max_diagonal - step, diagonals[start] + 1),
                    step,
                ):
                    yield text_indices[start], template_idx, band_start, min(
                        band_start + 2 * step, max_diagonal
                    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of the minimum hash in each sliding ``window``, taking the rightmost on ties."""
    if not len(hashes):
        return np.empty(0, np.intp)
    windows = sliding_window_view(hashes, min(window, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(template: np.ndarray, words: np.ndarray, diagonals: range) -> Alignment:
    """Return the best banded Smith-Waterman alignment, restricting template word ``i`` to words ``i + diagonals``."""
    positions = np.arange(len(template))[:, None] + np.array(diagonals)
    is_match = (
        (words.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(words))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(len(diagonals))
    scores = np.zeros((len(template) + 1, len(diagonals) + 1), np.int64)
    for row, prev_scores in enumerate(scores[:-1]):
        row_scores = np.maximum(
            np.maximum(prev_scores[:-1] + match_scores[row], prev_scores[1:] - _GAP), 0
        )
        # A running maximum handles any number of inserted document words in one step.
        scores[row + 1, :-1] = (
            np.maximum.accumulate(row_scores + gap_penalties) - gap_penalties
        )

    row, col = np.unravel_index(scores.argmax(), scores.shape)
    matched, doc_positions = [], []
    while scores[row, col] > 0:
        if scores[row, col] == scores[row - 1, col] + match_scores[row - 1, col]:
            row -= 1
            if is_match[row, col]:
                matched.append(row)
                doc_positions.append(positions[row, col])
        elif scores[row, col] == scores[row - 1, col + 1] - _GAP:
            row, col = row - 1, col + 1
        else:
            col -= 1
    return Alignment(
        int(scores.max()),
        matched,
        min(doc_positions, default=0),
        max(doc_positions, default=0),
    )


def _drop_overlapping_matches(scored_matches: list[tuple[tuple, tuple]]) -> list[tuple]:
    """Greedily select non-overlapping matches, best first, and return them in text order."""
    selected = []
    for _, match in sorted(scored_matches):
        *_, start, end = match
        insert_idx = bisect(selected, start, key=lambda other: other[-1])
        if insert_idx == len(selected) or end <= selected[insert_idx][-2]:
            selected.insert(insert_idx, match)
    return selected
