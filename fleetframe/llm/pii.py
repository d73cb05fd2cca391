"""Detect and mask PII using pattern matching and a skip-chain conditional random field (CRF).

Patterns detect PII with a fixed format. The CRF adds names and secrets, which can only be identified
from context. Skip edges link mentions of the same word across a document, so that
"Dr. Okafor" in the first line also helps detect a bare "Okafor" or "Okafors" in the last.
Tagging processes every word of every text in a single scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.batches import apply_text_udf, find_run_starts
from fleetframe.llm.crf import CrfModel, labels_to_spans, train, spans_to_labels
from fleetframe.llm.frames import bounded_sample, column
from fleetframe.llm.pii_patterns import Span, find_pattern_spans
from fleetframe.llm.words import DIGIT, UPPER, TokenizedTexts, combine_hashes, tokenize

MODEL_KINDS = ("name", "secret")

# Words are similar if their first six characters match. The four-character stem captures access key prefixes.
_STEM_LENGTHS = (4, 6)
_MIN_MENTION_CHARS = 3
# Link mentions if the linear chain alone gives any of them at least this probability of being PII.
_MENTION_THRESHOLD = 0.3
_LENGTH_CLASSES = np.searchsorted([2, 3, 6, 16], np.arange(17), side="right").astype(
    np.uint64
)


def find_pii(docs: DataFrame, model: CrfModel, text_col: str = "text") -> DataFrame:
    """Add a ``pii`` column of (kind, start, end) spans, with offsets in code points and an exclusive end.

    Spans are ordered by kind (email, ip, card, phone, name, secret) and then by start. All pattern
    matches are kept, and the model's spans never overlap them.

    Texts are never truncated, and null or empty texts have no spans. Rows are processed
    independently, so duplicates are preserved. An existing ``pii`` column is overwritten.
    """
    spans = apply_text_udf(
        partial(spans_of, model),
        "array<struct<kind string, start long, end long>>",
        column(text_col),
    )
    return docs.withColumn("pii", spans)


def mask_pii(docs: DataFrame, model: CrfModel, text_col: str = "text") -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. All other text, including nulls, is unchanged.
    """

    def mask(texts: list[str]) -> list[str | None]:
        return [
            _mask_text(text, spans) if spans else None
            for text, spans in zip(texts, spans_of(model, texts))
        ]

    return docs.withColumn(
        text_col,
        F.coalesce(apply_text_udf(mask, "string", column(text_col)), column(text_col)),
    )


def fit_pii(examples: DataFrame, max_examples: int = 5_000) -> CrfModel:
    """Train on a sample of at most ``max_examples`` short texts (``text``) with labelled ``spans`` (kind, start, end).

    Kinds other than name and secret are left to pattern matching. Null texts and spans are treated as empty.
    A model trained without examples detects nothing.
    """
    rows = bounded_sample(
        examples.select("text", "spans"), F.col("text"), max_examples
    ).collect()
    words = _tokenize([row.text or "" for row in rows])
    kind_to_label = {kind: label for label, kind in enumerate(MODEL_KINDS, 1)}
    spans = [
        [
            (kind_to_label.get(span.kind, 0), span.start, span.end)
            for span in row.spans or ()
        ]
        for row in rows
    ]
    return train(
        words,
        _extract_features(words),
        spans_to_labels(words, spans),
        len(MODEL_KINDS) + 1,
        partial(_build_skip_edges, words),
    )


def spans_of(model: CrfModel, texts: list[str]) -> list[list[Span]]:
    """Return the PII spans of each text, as described in ``find_pii``."""
    spans = [find_pattern_spans(text) for text in texts]
    words = _tokenize(texts)
    labels = model.marginals(
        words, _extract_features(words), partial(_build_skip_edges, words)
    ).argmax(axis=0)
    labels[
        spans_to_labels(
            words,
            [[(1, start, end) for _, start, end in text_spans] for text_spans in spans],
        )
        > 0
    ] = 0
    for text_idx, label, first, last in sorted(labels_to_spans(words, labels)):
        spans[text_idx].append(
            (MODEL_KINDS[label - 1], int(words.start[first]), int(words.end[last]))
        )
    return spans


def _tokenize(texts: list[str]) -> TokenizedTexts:
    return tokenize(texts, signs="alone", stems=_STEM_LENGTHS)


def _extract_features(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield hashed features: word shape, the word, and its character class crossed with its prefix and left context."""
    case = words.initial.astype(np.uint64) * np.uint64(16) + words.classes
    shape = case * np.uint64(8) + _LENGTH_CLASSES.take(
        words.end - words.start, mode="clip"
    )
    char_class = np.where(words.classes & DIGIT, np.uint64(DIGIT), case)
    prev_words = [words.shifted(words.hash, -distance) for distance in (1, 2, 3)]
    yield combine_hashes(0, shape)
    yield combine_hashes(1, words.hash)
    yield combine_hashes(2, words.stems[0], char_class)
    yield combine_hashes(3, prev_words[0], char_class)
    yield combine_hashes(4, prev_words[1], prev_words[0], char_class)
    yield combine_hashes(5, prev_words[1], words.shifted(char_class, -1), char_class)
    yield combine_hashes(
        6, prev_words[2], prev_words[1], words.shifted(char_class, -1), char_class
    )


def _build_skip_edges(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Link each mention to the previous similar mention in its text, and to the one most likely to be PII.

    This adds at most two edges per mention instead of all pairs, and evidence still propagates to every
    mention in one step. A mention is a word that is capitalised or contains a digit.
    """
    is_candidate = (words.initial == UPPER) | (words.classes & DIGIT > 0)
    mention = np.flatnonzero(
        is_candidate & (words.end - words.start >= _MIN_MENTION_CHARS)
    )
    group = combine_hashes(
        0, words.stems[1][mention], words.text[mention].astype(np.uint64)
    )
    non_pii_prob = marginals[0, mention]
    linked_idx = np.flatnonzero(
        np.isin(group, group[non_pii_prob <= 1 - _MENTION_THRESHOLD])
    )
    linked_idx = linked_idx[np.argsort(group[linked_idx], kind="stable")]
    mention = mention[linked_idx]
    group = group[linked_idx]
    non_pii_prob = non_pii_prob[linked_idx]
    starts = find_run_starts(group)
    top_mention = np.repeat(
        mention[np.lexsort((non_pii_prob.round(6), group))[starts]],
        np.diff(starts, append=len(group)),
    )
    sequential_edges = np.stack([mention[:-1], mention[1:]])[:, group[1:] == group[:-1]]
    top_mention_edges = np.stack([mention, top_mention])[:, mention != top_mention]
    return np.unique(
        np.sort(np.hstack([sequential_edges, top_mention_edges]), axis=0), axis=1
    )


def _mask_text(text: str, spans: list[Span]) -> str:
    """Mask ``spans``, then repeat until no pattern matches remain.

    Masking can expose a new match, such as a card number directly following an IP address.
    """
    while spans:
        parts, cursor = [], 0
        for kind, start, end in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        text = "".join(parts) + text[cursor:]
        spans = find_pattern_spans(text)
    return text
