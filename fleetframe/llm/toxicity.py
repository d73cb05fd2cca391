"""Tag toxic spans with a linear-chain conditional random field (CRF) and use them to score documents.

The CRF is trained on texts with labelled spans. When only document-level labels are available,
``spans_from_labels`` infers word-level labels from them. Training uses a bounded sample.
Scoring processes every word of every text in a single scan, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetframe.llm.batches import (
    map_batches,
    apply_text_udf,
    iter_chunk_slices,
    find_run_starts,
    expand_counts,
    to_python_strings,
)
from fleetframe.llm.crf import CrfModel, labels_to_spans, train, spans_to_labels
from fleetframe.llm.frames import bounded_sample, column, checkpoint_and_cleanup
from fleetframe.llm.words import TokenizedTexts, combine_hashes, tokenize

THRESHOLD = 0.5

_STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
_PASSAGE_WORDS = 16
# Marginals below this are noise that would otherwise accumulate in a long text.
_NOISE_FLOOR = 0.1
# Long texts are more prone to false positives, so their odds are divided by word count / _STRETCH_WORDS.
# The discount is capped so that a clear insult still outweighs it.
_STRETCH_WORDS, _MAX_DISCOUNT = 50, 20
# A cue must occur mostly in toxic documents, and more often than expected by chance (log-likelihood ratio).
_CUE_PRECISION, _CUE_EVIDENCE = 0.8, 10.0
_MAX_OCCURRENCES_PER_DOCUMENT = 3
# A word is treated as incidental when it co-occurs with a cue that has over this many times its support.
_DOMINANCE_RATIO = 4
_SCORE_SCHEMA = "struct<score double, spans array<struct<start long, end long, probability double>>>"


def score_toxicity(
    docs: DataFrame, model: CrfModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` column with a ``score`` from 0 to 1 and the toxic ``spans`` (code points, end exclusive).

    A span is a run of words that are more likely toxic than not, reported with its highest marginal. The score
    is the probability that any candidate word is toxic, with a capped discount for text length.

    Texts are never truncated. Null and empty texts score 0. The score depends only on the row's text,
    so duplicate rows get the same score. An existing ``toxicity`` column is replaced.
    """
    return docs.withColumn("toxicity", _predict_toxicity(column(text_col), model))


def drop_toxic(
    docs: DataFrame,
    model: CrfModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged. Rows with null or empty text are kept."""
    return docs.where(_predict_toxicity(column(text_col), model)["score"] < threshold)


def fit_toxicity(labelled_docs: DataFrame, max_passages: int = 5_000) -> CrfModel:
    """Train a model on texts (``text``) labelled with toxic ``spans`` (start, end).

    Texts are split into 16-word passages. The sample has at most ``max_passages`` toxic passages and
    as many clean ones. Half of the clean quota goes to hard negatives mined with an initial model.
    Null texts and spans are treated as empty. If there are no spans, the model scores nothing as toxic.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _split_passages(
                    to_python_strings(batch["text"][chunk]),
                    batch["spans"][chunk].to_pylist(),
                )

    passages = checkpoint_and_cleanup(
        map_batches(
            labelled_docs.select("text", "spans"),
            split_batches,
            "text string, labels array<int>",
        )
    )
    toxic_passages, clean_passages = (
        passages.where(F.array_contains("labels", 1) == is_toxic)
        for is_toxic in (True, False)
    )

    def collect_sample(df: DataFrame, limit: int) -> list[Row]:
        return sorted(bounded_sample(df, F.col("text"), limit).collect())

    def train_model(rows: list[Row], steps: int) -> CrfModel:
        words = tokenize([row.text for row in rows], stems=_STEM_LENGTHS)
        labels = np.array([label for row in rows for label in row.labels], np.intp)
        return train(
            words, _extract_features(words), labels, 2, min_count=3, steps=steps
        )

    rows = collect_sample(toxic_passages, max_passages) + collect_sample(
        clean_passages, max_passages // 2
    )
    hard_negatives = checkpoint_and_cleanup(
        clean_passages.where(
            _predict_toxicity(F.col("text"), train_model(rows, 20))["score"]
            > _NOISE_FLOOR / 4
        )
    )
    return train_model(rows + collect_sample(hard_negatives, max_passages // 2), 50)


def spans_from_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_cues: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Derive training rows (text, spans) for ``fit_toxicity`` from the document-level ``toxic`` flags in ``labels``.

    The sample has at most ``max_documents`` toxic documents and as many clean ones. A word in a toxic
    document is labelled if it or its stem is among the top ``max_cues`` cues, unless every toxic document
    containing it also has a much stronger cue. Null labels and ids are ignored, and conflicting labels
    resolve to toxic.
    """
    doc_labels = labels.groupBy(column(id_col).alias("id")).agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    toxic_labels, clean_labels = (
        bounded_sample(doc_labels.where(condition), F.col("id"), max_documents)
        for condition in (F.col("toxic"), ~F.col("toxic"))
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    sample = checkpoint_and_cleanup(
        texts.join(F.broadcast(toxic_labels.unionByName(clean_labels)), "id")
        .select("text", "toxic")
        .distinct()
    )
    cues = (
        _find_toxic_cues(sample)
        .orderBy(F.desc("support"), "cue")
        .limit(max_cues)
        .toArrow()
    )
    cue_index = pd.Index(cues["cue"].to_numpy().view(np.uint64))
    support = np.append(cues["support"].to_numpy(), 0)

    def find_dominant_cues(texts: list[str]) -> Iterator[np.ndarray]:
        words = tokenize(texts, stems=_STEM_LENGTHS)
        cue_ids = np.stack(
            [cue_index.get_indexer(hashes) for hashes in _word_and_stem_hashes(words)],
            axis=1,
        )
        for doc_cue_ids in np.split(cue_ids, words.bounds(len(texts))[1:-1]):
            yield np.unique(
                doc_cue_ids[
                    support[doc_cue_ids] * _DOMINANCE_RATIO
                    >= support[doc_cue_ids].max(initial=1)
                ]
            )

    toxic_text = F.when(F.col("toxic"), F.col("text"))
    dominant_cue_ids = (
        sample.select(
            F.explode(apply_text_udf(find_dominant_cues, "array<long>", toxic_text))
        )
        .distinct()
        .toArrow()
    )
    dominant_cues = cue_index[dominant_cue_ids[0].to_numpy()]

    def find_cue_spans(texts: list[str]) -> list[list[tuple]]:
        words = tokenize(texts, stems=_STEM_LENGTHS)
        spans = [[] for _ in texts]
        for word_idx in np.flatnonzero(
            np.any(
                [
                    dominant_cues.get_indexer(hashes) >= 0
                    for hashes in _word_and_stem_hashes(words)
                ],
                axis=0,
            )
        ):
            spans[words.text[word_idx]].append(
                (words.start[word_idx], words.end[word_idx])
            )
        return spans

    # Checkpoint the result so that no downstream task runs two Python steps and needs two workers.
    spans = apply_text_udf(
        find_cue_spans, "array<struct<start long, end long>>", toxic_text
    )
    return checkpoint_and_cleanup(sample.select("text", spans.alias("spans")))


def _find_toxic_cues(sample: DataFrame) -> DataFrame:
    """Return the word and stem hashes that indicate toxic documents, with their ``support``.

    Support is the number of distinct words preceding a cue's first few occurrences in each toxic document.
    Near-duplicates therefore count roughly once, so their other rare words are not mistaken for cues.
    """

    def extract_first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 1 << 20):
                words = tokenize(
                    to_python_strings(batch["text"][chunk]), stems=_STEM_LENGTHS
                )
                cues = _word_and_stem_hashes(words).T.ravel().view(np.int64)
                order = np.argsort(cues, kind="stable")
                occurrences = np.stack([cues[order], order // (len(_STEM_LENGTHS) + 1)])
                cues, word_idx = occurrences[:, find_run_starts(*occurrences)]
                _, rank = expand_counts(
                    np.diff(
                        find_run_starts(cues, words.text[word_idx]), append=len(cues)
                    )
                )
                cues = cues[rank < _MAX_OCCURRENCES_PER_DOCUMENT]
                word_idx = word_idx[rank < _MAX_OCCURRENCES_PER_DOCUMENT]
                is_toxic = batch["toxic"][chunk].to_numpy(zero_copy_only=False)[
                    words.text[word_idx]
                ]
                yield cues[is_toxic], words.shifted(words.hash, -1)[
                    word_idx[is_toxic]
                ].view(np.int64), np.zeros(is_toxic.sum(), int)
                clean_cues, counts = np.unique(cues[~is_toxic], return_counts=True)
                yield clean_cues, pa.nulls(len(counts)), counts

    text_bytes = F.zeroifnull(F.octet_length("text"))
    toxic_bytes, total_bytes = sample.agg(
        F.sum(text_bytes * F.col("toxic").cast("int")), F.sum(text_bytes)
    ).first()
    base_rate = ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
    support = F.col("support")
    clean_count = F.col("clean")
    precision = support / (support + clean_count)
    log_likelihood_ratio = support * F.log(precision / base_rate) + F.zeroifnull(
        clean_count * F.log((1 - precision) / (1 - base_rate))
    )
    return (
        map_batches(
            sample, extract_first_occurrences, "cue long, context long, clean long"
        )
        .groupBy("cue")
        .agg(
            F.count_distinct("context").alias("support"), F.sum("clean").alias("clean")
        )
        .where(
            (precision >= max(_CUE_PRECISION, base_rate))
            & (log_likelihood_ratio >= _CUE_EVIDENCE)
        )
    )


def _split_passages(
    texts: list[str], spans: list[list[dict] | None]
) -> tuple[list[str], pa.Array]:
    words = tokenize(texts)
    labels = spans_to_labels(
        words,
        [
            [(1, span["start"], span["end"]) for span in text_spans or ()]
            for text_spans in spans
        ],
    )
    positions = np.arange(len(words)) - words.bounds(len(texts))[words.text]
    bounds = np.append(np.flatnonzero(positions % _PASSAGE_WORDS == 0), len(words))
    passage_ranges = np.stack(
        [words.text[bounds[:-1]], words.start[bounds[:-1]], words.end[bounds[1:] - 1]],
        axis=1,
    ).tolist()
    return [
        texts[text_idx][start:end] for text_idx, start, end in passage_ranges
    ], pa.ListArray.from_arrays(bounds, labels)


def _word_and_stem_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return rows of word and stem hashes. Stems are proper prefixes, so short words fall back to the word hash."""
    is_proper_prefix = words.end - words.start > np.array(_STEM_LENGTHS)[:, None]
    return np.vstack(
        [
            words.hash,
            np.where(is_proper_prefix, combine_hashes(0, words.stems), words.hash),
        ]
    )


def _extract_features(words: TokenizedTexts) -> Iterator[np.ndarray]:
    """Yield features for the word, each stem (or a placeholder if absent) and the bigram with the previous word."""
    word, *stems = _word_and_stem_hashes(words)
    yield word
    for length, stem in zip(_STEM_LENGTHS, stems):
        yield np.where(stem == word, np.uint64(length), stem)
    yield combine_hashes(1, words.shifted(word, -1), word)


def _predict_toxicity(text: Column, model: CrfModel) -> Column:
    def score_texts(texts: list[str]) -> Iterator[tuple]:
        words = tokenize(texts, stems=_STEM_LENGTHS)
        toxic_probs = model.marginals(words, _extract_features(words))[1]
        max_prob = np.zeros(len(texts))
        all_clean_prob = np.ones(len(texts))
        np.maximum.at(max_prob, words.text, toxic_probs)
        is_candidate = toxic_probs >= _NOISE_FLOOR
        np.multiply.at(
            all_clean_prob, words.text[is_candidate], 1 - toxic_probs[is_candidate]
        )
        spans = [[] for _ in texts]
        for text_idx, _, first, last in labels_to_spans(
            words, toxic_probs >= THRESHOLD
        ):
            spans[text_idx].append(
                (
                    words.start[first],
                    words.end[last],
                    toxic_probs[first : last + 1].max(),
                )
            )
        any_toxic_prob = np.maximum(max_prob, 1 - all_clean_prob)
        discount = np.clip(
            np.diff(words.bounds(len(texts))) / _STRETCH_WORDS, 1, _MAX_DISCOUNT
        )
        return zip(
            (
                any_toxic_prob / (any_toxic_prob + discount * (1 - any_toxic_prob))
            ).tolist(),
            spans,
        )

    return apply_text_udf(score_texts, _SCORE_SCHEMA, text)
