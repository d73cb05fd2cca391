"""Conditional random fields (CRFs) for word tagging, vectorised over a batch of texts.

Label 0 is the background label. Arrays have one row per label and one column per word. Inference
on the linear chain is exact. Skip edges between distant words introduce cycles, which are handled by
message passing between forward-backward sweeps (Sutton and McCallum, "Collective Segmentation and
Labeling of Distant Entities in Information Extraction", 2004).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from fleetframe.llm.batches import find_run_starts
from fleetframe.llm.words import TokenizedTexts

# Selects skip edges from the linear-chain marginals and returns them as two rows of word indices.
EdgeRule = Callable[[np.ndarray], np.ndarray]

# Fixed bias for label 0, so an untrained model predicts the background label.
_PRIOR = 4.0
_MAX_SWEEPS = 10
_TOLERANCE = 0.01


class Beliefs(NamedTuple):
    """Per-word marginals and expected label-pair counts for the chain edges and skip edges."""

    marginals: np.ndarray
    chain_pairs: np.ndarray
    skip_pairs: np.ndarray
    edges: np.ndarray


@dataclass(frozen=True)
class CrfModel:
    """Trained CRF parameters: feature weights per label, and transition and skip-edge weights per label pair."""

    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray
    skips: np.ndarray

    def marginals(
        self,
        words: TokenizedTexts,
        features: Iterable[np.ndarray],
        edge_rule: EdgeRule | None = None,
    ) -> np.ndarray:
        """Return the probability of each label at each word. Each array in ``features`` has one hash per word."""
        return self.beliefs(
            words.text, map(self.features.get_indexer, features), edge_rule
        ).marginals

    def beliefs(
        self,
        text_ids: np.ndarray,
        feature_ids: Iterable[np.ndarray],
        edge_rule: EdgeRule | None,
    ) -> Beliefs:
        scores = np.zeros((len(self.transitions), len(text_ids)))
        scores[0] = _PRIOR
        # Unknown features have id -1, which indexes the last weight column. That column is always 0.
        for ids in feature_ids:
            scores[1:] += self.weights.take(ids, axis=1)
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), -50))
        return propagate_beliefs(
            potentials,
            text_ids,
            np.exp(self.transitions),
            np.exp(self.skips),
            edge_rule,
        )


def train(
    words: TokenizedTexts,
    features: Iterable[np.ndarray],
    labels: np.ndarray,
    n_labels: int,
    edge_rule: EdgeRule | None = None,
    min_count: int = 2,
    l2_penalty: float = 0.1,
    steps: int = 60,
) -> CrfModel:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with Rprop.

    Rprop does not need the likelihood value, which can only be approximated on a graph with cycles.
    Features that occur fewer than ``min_count`` times are ignored.
    """
    features = list(features)
    unique_hashes, counts = np.unique(np.concatenate(features), return_counts=True)
    vocab = pd.Index(unique_hashes[counts >= min_count])
    feature_ids = [vocab.get_indexer(hashes) % (len(vocab) + 1) for hashes in features]
    shapes = [
        (n_labels - 1, len(vocab) + 1),
        (n_labels, n_labels),
        (n_labels, n_labels),
    ]
    offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])
    parameters = np.zeros(offsets[-1])
    model = CrfModel(
        vocab,
        *(
            part.reshape(shape)
            for part, shape in zip(np.split(parameters, offsets), shapes)
        ),
    )

    one_hot = np.eye(n_labels)[:, labels]
    true_chain_pairs = (
        one_hot[:, :-1] * (words.text[1:] == words.text[:-1])
    ) @ one_hot[:, 1:].T
    step_sizes = np.full(len(parameters), 0.1)
    prev_direction = np.zeros(len(parameters))
    for _ in range(steps):
        beliefs = model.beliefs(words.text, feature_ids, edge_rule)
        errors = (one_hot - beliefs.marginals)[1:]
        feature_gradient = np.array(
            [
                sum(np.bincount(ids, error, len(vocab) + 1) for ids in feature_ids)
                for error in errors
            ]
        )
        feature_gradient[:, -1] = 0
        true_skip_pairs = (
            one_hot[:, beliefs.edges.ravel()]
            @ one_hot[:, beliefs.edges[::-1].ravel()].T
        )
        gradients = [
            feature_gradient,
            true_chain_pairs - beliefs.chain_pairs,
            true_skip_pairs - beliefs.skip_pairs,
        ]
        direction = np.sign(
            np.concatenate(gradients, axis=None) - l2_penalty * parameters
        )
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        parameters += step_sizes * prev_direction
    return model


def spans_to_labels(
    words: TokenizedTexts, spans: Sequence[Iterable[tuple[int, int, int]]]
) -> np.ndarray:
    """Convert each text's (label, start, end) spans to per-word labels. Words outside all spans get 0."""
    labels = np.zeros(len(words), np.intp)
    bounds = words.bounds(len(spans))
    for text_id, text_spans in enumerate(spans):
        for label, start, end in text_spans:
            word_slice = slice(bounds[text_id], bounds[text_id + 1])
            labels[word_slice][
                words.end[word_slice]
                .searchsorted(start, "right") : words.start[word_slice]
                .searchsorted(end)
            ] = label
    return labels


def labels_to_spans(
    words: TokenizedTexts, labels: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Return (text id, label, first word index, last word index) for each run of the same nonzero label."""
    starts = find_run_starts(words.text, labels)
    is_tagged = labels[starts] > 0
    first = starts[is_tagged]
    last = np.append(starts, len(labels))[1:][is_tagged] - 1
    return zip(
        words.text[first].tolist(),
        labels[first].tolist(),
        first.tolist(),
        last.tolist(),
    )


def propagate_beliefs(
    potentials: np.ndarray,
    text_ids: np.ndarray,
    transitions: np.ndarray,
    skip_potentials: np.ndarray,
    edge_rule: EdgeRule | None,
) -> Beliefs:
    """Run loopy belief propagation, repeating sweeps only for texts whose skip-edge messages have not converged."""
    marginals, pair_factors = forward_backward(potentials, text_ids, transitions)
    edges = edge_rule(marginals) if edge_rule else np.empty((2, 0), np.intp)
    sender = edges.ravel()
    receiver = edges[::-1].ravel()
    messages = np.full((len(skip_potentials), len(sender)), 1 / len(skip_potentials))

    def compute_cavity_marginals() -> np.ndarray:
        """Return each sender's marginal with the message from its receiver divided out."""
        return _normalise_columns(
            marginals[:, sender] / np.roll(messages, edges.shape[1], axis=1)
        )

    for _ in range(_MAX_SWEEPS):
        new_messages = _normalise_columns(
            skip_potentials.T @ compute_cavity_marginals()
        )
        unconverged_ids = text_ids[
            sender[np.abs(np.log(new_messages / messages)).max(axis=0) > _TOLERANCE]
        ]
        if not len(unconverged_ids):
            break
        active = np.isin(text_ids, unconverged_ids)
        messages = np.where(active[sender], new_messages, messages)
        log_incoming = np.stack(
            [
                np.bincount(receiver, row, len(text_ids))[active]
                for row in np.log(messages)
            ]
        )
        updated_potentials = potentials[:, active] * np.exp(
            np.maximum(log_incoming - log_incoming.max(axis=0), -50)
        )
        marginals[:, active], pair_factors[:, :, active] = forward_backward(
            updated_potentials, text_ids[active], transitions
        )

    sender_cavity = compute_cavity_marginals()
    receiver_cavity = np.roll(sender_cavity, edges.shape[1], axis=1)
    skip_pairs = skip_potentials * (
        (
            sender_cavity
            / (sender_cavity * (skip_potentials @ receiver_cavity)).sum(axis=0)
        )
        @ receiver_cavity.T
    )
    return Beliefs(
        marginals,
        transitions * (pair_factors[0] @ pair_factors[1].T),
        (skip_pairs + skip_pairs.T) / 2,
        edges,
    )


def forward_backward(
    potentials: np.ndarray, text_ids: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact linear-chain marginals and two factors of each word's pairwise marginal with the previous word.

    The probability of label ``i`` followed by ``j`` is ``factors[0, i] * transitions[i, j] * factors[1, j]``.
    """
    forward = _forward_messages(potentials, text_ids, transitions)
    backward = _forward_messages(potentials[:, ::-1], text_ids[::-1], transitions.T)[
        :, ::-1
    ]
    prev_forward = np.roll(forward, 1, axis=1)
    prev_forward *= (np.diff(text_ids, prepend=-1) == 0) / (
        (transitions.T @ prev_forward) * backward
    ).sum(axis=0)
    return _normalise_columns(forward * backward / potentials), np.stack(
        [prev_forward, backward]
    )


def _forward_messages(
    potentials: np.ndarray, text_ids: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute forward messages as prefix products of per-word matrices.

    The matrix for a text's first word has identical rows, which resets the chain at the text boundary.
    """
    steps = transitions[:, :, None] * potentials
    starts = find_run_starts(text_ids)
    steps[:, :, starts] = potentials[:, starts]
    return _normalise_columns(_prefix_products(steps))


def _prefix_products(steps: np.ndarray) -> np.ndarray:
    """Return the first row of each prefix product, up to scale, using a pairwise scan of O(log n) array operations."""
    n = steps.shape[-1]
    if n <= 1:
        return steps[0]
    pair_products = np.einsum("ijn,jkn->ikn", steps[..., : n - 1 : 2], steps[..., 1::2])
    prefixes = np.empty(steps.shape[1:])
    prefixes[:, 0] = steps[0, :, 0]
    prefixes[:, 1::2] = odd_prefixes = _prefix_products(
        pair_products / pair_products.sum(axis=(0, 1))
    )
    prefixes[:, 2::2] = _normalise_columns(
        np.einsum("jn,jkn->kn", odd_prefixes[:, : (n - 1) // 2], steps[..., 2::2])
    )
    return prefixes


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=0)
