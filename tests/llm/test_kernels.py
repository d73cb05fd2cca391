"""The array code that runs inside tasks, against plain versions."""

import itertools
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetframe.llm import crf, suffixes
from fleetframe.llm.batches import groups
from fleetframe.llm.chosen_path import SearchParams
from fleetframe.llm.mixture import UNITS_PER_TOKEN, MixtureSchedule
from fleetframe.llm.polytopes import PolytopeHash, hadamard_transform
from fleetframe.llm.shingles import (
    connected_components,
    shingle_sets,
    jaccard_similarities,
    compute_minhash_sketches,
)
from fleetframe.llm.tokenizing import Encoder
from fleetframe.llm.words import tokenize
from tests.llm.texts import replace_random_words, generate_text

fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@fast_settings
@given(
    st.lists(st.text("abAÉé1 \n.-😀", max_size=12), max_size=4),
    st.sampled_from(["drop", "attach", "alone"]),
)
def test_words_are_those_of_a_regular_expression(texts, signs):
    pattern = {"drop": r"\w+", "attach": r"\S+", "alone": r"\w+|\S"}[signs]
    expected = [
        (n, *m.span(), m[0].lower())
        for n, text in enumerate(texts)
        for m in re.finditer(pattern, text)
    ]
    words = tokenize(texts, signs, stems=[2])
    assert list(zip(words.text, words.start, words.end)) == [
        word[:3] for word in expected
    ]
    spelt = [word[3] for word in expected]
    hashed = {
        *zip(spelt, words.hash),
        *zip([word[:2] for word in spelt], words.stems[0]),
    }
    assert (
        len(hashed)
        == len({text for text, _ in hashed})
        == len({value for _, value in hashed})
    )


def test_words_of_a_long_text_hash_as_they_do_alone():
    text = generate_text(1, 40_000)
    assert (tokenize([text]).hash == tokenize(text.split()).hash).all()


def test_groups_are_whole_across_batches_and_cut_only_beyond_their_bound():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2, 2], [2, 2], [2, 3, 4], [4])
    ]
    assert [group["key"].to_pylist() for group in groups(batches, ["key"])] == [
        [1],
        [2] * 5,
        [3],
        [4, 4],
    ]
    bounded = groups(batches, ["key"], min_rows=2, max_rows=4)
    assert [group["key"].to_pylist() for group in bounded] == [
        [1, 2, 2, 2, 2],
        [2, 3],
        [4, 4],
    ]


@fast_settings
@given(
    st.lists(st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()), max_size=60),
    st.integers(1, 70),
)
def test_two_stage_sorting_orders_the_wanted_suffixes(items, depth):
    text = bytes(byte for byte, _ in items)
    wanted = np.array([flag for _, flag in items], bool)
    data = np.frombuffer(text, np.uint8)
    order = suffixes.build_suffix_array(data, wanted, depth)
    prefixes = [text[place : place + depth] for place in order]
    assert sorted(order) == list(np.flatnonzero(wanted)) and prefixes == sorted(
        prefixes
    )
    shared = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise([b"", *prefixes])
    ]
    assert suffixes.build_lcp_array(data, order, depth).tolist() == shared


def brute_force_marginals(potentials, text, transitions, skips=None, edges=()):
    totals = np.zeros_like(potentials)
    for labels in itertools.product(range(len(potentials)), repeat=len(text)):
        weight = potentials[labels, range(len(text))].prod()
        weight *= np.prod(
            [
                transitions[labels[n - 1 : n + 1]]
                for n in range(1, len(text))
                if text[n - 1] == text[n]
            ]
        )
        weight *= np.prod([skips[labels[one], labels[other]] for one, other in edges])
        totals[labels, range(len(text))] += weight
    return totals / totals.sum(axis=0)


@pytest.mark.parametrize("text", [[0], [0, 0], [0, 0, 0, 1, 2, 2, 2]])
def test_forward_backward_is_exact(text):
    rng = np.random.default_rng(len(text))
    potentials = rng.random((3, len(text)))
    transitions = rng.random((3, 3))
    beliefs = crf.propagate_beliefs(
        potentials, np.array(text), transitions, np.ones((3, 3)), None
    )
    assert np.allclose(
        beliefs.marginals, brute_force_marginals(potentials, text, transitions)
    )
    assert np.isclose(beliefs.chain_pairs.sum(), len(text) - len(set(text)))


def test_loopy_messages_come_close_to_the_exact_marginals():
    rng = np.random.default_rng(5)
    potentials = rng.random((2, 9))
    transitions = 0.5 + rng.random((2, 2))
    skips = np.array([[3.0, 1], [1, 4]])
    edges = [(0, 4), (4, 8), (2, 6)]
    text = np.zeros(9, int)
    exact = brute_force_marginals(potentials, text, transitions, skips, edges)
    beliefs = crf.propagate_beliefs(
        potentials, text, transitions, skips, lambda _: np.array(edges).T
    )
    assert np.abs(beliefs.marginals - exact).max() < 0.01
    assert (
        np.abs(brute_force_marginals(potentials, text, transitions) - exact).max() > 0.1
    )


def test_similarities_are_exact_and_sketches_estimate_them():
    base = generate_text(2, 5000)
    sets = shingle_sets(
        [
            base,
            *(replace_random_words(base, n, 40 * n) for n in range(1, 6)),
            generate_text(3, 9),
        ],
        5,
    )
    plain = [set(shingles) for shingles in sets]
    expected = np.array(
        [[len(one & other) / len(one | other) for other in plain] for one in plain]
    )
    assert (jaccard_similarities(sets) + np.eye(len(sets)) == expected).all()
    assert (jaccard_similarities(sets[:2], sets[2:]) == expected[:2, 2:]).all()
    tokens = compute_minhash_sketches(sets)
    assert np.abs((tokens[:, None] == tokens).mean(axis=2) - expected).max() < 0.15


def test_a_shuffled_chain_is_one_component():
    chain = np.random.default_rng(0).permutation(200) + 1
    assert connected_components(202, chain[:-1], chain[1:]).tolist() == [
        0,
        *[1] * 200,
        201,
    ]


def test_more_recall_and_lower_thresholds_take_more_runs():
    assert SearchParams.for_recall(1, 0.99).runs == 1
    assert (
        SearchParams.for_recall(0.8, 0.9).runs
        < SearchParams.for_recall(0.8, 0.9999).runs
        < SearchParams.for_recall(0.6, 0.9999).runs
    )


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 300), st.integers(1, 50)), min_size=1, max_size=5
    ),
    st.integers(1, 64),
    st.integers(1, 9),
)
def test_the_schedule_equals_deficit_round_robin_step_by_step(queues, window, grain):
    totals, weights = map(np.array, zip(*queues))
    left, deficits, stream = totals.copy(), np.zeros(len(totals), int), []
    while left.any():
        shares = np.where(left > 0, weights, 0.0)
        deficits += np.ceil(shares / shares.sum() * window * UNITS_PER_TOKEN).astype(
            int
        )
        for queue in range(len(totals)):
            while left[queue] and deficits[queue] >= grain * UNITS_PER_TOKEN:
                stream += [queue] * min(grain, left[queue])
                left[queue] -= min(grain, left[queue])
                deficits[queue] -= grain * UNITS_PER_TOKEN
    schedule = MixtureSchedule(totals, weights, window, grain)
    for queue, total in enumerate(totals):
        assert schedule.place_of(queue, np.arange(total)).tolist() == [
            n for n, q in enumerate(stream) if q == queue
        ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_the_encoder_gives_the_ids_of_the_library(name, corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    odd = [
        "",
        " \n",
        "a" * 41,
        "aaaaaaaa.",
        "J̌ é",
        "ΟΔΟΣ İ",
        "x y\x1fz\x0b",
        "it's<|endoftext|>a..",
        "😀",
    ]
    odd += [
        f"{sign} a{sign}b 1{sign}{sign}. ({sign}" for sign in map(chr, range(0x250))
    ]
    encoder = Encoder(tokenizer.to_str())
    for texts in (odd + list(corpus.values())[:150], [""], ["word"], ["%"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["unused", *texts])[1:]).to_pylist() == expected
    assert (encoder.portion_bytes > 1 << 20) == name.startswith("word")


def test_the_fast_transform_is_the_hadamard_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    assert np.allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probes_start_at_the_own_bucket_and_end_with_all():
    vectors = np.random.default_rng(1).normal(3, 2, (20, 7))
    hashing = PolytopeHash(vectors, tables=2, buckets=100, seed=0)
    assert hashing.buckets_per_table == 96
    for own, few, every in zip(
        *(hashing.buckets(vectors, probes) for probes in (1, 5, 500))
    ):
        assert set(own) < set(few) < set(every) == set(range(2 * 96))
