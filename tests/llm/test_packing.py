import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetframe.llm import jobs, packing
from tests.llm.texts import make_df, generate_text

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


@pytest.fixture(scope="module")
def three_sources(spark, tokenizer_file):
    rows = [
        (n, generate_text(n, 20 + n % 50), ("web", "web", "code", "books")[n % 4])
        for n in range(400)
    ]
    return packing.tokenize(
        make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), tokenizer_file, 1
    )


def get_contiguous_group_sizes(segments, group_col, start_col):
    """Return the total length of each group, asserting that its segments are contiguous from offset 0."""
    sizes = Counter()
    for segment in sorted(segments, key=lambda segment: segment[start_col]):
        assert segment[start_col] == sizes[segment[group_col]] and segment.length > 0
        sizes[segment[group_col]] += segment.length
    return sizes


def test_packs_each_sample_corpus_token_once_into_full_sequences(
    spark, corpus_dir, corpus, ids_of
):
    segments = jobs.pack_documents(spark, corpus_dir).collect()
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in corpus.items()
    }
    assert get_contiguous_group_sizes(segments, "doc_id", "start") == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for segment in segments:
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.ids_crc32, segment.doc_tokens) == (
            zlib.crc32(token_ids[segment.start :][: segment.length]),
            len(token_ids),
        )
    sizes = get_contiguous_group_sizes(segments, "sequence_id", "offset")
    assert [sizes[n] for n in range(len(sizes) - 1)] == [2048] * (
        len(sizes) - 1
    ) and sizes[len(sizes) - 1] <= 2048


def test_each_window_matches_target_mixture_without_cumulative_drift(three_sources):
    weights = {"books": 0.6, "code": 0.3, "web": 0.1}
    segments = packing.pack(
        three_sources, window=256, weights=weights, grain=4
    ).collect()
    mixture = np.zeros(
        (len(get_contiguous_group_sizes(segments, "sequence_id", "offset")), 3)
    )
    for segment in segments:
        mixture[
            segment.sequence_id, list(weights).index(segment.source)
        ] += segment.length
    books_end, code_end = (
        np.flatnonzero(mixture[:, source]).max() for source in (0, 1)
    )
    errors = mixture[:books_end] - 256 * np.array([0.6, 0.3, 0.1])
    assert (
        books_end > 50
        and np.abs(errors).max() <= 12
        and np.abs(errors.cumsum(axis=0)).max() <= 12
    )
    assert np.abs(mixture[books_end + 1 : code_end] - [0, 192, 64]).max() <= 12
    assert (mixture[code_end + 1 : -1] == [0, 0, 256]).all()


def test_packs_sources_beyond_max_queues_independently_of_partitioning(three_sources):
    segments = sorted(packing.pack(three_sources, window=256, max_queues=1).collect())
    assert get_contiguous_group_sizes(segments, "doc_id", "start") == dict(
        three_sources.select("doc_id", "doc_tokens").collect()
    )
    assert segments == sorted(
        packing.pack(three_sources.repartition(5), window=256, max_queues=1).collect()
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer_file, ids_of):
    edge_cases = [
        (None, "no id", "a"),
        (1, None, None),
        (2, "", "a"),
        (3, generate_text(1, 60_000), "b"),
        *[(4, "twice", "a")] * 2,
    ]
    docs_df = make_df(
        spark,
        edge_cases,
        SOURCE_DOCUMENT_SCHEMA,
        clashing=["ids", "queue", "start", "doc_tokens"],
    )
    sequences = packing.assemble_sequences(
        packing.pack(packing.tokenize(docs_df, tokenizer_file, 1))
    ).collect()
    tokens_by_doc = defaultdict(list)
    for sequence in sequences:
        assert (
            sequence.n_tokens
            == len(sequence.token_ids)
            == sum(sequence.lengths)
            <= 2048
        )
        tokens = iter(sequence.token_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            tokens_by_doc[doc_id] += zip(range(start, start + length), tokens)
    for row, count in Counter(edge_cases).items():
        assert sorted(tokens_by_doc[row[0]]) == sorted(
            [*enumerate(ids_of(row[1]))] * count
        )


def test_empty_input_returns_no_sequences(spark, tokenizer_file):
    assert packing.assemble_sequences(
        packing.pack(
            packing.tokenize(
                make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), tokenizer_file, 1
            )
        )
    ).isEmpty()
