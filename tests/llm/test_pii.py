"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetframe.llm import jobs, pii
from fleetframe.llm.crf import CrfModel
from fleetframe.llm.pii_patterns import find_pattern_spans
from tests.llm.texts import make_df, generate_text


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a@.-+ _é1",
    "0001",
    "256",
    "1.2.3",
    "b.c",
    "4111 1111 1111 1111",
    "(555) 0100",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return jobs.train_pii_model(jobs.read(spark, corpus_dir, "documents"))


def detect_pii(model, text):
    return [
        (kind, text[start:end]) for kind, start, end in pii.spans_of(model, [text])[0]
    ]


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_patterns(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_long_character_runs_do_not_cause_catastrophic_backtracking():
    assert (
        find_pattern_spans(f"{'a' * 500_000} @ {'7' * 500_000}.1.1.1 +1{' ' * 500_000}")
        == []
    )


def test_sample_corpus_yields_only_expected_pattern_spans_and_secrets(
    spark, corpus_dir, corpus
):
    rows = jobs.find_personal_data(spark, corpus_dir).collect()
    assert len(rows) == len(corpus) and sum(row.n_secret for row in rows) > 10
    for row in rows:
        text = corpus[row.doc_id]
        pattern_spans = find_reference_spans(text)
        secret_spans = [
            ("secret", *m.span())
            for m in re.finditer(
                r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+', text
            )
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in pattern_spans + secret_spans
        ]
        assert row.spans == ",".join(formatted_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join(formatted_spans[: len(pattern_spans)]).encode()
            ).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_RULES] == [
            sum(s[0] == kind for s in pattern_spans) for kind in REFERENCE_RULES
        ]


def test_context_cue_propagates_to_distant_and_similar_mentions_only_via_skip_edges(
    model,
):
    text = f"Okafor came late. {generate_text(1, 300)} said Dr. Okafor, {generate_text(2, 300)} with the Okafors in Lagos."
    assert detect_pii(model, text) == [
        ("name", "Okafor"),
        ("name", "Okafor"),
        ("name", "Okafors"),
    ]
    linear_chain_model = CrfModel(
        model.features, model.weights, model.transitions, 0 * model.skips
    )
    assert detect_pii(linear_chain_model, text) == [("name", "Okafor")]


def test_context_cue_does_not_propagate_across_documents(model):
    assert pii.spans_of(model, ["my name is Ines Okafor", "then Okafor left"]) == [
        [("name", 11, 22)],
        [],
    ]


def test_detects_repeated_secret_without_key_prefix(model):
    text = f"set password=x7kq9wz2 and {generate_text(3, 40)} then type x7kq9wz2 again after commit 4f2a9c1d"
    assert detect_pii(model, text) == [("secret", "x7kq9wz2")] * 2


def test_masks_only_pii_in_edge_case_rows(spark, model):
    long_text = generate_text(4, 200_000)
    cases = [
        (None, "😀 write to jo@example.org now", "😀 write to <EMAIL> now"),
        (1, None, None),
        (2, "", ""),
        *[(3, "from 10.0.0.1@example.org to Mrs. Quill", "from <EMAIL> to Mrs. <NAME>")]
        * 2,
        (4, f"{long_text} +1 (555) 010-0199", f"{long_text} <PHONE>"),
        (5, "10.0.0.1 4111111111111111", "<IP> <CARD>"),
    ]
    docs_df = make_df(spark, [case[:2] for case in cases], clashing=["pii"])
    assert pii.mask_pii(docs_df, model).collect() == [
        (doc_id, masked, "unrelated") for doc_id, _, masked in cases
    ]
    assert [
        len(row.pii) for row in pii.find_pii(docs_df, model).select("pii").collect()
    ] == [1, 0, 0, 3, 3, 1, 1]


def test_training_on_empty_corpus_returns_usable_model(spark):
    empty_df = make_df(spark, [])
    assert pii.find_pii(empty_df, jobs.train_pii_model(empty_df)).isEmpty()
    untrained_model = pii.fit_pii(
        make_df(
            spark,
            [],
            "text string, spans array<struct<kind string, start int, end int>>",
        )
    )
    assert detect_pii(untrained_model, "Dr. Quill at 10.0.0.1") == [("ip", "10.0.0.1")]
