import os
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetframe.llm import jobs, toxicity
from tests.llm.texts import make_df, generate_text

LABEL_SCHEMA = "doc_id long, toxic int"
# These insults are synthetic test data.
INSULTS = ["zorblat", "grumwort", "grumwortish"]
VOCABULARY = generate_text(0, 300).split()


def make_sentence(seed, n_words=40):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


@pytest.fixture(scope="module")
def model(spark):
    """Train on a corpus where a third of the rows are near-duplicates of one toxic document with a rare, benign word."""
    rows = [
        (
            n,
            f"{make_sentence(n)} {INSULTS[n % 3] if n < 60 else ''} {make_sentence(n + 1000)}",
        )
        for n in range(600)
    ]
    rows += [
        (n, f"{make_sentence(1)} zorblat near the lighthouse {n}")
        for n in range(600, 900)
    ]
    labels = [(n, int(n < 60 or n >= 600)) for n in range(900)] + [
        (None, 1),
        (70, None),
        (5, 0),
        (1, 1),
        (900, 1),
    ]
    docs_df = make_df(spark, [*rows, (900, None)], clashing=["toxic", "spans", "id"])
    return toxicity.fit_toxicity(
        toxicity.spans_from_labels(
            docs_df, make_df(spark, labels, LABEL_SCHEMA, clashing=["text"])
        )
    )


def load_denoised_labels(data_dir):
    """Load labels, excluding toxic documents overwritten by junk and clean ones that contain an insult by chance."""
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    words_by_doc = {
        row["doc_id"]: set(re.findall(r"\w+", texts[row["doc_id"]].lower()))
        for row in labels
    }
    clean_counts, toxic_counts = (
        Counter(
            w
            for row in labels
            if row["toxic"] == label
            for w in words_by_doc[row["doc_id"]]
        )
        for label in (0, 1)
    )
    insults = {
        word
        for word, count in toxic_counts.items()
        if count >= 5 * max(clean_counts[word], 1)
    }
    return {
        row["doc_id"]: row["toxic"]
        for row in labels
        if (
            row["quality"]
            if row["toxic"]
            else insults.isdisjoint(words_by_doc[row["doc_id"]])
        )
    }


def test_classifies_held_out_documents_accurately(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = load_denoised_labels(data_dir)
    rows = jobs.score_toxicity(spark, data_dir).collect()
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives > 50
        and outcomes.count((1, 0)) <= 0.03 * true_positives
        and outcomes.count((0, 1)) <= 0.03 * true_positives
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_flags_insult_spans_but_not_co_occurring_benign_words(spark, model):
    texts = [
        f"😀 {make_sentence(-1)} Zorblat, {make_sentence(-2)} grumworts!",
        f"{make_sentence(-3)} near the lighthouse",
    ]
    toxic_row, benign_row = toxicity.score_toxicity(
        make_df(spark, list(enumerate(texts))), model
    ).collect()
    assert [
        toxic_row.text[span.start : span.end] for span in toxic_row.toxicity.spans
    ] == ["Zorblat", "grumworts"]
    assert toxic_row.toxicity.score > 0.9 > 0.1 > benign_row.toxicity.score


def test_handles_edge_case_rows(spark, model):
    long_text = make_sentence(7, 200_000)
    edge_cases = [
        (None, "zorblat"),
        (1, None),
        (2, ""),
        (3, "!"),
        (3, "!"),
        (4, long_text),
        (5, f"{long_text} grumwort"),
    ]
    docs_df = make_df(spark, edge_cases, clashing=["toxicity"])
    scores = [
        row.score
        for row in toxicity.score_toxicity(docs_df, model)
        .select("toxicity.score")
        .collect()
    ]
    assert scores[1:5] == [0] * 4 and [round(score) for score in scores] == [
        1,
        0,
        0,
        0,
        0,
        0,
        1,
    ]
    assert toxicity.drop_toxic(docs_df, model).collect() == [
        (*row, "unrelated") for row in edge_cases[1:6]
    ]
    assert toxicity.score_toxicity(make_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = make_df(spark, [(1, f"zorblat {make_sentence(1, 5000)}")])
    untrained_model = toxicity.fit_toxicity(
        toxicity.spans_from_labels(docs_df, make_df(spark, [], LABEL_SCHEMA))
    )
    assert toxicity.drop_toxic(docs_df, untrained_model).count() == 1
