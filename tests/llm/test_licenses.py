import random
import tracemalloc

import numpy as np
import pytest

from fleetframe.llm import jobs, licenses
from fleetframe.llm.license_texts import TEMPLATES
from tests.llm.texts import replace_random_words, make_df, generate_text

MIT = TEMPLATES[0][1]
NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Released under the MIT License": "MIT",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
}


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(TEMPLATES, min_coverage=0.8, band=24)


def test_sample_corpus_notices_match_substring_search(spark, corpus_dir, corpus):
    rows = jobs.scan_licenses(spark, corpus_dir).collect()
    actual = {
        (row.doc_id, corpus[row.doc_id][m.start : m.end], m.license)
        for row in rows
        for m in row.matches
    }
    assert actual == {
        (doc_id, notice, name)
        for doc_id in corpus
        for notice, name in NOTICES.items()
        if notice in corpus[doc_id]
    }
    assert len(rows) == len(corpus) and len(actual) > 20


def test_wide_band_matches_full_local_alignment():
    rng = random.Random(0)
    for _ in range(200):
        template, words = (
            np.array(rng.choices(range(4), k=rng.randint(1, n))) for n in (8, 14)
        )
        scores = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(template), len(words)):
            match_score = 2 if template[i] == words[j] else -1
            scores[i + 1, j + 1] = max(
                0,
                scores[i, j] + match_score,
                scores[i, j + 1] - 1,
                scores[i + 1, j] - 1,
            )
        assert licenses.align(template, words, range(-8, 15)).score == scores.max()


def test_winnowing_selects_a_fingerprint_in_every_window():
    positions = licenses.winnow(np.random.default_rng(0).integers(0, 1 << 60, 1000), 4)
    assert (
        np.diff(positions, prepend=-1, append=1000).max() <= 4 and len(positions) < 450
    )


def test_detects_edited_and_rewrapped_license_with_correct_span(index):
    words = replace_random_words(" ".join(MIT.split()), 1, 6).split()
    license_text = "\n# ".join(
        [*words[:30], "(see", "the", "file", "COPYING)", *words[30:50], *words[53:]]
    ).upper()
    prefix = f"😀 {generate_text(1, 50)} "
    [[(name, coverage, identity, start, end)]] = index.matches(
        [f"{prefix}{license_text} {generate_text(2, 50)}"]
    )
    assert (name, start, end) == ("MIT", len(prefix), len(prefix + license_text) - 1)
    assert 0.85 < coverage < 0.95 and 0.85 < identity < 0.95


def test_each_template_matches_only_its_own_license(index):
    results = index.matches(
        [
            f"{generate_text(3, 9)} {license_text} {generate_text(4, 9)}"
            for _, license_text in TEMPLATES
        ]
    )
    assert [[match[:2] for match in matches] for matches in results] == [
        [(name, 1.0)] for name, _ in TEMPLATES
    ]


def test_ignores_fragments_and_counts_adjacent_notices_separately(index):
    results = index.matches(
        [MIT[:250], "rights reserved", "All rights reserved. " * 50]
    )
    assert list(map(len, results)) == [0, 0, 50]


@pytest.mark.parametrize(
    "notice, names",
    [
        ("Licensed under the Zlib License", []),
        ("Licensed under the Zope Public License, Version 2.0", []),
        ("Licensed under the GNU General Public License, version 1", []),
        ("Licensed under CC BY-NC 3.0", []),
        ("Distributed under the MIT License", ["MIT"]),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-only", ["GPL-2.0"]),
    ],
)
def test_notice_requires_license_name_but_not_filler_words(index, notice, names):
    assert [match[0] for match in index.matches([notice])[0]] == names


def test_detects_licenses_in_repetitive_text_with_bounded_memory(index):
    repeated_text = "copies of the software and " * 4_000
    tracemalloc.start()
    [matches] = index.matches(
        [f"{repeated_text} {MIT} {repeated_text} {MIT} {repeated_text}"]
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [match[:2] for match in matches] == [
        ("MIT", 1.0)
    ] * 2 and peak_bytes < 20 << 20


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License"
    edge_cases = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, notice),
        (3, notice),
        (4, f"{generate_text(5, 200_000)} {notice}"),
    ]
    rows = licenses.scan_licenses(
        make_df(spark, edge_cases, clashing=["licenses"])
    ).collect()
    assert [(row.doc_id, len(row.licenses)) for row in rows] == [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
    ]
    assert licenses.scan_licenses(make_df(spark, [])).isEmpty()
    assert licenses.TemplateIndex([("empty", "")], 0.8, 24).matches([notice]) == [[]]
