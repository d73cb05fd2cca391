import hashlib
import random
import re
from collections import Counter

from fleetframe.llm import jobs, repeats
from tests.llm.texts import replace_random_words, make_df, generate_text


def brute_force_remove_repeats(texts, min_length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    hashes_by_doc = [
        [
            hash(content[n : n + min_length])
            for n in range(len(content) - min_length + 1)
        ]
        for content in contents
    ]
    counts = Counter(
        window_hash for doc_hashes in hashes_by_doc for window_hash in doc_hashes
    )
    for content, doc_hashes in zip(contents, hashes_by_doc):
        removal_mask = bytearray(len(content))
        for start, window_hash in enumerate(doc_hashes):
            if counts[window_hash] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        yield [match.span() for match in re.finditer(b"\1+", removal_mask)], bytes(
            b for b, is_removed in zip(content, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, min_length, **options):
    docs_df = make_df(
        spark, rows, clashing=["kept", "removed", "key", "content", "start"]
    )
    actual = repeats.remove_repeats(docs_df, min_length, **options).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [(row.removed, row.kept) for row in actual] == list(
        brute_force_remove_repeats([row.text for row in actual], min_length)
    )


def test_sample_corpus_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, kept_bytes) in zip(
            corpus.items(), brute_force_remove_repeats(corpus.values(), 400)
        )
    ]
    assert sorted(jobs.remove_repeated_passages(spark, corpus_dir).collect()) == sorted(
        expected
    )


def test_finds_all_repeats_when_split_across_suffix_arrays(spark):
    rng = random.Random(0)
    passage = generate_text(1, 9)
    texts = [
        "".join(rng.choices("ab", k=9)) + passage + "".join(rng.choices("abc", k=9))
        for _ in range(150)
    ]
    texts += [replace_random_words(generate_text(2, 40), n, 2) for n in range(40)] + [
        generate_text(3, 30)
    ] * 100
    assert_matches_brute_force(spark, list(enumerate(texts)), 64, array_segments=12)


def test_handles_edge_case_rows(spark):
    window = generate_text(4, 200).encode("ascii", "ignore")[:400].decode()
    long_text = generate_text(5, 30_000)
    edge_cases = [
        (None, None),
        (1, ""),
        (None, f"<{window}>"),
        (2, window),
        (2, window[:399]),
    ]
    edge_cases += [(3, window[:200]), (4, window[200:]), (5, "a" * 400), (6, "b" * 401)]
    edge_cases += [
        (7, "word " * 100_000),
        (8, f"{long_text}é{long_text[70_000:70_500]}è"),
    ]
    assert_matches_brute_force(
        spark, edge_cases + [(9, generate_text(6, 100))] * 3, 400
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeats(make_df(spark, [])).isEmpty()
