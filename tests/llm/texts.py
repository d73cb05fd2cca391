"""Synthetic text and DataFrame helpers for the corpus operator tests."""

import random
import string

DOCUMENT_SCHEMA = "doc_id long, text string"


def generate_text(seed, n_words):
    """Generate ``n_words`` random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_df(spark, rows, schema=DOCUMENT_SCHEMA, clashing=()):
    """Create a multi-partition DataFrame, adding a dummy column per ``clashing`` name to test name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.selectExpr("*", *(f"'unrelated' AS `{name}`" for name in clashing))
