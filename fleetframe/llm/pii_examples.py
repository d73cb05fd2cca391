"""Generate synthetic labelled examples of names and secrets for an unlabelled corpus.

Real PII must not be copied into a training set, so synthetic values are substituted into templates
of their typical context and inserted into passages from the corpus. The passages teach the tagger
what ordinary text looks like. The values are random, so the tagger can only learn from their shape
and context.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.frames import bounded_sample, column, text_or_empty
from fleetframe.llm.pii_patterns import Span

# Templates that introduce a person's name in English, German, French and Spanish.
_NAME_TEMPLATES = (
    *(
        f"{title} {{last}}"
        for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Mr", "Mrs", "Dr")
    ),
    *(
        f"{title} {{first}} {{last}}"
        for title in ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.")
    ),
    *(
        f"{title} {{last}}"
        for title in ("Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora")
    ),
    *(
        f"{prefix} {name}"
        for prefix in (
            "my name is",
            "Dear",
            "Name:",
            "Author:",
            "Contact",
            "Regards,",
            "Sincerely,",
            "signed by",
        )
        + ("written by", "ich heiße", "mein Name ist", "je m'appelle", "me llamo")
        for name in ("{first}", "{first} {last}")
    ),
)

# Common credential formats in configuration files, requests and messages.
_CREDENTIAL_TEMPLATES = (
    *(
        template.replace("KEY", key)
        for key in ("password", "passwd", "token", "secret", "api_key")
        for template in (
            "KEY={secret}",
            'KEY = "{secret}"',
            "KEY: {secret}",
            '"KEY": "{secret}"',
        )
    ),
    "Authorization: Bearer {secret}",
    "my password is {secret}",
    *["{access_key}"] * 4,
)

# Templates that resemble those above but contain no PII.
_HARD_NEGATIVES = (
    "Dear customer",
    "Dear Sir or Madam",
    "Contact us",
    "Contact Us",
    "my name is not listed",
    "my password is wrong",
    "Password: required",
    "the token expired",
    "written by hand",
    "size={number}",
    'version = "{number}"',
    "commit {checksum}",
    "the {place} Public Library",
    *(
        f"{word} {name}"
        for word in ("", "in", "by", "is")
        for name in ("{place}", "{place} {thing}")
    ),
    "{place} {thing} {place} {thing}",
)

_PASSAGE_CHARS = 120


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 3_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Generate ``n_examples`` training rows (text, spans) for ``pii.fit_pii``, one per sampled document passage.

    Passages are reused if the corpus has too few documents. If it is empty, the examples contain
    only the filled templates.
    """
    sample = bounded_sample(docs, column(id_col), n_examples).select(
        text_or_empty(text_col).alias("text")
    )
    start = (
        F.pmod(F.hash("text"), F.greatest(F.length("text") - _PASSAGE_CHARS, F.lit(1)))
        + 1
    )
    passages = sorted(
        row[0]
        for row in sample.select(F.substring("text", start, _PASSAGE_CHARS)).collect()
    ) or [""]
    examples = [
        _generate_example(passages[i % len(passages)], random.Random(i))
        for i in range(n_examples)
    ]
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    rows = pa.array(
        examples, pa.struct({"text": pa.string(), "spans": pa.list_(span_type)})
    )
    return docs.sparkSession.createDataFrame(pa.Table.from_struct_array(rows))


def _generate_example(passage: str, rng: random.Random) -> tuple[str, list[Span]]:
    values = _generate_placeholder_values(rng)
    templates = [
        rng.choice(
            rng.choice((_NAME_TEMPLATES, _NAME_TEMPLATES, _CREDENTIAL_TEMPLATES))
        )
    ]
    # Train the skip edges: a repeat without context can only be recognised through the mention that has a cue.
    templates += [
        field
        for field in ("{first}", "{last}", "{secret}")
        if field in templates[0] and rng.random() < 0.3
    ]
    # Drop words containing digits: they may be real secrets and must not be labelled as non-PII.
    parts = [
        [(word, None)]
        for word in passage.split()[1:-1]
        if not any(map(str.isdigit, word))
    ]
    for template in (*templates, rng.choice(_HARD_NEGATIVES)):
        parts.insert(
            rng.randint(0, len(parts)),
            [*_fill_template(template, values), (rng.choice(("", "", ",", ".")), None)],
        )
    text, spans = "", []
    for part in parts:
        for fragment, kind in part:
            if kind:
                spans.append((kind, len(text), len(text) + len(fragment)))
            text += fragment
        text += " "
    return text, spans


def _fill_template(
    template: str, values: dict[str, tuple[str, str | None]]
) -> Iterator[tuple[str, str | None]]:
    for literal, field_name, _, _ in string.Formatter().parse(template):
        yield literal, None
        if field_name:
            yield values[field_name]


def _generate_placeholder_values(
    rng: random.Random,
) -> dict[str, tuple[str, str | None]]:
    """Map each template placeholder to a random value and its PII kind, or None if it is not PII."""

    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    hex_digits = string.digits + "abcdef"
    alphabet = rng.choice(
        (hex_digits, string.ascii_letters + string.digits, string.ascii_lowercase)
    )
    return {
        "first": (random_string(string.ascii_lowercase, 3, 9).title(), "name"),
        "last": (random_string(string.ascii_lowercase, 3, 12).title(), "name"),
        "secret": (
            random_string(alphabet, 5, rng.choice((12, 48)))
            + rng.choice(string.digits),
            "secret",
        ),
        "access_key": (
            "AKIA" + random_string(string.ascii_uppercase + "234567", 16, 16),
            "secret",
        ),
        "place": (random_string(string.ascii_lowercase, 3, 12).title(), None),
        "thing": (random_string(string.ascii_lowercase, 2, 12).title(), None),
        "number": (random_string(string.digits, 1, 6), None),
        "checksum": (random_string(hex_digits, 7, 40), None),
    }
