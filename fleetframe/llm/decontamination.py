"""Detect benchmark questions in documents, including copies with different numbers, names or units.

Texts are normalised to templates: lowercase words, with a typed slot for each number, name and unit.
"Tom ran 5 km" and "Ada ran twelve miles" both become ``<name> ran <number> <unit>``. Templates are joined
on sliding-window hashes, and matches with the same offset form an alignment. An alignment is accepted
if its slot substitutions are consistent: a name that replaces Tom must replace Tom throughout.

Only built-in Spark expressions are used. Documents are scanned without a shuffle unless the benchmark
or the matches are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    column,
    checkpoint_and_cleanup,
    text_join_key,
    text_or_empty,
    temp_column_name,
)

MIN_ITEM_TOKENS = 5
MIN_WINDOW_WORDS = 2

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
dozen""".split()

# Currency, percentage, length, mass, volume, time, speed and temperature units: symbols, then nouns pluralised with "s".
_UNIT_SYMBOLS = "$ € £ ¥ % percent mm cm km ft foot feet inch inches mg kg lb lbs oz ml mph kph °".split()
_UNIT_NOUNS = """dollar cent euro pound millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard
mile gram kilogram ounce ton tonne liter litre gallon pint cup second minute hour day week month year degree""".split()
UNITS = [
    *_UNIT_SYMBOLS,
    *(noun + suffix for noun in _UNIT_NOUNS for suffix in ("", "s")),
]

# Finds exact substring matches, for validating small tables in DuckDB.
VERBATIM_LEAKS_SQL = """
SELECT doc_id, item_id FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
"""

_NAME = "<name>"
_NUMBER = "<number>"
_UNIT = "<unit>"
_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_TOKEN_PATTERN = rf"{_CAPITALISED_WORD_PATTERN}(?:\s{_CAPITALISED_WORD_PATTERN}){{0,2}}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,/][0-9]++){{0,6}}|[$€£¥%°]"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (item_id, text) that leaked into it.

    An item has leaked if consistent alignments of at least ``window_size`` tokens cover at least
    ``min_tokens`` of its tokens, or a ``min_coverage`` fraction of them. An alignment is consistent if at
    least a ``min_consistency`` fraction of its slots follow a single mapping, which is one-to-one for names.
    Output columns are the document id, ``item_id``, ``kind`` (``verbatim``, or ``reparameterised`` if slots
    changed), ``matched_tokens``, ``coverage``, ``changed_slots``, ``consistency``, and
    ``text_hash``, which distinguishes different texts with the same id.

    Matching ignores case, punctuation and whitespace, and texts are never truncated. Null and empty texts
    never match. Items with fewer than five tokens and windows with fewer than two non-slot words are
    skipped as too generic to identify a source. An item shorter than the window must match in full.
    Duplicate rows count once, null ids are treated as regular ids, and extra columns are ignored.
    """
    join_key = text_join_key(id_col, text_col).alias("key")
    texts = docs.select(join_key, text_or_empty(text_col).alias("text"))
    window_index = broadcast_if_small(
        checkpoint_and_cleanup(_build_window_index(benchmark, window_size)),
        broadcast_bytes,
    )
    alignments = broadcast_if_small(
        checkpoint_and_cleanup(_find_alignments(texts, window_index)), broadcast_bytes
    )
    consistent_alignments = _with_slot_consistency(alignments, texts).filter(
        F.col("consistency") >= min_consistency
    )
    variant_matches = consistent_alignments.groupBy("key", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias(
            "matched_tokens"
        ),
        F.max("changed_slots").alias("changed_slots"),
        F.min("consistency").alias("consistency"),
    )
    coverage = (F.col("matched_tokens") / F.col("item.n_tokens")).alias("coverage")
    metric_cols = ("matched_tokens", "coverage", "changed_slots", "consistency")
    return (
        variant_matches.filter(
            (F.col("matched_tokens") >= min_tokens) | (coverage >= min_coverage)
        )
        .groupBy("key", F.col("item.id").alias("item_id"))
        .agg(
            F.max(
                F.struct(coverage, "matched_tokens", "changed_slots", "consistency")
            ).alias("best")
        )
        .select(
            F.col("key.id").alias(id_col),
            "item_id",
            F.when(F.col("best.changed_slots") > 0, "reparameterised")
            .otherwise("verbatim")
            .alias("kind"),
            *(F.col("best")[name].alias(name) for name in metric_cols),
            F.col("key.check").alias("text_hash"),
        )
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows not listed in ``leaks``, unchanged. A clean text is kept even if it shares an id with a leak."""
    leak_key_col = temp_column_name()
    join_key = F.struct(column(id_col).alias("id"), F.col("text_hash").alias("check"))
    leak_keys = broadcast_if_small(
        checkpoint_and_cleanup(leaks.select(join_key.alias(leak_key_col)).distinct())
    )
    return docs.join(
        leak_keys, text_join_key(id_col, text_col) == F.col(leak_key_col), "left_anti"
    )


def _tokenize(text: Column) -> Column:
    """Extract words, numbers and unit symbols. Up to three consecutive capitalised words form one name token."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _template(tokens: Column) -> Column:
    def normalise_token(token: Column, lowercased: Column) -> Column:
        return (
            F.when(
                ((token >= "0") & (token < ":")) | lowercased.isin(NUMBER_WORDS),
                _NUMBER,
            )
            .when(lowercased.isin(UNITS), _UNIT)
            .when((token != lowercased) & token.rlike(r"\A\p{Lu}\p{Ll}"), _NAME)
            .otherwise(lowercased)
        )

    return F.zip_with(
        tokens, F.transform(tokens, lambda token: F.lower(token)), normalise_token
    )


def _with_template(texts: DataFrame) -> DataFrame:
    """Add ``tokens``, ``template`` and ``hashes`` columns derived from ``text``, each computed once per row."""
    return (
        texts.withColumn("tokens", _tokenize(F.col("text")))
        .withColumn("template", _template(F.col("tokens")))
        .withColumn("hashes", F.transform("template", lambda token: F.xxhash64(token)))
    )


def _window_hashes(width: Column) -> Column:
    """Hash the window starting at each token. Trailing windows are truncated, so they never match."""
    return F.transform(
        "hashes", lambda _, pos: F.xxhash64(width, F.slice("hashes", pos + 1, width))
    )


def _build_window_index(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window of each benchmark item, with the window's hash and slots.

    Names are only detected in mixed case, so a lowercased variant is also indexed to match single-case copies.
    """
    variants = benchmark.select(
        "item_id", F.explode(F.array("text", F.lower("text"))).alias("text")
    ).distinct()
    n_tokens = F.size("tokens")
    width = F.least(F.size("tokens"), F.lit(window_size))

    def get_window_slots(start: Column) -> Column:
        def get_slot(pos: Column) -> Column:
            kind = F.get("template", pos).alias("kind")
            value = F.lower(F.get("tokens", pos)).alias("value")
            return F.when(
                kind.startswith("<"), F.struct(pos.alias("place"), kind, value)
            )

        return F.array_compact(
            F.transform(F.sequence(start, start + width - 1), get_slot)
        )

    windows = F.transform(
        _window_hashes(width),
        lambda window_hash, start: F.struct(
            window_hash.alias("window"),
            start.alias("start"),
            get_window_slots(start).alias("slots"),
        ),
    )
    item = F.struct(
        F.col("item_id").alias("id"),
        F.xxhash64("text").alias("form"),
        n_tokens.alias("n_tokens"),
    )
    return (
        _with_template(variants)
        .select(item.alias("item"), width.alias("width"), F.inline(windows))
        .filter(
            F.col("item.n_tokens")
            >= F.greatest(F.col("start") + F.col("width"), F.lit(MIN_ITEM_TOKENS))
        )
        .filter(F.col("width") - F.size("slots") >= MIN_WINDOW_WORDS)
    )


def _find_alignments(texts: DataFrame, window_index: DataFrame) -> DataFrame:
    """Collect each text's ``alignments``: the benchmark item, its token offset, and the matched positions and slots."""
    widths = window_index.agg(F.collect_set("width")).first()[0]
    hashes_by_width = F.array(
        *(_window_hashes(F.lit(width)) for width in sorted(widths) or [1])
    )
    windows = (
        _with_template(texts)
        .select("key", F.explode(hashes_by_width).alias("windows"))
        .select("key", F.posexplode("windows").alias("place", "window"))
    )
    positions = F.sequence("start", F.col("start") + F.col("width") - 1)
    return (
        windows.join(window_index, "window")
        .groupBy("key", "item", (F.col("place") - F.col("start")).alias("shift"))
        .agg(
            F.array_distinct(F.flatten(F.collect_set(positions))).alias("covered"),
            F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
        )
        .groupBy("key")
        .agg(
            F.collect_list(F.struct("item", "shift", "covered", "slots")).alias(
                "alignments"
            )
        )
    )


def _with_slot_consistency(alignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per alignment, with its number of changed slots and its substitution consistency score."""

    def resolve_slots(alignment: Column) -> Column:
        def build_substitution(slot: Column) -> Column:
            new_value = F.lower(F.get("tokens", slot["place"] + alignment["shift"]))
            return F.struct(
                slot["kind"].alias("kind"),
                slot["value"].alias("old"),
                new_value.alias("new"),
            )

        return alignment.withField(
            "slots", F.transform(alignment["slots"], build_substitution)
        )

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    substitutions = F.array_distinct("slots")
    name_substitutions = F.filter(substitutions, lambda slot: slot["kind"] == _NAME)
    n_conflicts = count_duplicates(substitutions["old"]) + count_duplicates(
        name_substitutions["new"]
    )
    return (
        texts.join(alignments, "key")
        # The explode prevents the optimizer from inlining tokenization into the per-slot transform.
        .select(
            "key",
            "alignments",
            F.explode(F.array(_tokenize(F.col("text")))).alias("tokens"),
        )
        .select("key", F.inline(F.transform("alignments", resolve_slots)))
        .withColumn(
            "changed_slots",
            F.size(F.filter("slots", lambda slot: slot["old"] != slot["new"])),
        )
        .withColumn(
            "consistency", 1 - n_conflicts / F.greatest(F.size("slots"), F.lit(1))
        )
    )
