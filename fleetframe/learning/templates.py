"""Mine log templates, such as ``upstream <*> gave no answer in <*>ms``, from raw messages.

Numbers and IDs are masked with a regex, which leaves few distinct templates. The remaining variable
tokens are inferred: a token is variable if enough templates differ only at its position. Templates
are grouped by a hash of their other tokens, which avoids pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.text import trim_ascii
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import iterate_until_converged, materialize

WILDCARD = "<*>"
# Matches hex IDs and plain or dotted numbers, except numbers that continue a word, as in ``http_500``.
_VARIABLE_TOKEN_PATTERN = (
    r"\b(?=[a-f]*+[0-9])[0-9a-f]{8,}+\b|(?<![A-Za-z_0-9])[0-9]++(?:\.[0-9]++)*+"
)


def mine_templates(messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """Aggregate (source, is_failure, host, ts, text) messages into one row per source and template.

    ``share`` is the template's fraction of its source's messages, and ``hosts`` is an approximate
    distinct count. For failures, the template identifies the cause. A token becomes a wildcard once
    it has ``min_variants`` distinct values, provided at least two literal tokens remain.
    """
    tokens = F.regexp_extract_all(
        F.regexp_replace("text", _VARIABLE_TOKEN_PATTERN, WILDCARD),
        F.lit(r"[^\x00-\x20]+"),
        0,
    )
    initial_templates = materialize(
        messages.groupBy("source", "is_failure", tokens.alias("words"))
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("host").alias("hosts"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.min(trim_ascii("text")).alias("example"),
        )
        .filter(F.size("words") > 0)
    )
    # Merging templates can reveal more variable tokens, so iterate until convergence.
    wildcard_count = F.sum(F.size("words") - F.size(F.array_remove("words", WILDCARD)))
    templates = iterate_until_converged(
        initial_templates,
        lambda df: _generalise_templates(df, min_variants),
        F.struct(F.count("*"), wildcard_count),
    )

    source_totals = templates.groupBy("source").agg(F.sum("occurrences").alias("total"))
    template = F.array_join("words", " ")
    return hot_join(templates, source_totals, ["source"]).select(
        "source",
        F.substring(F.sha2(template, 256), 1, 16).alias("template_id"),
        template.alias("template"),
        "is_failure",
        "occurrences",
        (F.col("occurrences") / F.col("total")).alias("share"),
        F.hll_sketch_estimate("hosts").alias("hosts"),
        "first_seen",
        "last_seen",
        "example",
    )


def _generalise_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Mask each template's most variable token if it has at least ``min_variants`` values, then merge duplicates."""

    def hash_token(token: Column, pos: Column) -> Column:
        return F.xxhash64(token, pos)

    template_hash = F.aggregate(
        F.transform("words", hash_token),
        F.xxhash64("source", F.size("words")),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    hashed_df = templates.withColumn("form", template_hash)
    token_positions = (
        hashed_df.withColumn("fixed_words", F.size(F.array_remove("words", WILDCARD)))
        .select("form", "fixed_words", F.posexplode("words").alias("pos", "word"))
        .withColumn(
            "rest", F.col("form").bitwiseXOR(hash_token(F.col("word"), F.col("pos")))
        )
    )

    # An existing wildcard at this position satisfies ``min_variants`` on its own.
    is_wildcard = F.col("word") == WILDCARD
    variable_positions = (
        token_positions.groupBy("rest", "pos")
        .agg(F.sum(F.when(is_wildcard, min_variants).otherwise(1)).alias("variants"))
        .filter(F.col("variants") >= min_variants)
    )
    positions_to_mask = (
        token_positions.filter(~is_wildcard & (F.col("fixed_words") > 2))
        .transform(hot_join, variable_positions, ["rest", "pos"])
        .groupBy("form")
        .agg(F.max_by("pos", F.struct("variants", "pos")).alias("choice"))
    )
    masked_tokens = F.transform(
        "words",
        lambda token, pos: F.when(pos == F.col("choice"), WILDCARD).otherwise(token),
    )
    return (
        hashed_df.join(positions_to_mask, "form", "left")
        .groupBy("source", "is_failure", masked_tokens.alias("words"))
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_union_agg("hosts").alias("hosts"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("example").alias("example"),
        )
    )
