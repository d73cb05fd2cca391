"""Jobs that run the operators on a data directory with production settings and return summary reports.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm import (
    decontamination,
    licenses,
    packing,
    pii,
    repeats,
    sharding,
    toxicity,
)
from fleetframe.llm.crf import CrfModel
from fleetframe.llm.frames import text_or_empty
from fleetframe.llm.jaccard import JaccardJoin
from fleetframe.llm.neighbours import NeighbourIndex
from fleetframe.llm.pii_examples import generate_synthetic_examples
from fleetframe.llm.pii_patterns import PATTERN_KINDS
from fleetframe.sources.scratch import new_folder
from fleetframe.sources.tables import table_path

RECORD_OVERHEAD_BYTES = 16
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 40,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to equally weighted shards and report each one's location from the written files.

    ``grown_shard`` is the shard a document would be assigned to if one more shard were added.
    """
    sharded_docs = sharding.assign_shards(
        read(spark, data_dir, "documents"), [1] * n_shards
    )
    text_bytes = text_or_empty("text").cast("binary")
    return sharding.write_shards(
        sharded_docs, output_dir or new_folder(spark, "shards")
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("doc_id"), [1] * (n_shards + 1)).alias(
            "grown_shard"
        ),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence match count, its longest match, and all matches with coverage and span."""
    matches = F.col("licenses")
    longest_match = F.array_max(
        F.transform(
            matches,
            lambda match: F.struct(match["end"] - match["start"], match.alias("it")),
        )
    )
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        F.size(matches).cast("long").alias("n_matches"),
        longest_match["it"]["license"].alias("license"),
        longest_match["it"]["coverage"].alias("coverage"),
        matches.alias("matches"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, as it is or with other values: a row per document and item."""
    return decontamination.find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as counts per kind and as ``kind:start:end`` spans.

    ``base_sha256`` hashes only the pattern-matched spans, which do not depend on the model.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def count_by_kind(kinds: tuple[str, ...]) -> list[Column]:
        return [
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
        ]

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    docs = read(spark, data_dir, "documents")
    return pii.find_pii(docs, train_pii_model(docs)).select(
        "doc_id",
        *count_by_kind(PATTERN_KINDS),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
        *count_by_kind(pii.MODEL_KINDS),
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate class and the number of documents similar to it."""
    return (
        JaccardJoin()
        .classes(read(spark, data_dir, "documents"))
        .select("doc_id", "class_id", "n_links")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and toxic spans. Use the ``held_out`` rows for unbiased evaluation."""
    score = F.col("toxicity.score")
    return toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.col("toxicity.spans").alias("spans"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document chunk's position in a packed 2048-token sequence and a checksum of its token ids."""
    return tokenize_and_pack(read(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings and report, per document, the amount removed and a hash of the remainder."""
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_nearest_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 100, k: int = 10
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``.

    ``sampled_recall`` is the fraction of true neighbours found, measured on a sample of these queries.
    """
    vectors = read(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    index = NeighbourIndex(vectors)
    tuning = index.tune(queries, k)
    return index.search(queries, tuning.probes, k).withColumn(
        "sampled_recall", F.lit(tuning.recall)
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> CrfModel:
    """Train a toxicity tagger on the labelled documents in ``data_dir``, excluding the 20% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.fit_toxicity(
        toxicity.spans_from_labels(read(spark, data_dir, "documents"), labels)
    )


def train_pii_model(docs: DataFrame) -> CrfModel:
    """Train a tagger for names and secrets, using ordinary text from ``docs`` as negative examples."""
    return pii.fit_pii(generate_synthetic_examples(docs))


def tokenize_and_pack(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, preserving source proportions. The default tokenizer is in TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return packing.pack(packing.tokenize(docs, tokenizer_file, END_OF_DOCUMENT_ID))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
