"""Build training sequences from raw documents: filter, deduplicate, decontaminate, mask PII and pack.

Each stage takes the previous stage's output and the data directory containing the auxiliary tables
(see ``fleetframe.llm.jobs``). All stages except the last preserve the input columns. Null and empty
texts pass every filter and are packed as empty documents. An empty table produces no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm import decontamination, jobs, packing, pii, toxicity
from fleetframe.llm.frames import checkpoint_and_cleanup, temp_column_name
from fleetframe.llm.jaccard import JaccardJoin


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest-id document in each cluster of exact and near duplicates."""
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, as it is or with other values."""
    leaks = decontamination.find_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the modified texts."""
    original_hash_col = temp_column_name()
    masked_df = pii.mask_pii(
        docs.withColumn(original_hash_col, F.xxhash64("text")),
        jobs.train_pii_model(docs),
    )
    n_chars = F.when(
        F.xxhash64("text") != F.col(original_hash_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2048 token ids, each matching the source mix of the corpus."""
    return packing.assemble_sequences(jobs.tokenize_and_pack(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing to Parquet after each stage."""
    docs = jobs.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
    return docs
