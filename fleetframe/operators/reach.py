"""Approximate distinct container and host counts per image repository, using mergeable HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.image_names import strip_tag
from fleetframe.functions.times import to_utc_date

# 2^13 registers give a standard error of about 1.2%.
SKETCH_BITS = 13


def build_daily_summaries(listings: DataFrame) -> DataFrame:
    """Aggregate record counts and distinct container and host sketches per repository and day.

    ``listings`` holds the valid records of deduplicated container lists.
    """
    return listings.groupBy(
        strip_tag(F.col("image")).alias("repository"), to_utc_date("ts").alias("day")
    ).agg(
        F.count("*").alias("sightings"),
        F.hll_sketch_agg(F.xxhash64("host", "container_id"), SKETCH_BITS).alias(
            "container_sketch"
        ),
        F.hll_sketch_agg(F.xxhash64("host"), SKETCH_BITS).alias("host_sketch"),
    )


def between(summaries: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Estimate each repository's reach over an inclusive date range, using only the daily summaries."""
    return _merge_summaries(
        summaries.filter(F.col("day").between(start_date, end_date)), "repository"
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate each repository's reach per day and across all days (period ``all``)."""
    periods = F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    return _merge_summaries(
        summaries.withColumn("period", periods), "repository", "period"
    )


def _merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("sightings").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("container_sketch")).alias("containers"),
        F.hll_sketch_estimate(F.hll_union_agg("host_sketch")).alias("hosts"),
    )
