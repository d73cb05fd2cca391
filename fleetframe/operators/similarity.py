"""Exact set similarity join that finds hosts with similar images without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.operators.current import explode_image_tags
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import materialize

# Join keys with more rows than this are salted to spread them across tasks.
SHARD_ROWS = 1000
# Floating-point tolerance, so that rounding in the filters below can add a candidate but never drop one.
_EPSILON = 1e-9


def find_similar_hosts(
    images: DataFrame, threshold: float = 0.5, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return the host pairs whose tag sets have a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated before comparison. Tags are sorted by ascending frequency, and
    two sets can only qualify if their prefixes overlap (the prefix and position filters of Xiao et
    al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). A tag that nearly every
    host has sorts last and generates no candidates. Each candidate is then verified on the full sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    hosts = materialize(_collect_tag_sets(images))
    tag_sets = materialize(
        hosts.groupBy("set_id").agg(
            F.any_value("tags").alias("tags"), F.count("*").alias("hosts")
        )
    )

    def suffix_columns(suffix: str) -> DataFrame:
        return tag_sets.select(
            *(F.col(column).alias(f"{column}_{suffix}") for column in tag_sets.columns)
        )

    overlap = F.size(F.array_intersect("tags_a", "tags_b"))
    similar_pairs = (
        _candidates(tag_sets, threshold, shard_rows)
        .join(suffix_columns("a"), "set_id_a")
        .join(suffix_columns("b"), "set_id_b")
        .withColumn("shared_tags", overlap.cast("long"))
        .withColumn(
            "similarity",
            F.col("shared_tags")
            / (F.size("tags_a") + F.size("tags_b") - F.col("shared_tags")),
        )
        .filter(F.col("similarity") >= threshold)
        .select(
            "set_id_a", "set_id_b", "hosts_a", "hosts_b", "shared_tags", "similarity"
        )
    )
    identical_pairs = tag_sets.filter(F.col("hosts") > 1).select(
        "set_id", "set_id", "hosts", "hosts", F.size("tags").cast("long"), F.lit(1.0)
    )
    members = hosts.join(tag_sets.select("set_id", "hosts"), "set_id")
    return _expand_host_pairs(similar_pairs.union(identical_pairs), members, shard_rows)


def _collect_tag_sets(images: DataFrame) -> DataFrame:
    """Collect each host's tags, rarest first. They come from one captured list, so the array size is bounded."""
    host_tags = materialize(
        explode_image_tags(images).select("host", "image").distinct()
    )
    frequencies = host_tags.groupBy("image").agg(F.count("*").alias("holders"))
    return (
        hot_join(host_tags, frequencies, ["image"])
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "image")))["image"].alias(
                "tags"
            )
        )
        .withColumn("set_id", F.sha2(F.to_json("tags"), 256))
    )


def _candidates(tag_sets: DataFrame, threshold: float, shard_rows: int) -> DataFrame:
    """Return the set pairs (a, b) that pass the prefix and position filters, where a is at least as large as b."""

    def explode_prefixes(side: str, min_overlap_ratio: float) -> DataFrame:
        size = F.size("tags")
        prefix_length = size - F.ceil(size * min_overlap_ratio - _EPSILON) + 1
        return tag_sets.select(
            F.col("set_id").alias(f"set_id_{side}"),
            size.alias(f"size_{side}"),
            F.posexplode(F.slice("tags", 1, prefix_length.cast("int"))).alias(
                f"pos_{side}", "tag"
            ),
        )

    prefixes_a = explode_prefixes("a", threshold)
    prefixes_b = explode_prefixes("b", 2 * threshold / (1 + threshold))
    tag_counts = prefixes_b.groupBy("tag").agg(F.count("*").alias("rows"))
    probes = hot_join(prefixes_a, tag_counts, ["tag"]).withColumn(
        "shard", _explode_shards("rows", shard_rows)
    )
    index = hot_join(prefixes_b, tag_counts, ["tag"]).withColumn(
        "shard", _assign_shard("set_id_b", "rows", shard_rows)
    )

    size_a, size_b = F.col("size_a"), F.col("size_b")
    max_overlap = F.least(size_a - F.col("pos_a"), size_b - F.col("pos_b"))
    required_overlap = (size_a + size_b) * (threshold / (1 + threshold)) - _EPSILON
    is_ordered = (size_a > size_b) | (
        (size_a == size_b) & (F.col("set_id_a") > F.col("set_id_b"))
    )
    return (
        probes.join(index, ["tag", "shard"])
        .filter(is_ordered & (max_overlap >= required_overlap))
        .select("set_id_a", "set_id_b")
        .distinct()
    )


def _expand_host_pairs(
    set_pairs: DataFrame, members: DataFrame, shard_rows: int
) -> DataFrame:
    """Expand set pairs into host pairs using salted joins. The fan-out is inherent in the result."""
    for side in ("a", "b"):
        hosts = members.select(
            F.col("set_id").alias(f"set_id_{side}"),
            _assign_shard("host", "hosts", shard_rows).alias("shard"),
            F.col("host").alias(f"member_{side}"),
        )
        replicated_pairs = set_pairs.withColumn(
            "shard", _explode_shards(f"hosts_{side}", shard_rows)
        )
        set_pairs = replicated_pairs.join(hosts, [f"set_id_{side}", "shard"]).drop(
            "shard"
        )
    is_canonical_pair = (F.col("set_id_a") != F.col("set_id_b")) | (
        F.col("member_a") < F.col("member_b")
    )
    return set_pairs.filter(is_canonical_pair).select(
        F.least("member_a", "member_b").alias("host_a"),
        F.greatest("member_a", "member_b").alias("host_b"),
        "shared_tags",
        "similarity",
    )


def _assign_shard(id_column: str, count_column: str, shard_rows: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.ceil(F.col(count_column) / shard_rows))


def _explode_shards(count_column: str, shard_rows: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col(count_column) / shard_rows) - 1)
    )
