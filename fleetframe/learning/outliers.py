"""Rank containers by how anomalous their ports, mounts, limits and privileges are for their image.

Each container has a set of categorical features (``traits``), such as ``cap_add:SYS_ADMIN``. The model is
each feature's frequency per image repository, smoothed with its fleet-wide frequency so that rarely used
images fall back on that prior. Estimates are leave-one-out: they exclude the container being scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import ports, settings
from fleetframe.functions.image_names import strip_tag
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.ordered import with_row_number
from fleetframe.operators.skew import hot_join

# Weight of the fleet-wide prior, as a pseudo-count of containers.
PRIOR_CONTAINERS = 2.0
# The presence or absence of a feature is reported as a finding if its likelihood is below this threshold.
RARITY_THRESHOLD = 0.1


def extract_features(inspections: DataFrame) -> DataFrame:
    """Return each container's image, repository and distinct features."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value))

    def bucketize_limit(name: str) -> Column:
        limit = host_config["limits"][name]
        log2_bucket = F.format_string("2^%d", F.floor(F.log2(limit)))
        return F.concat(
            F.lit(f"{name}:"), F.when(limit > 0, log2_bucket).otherwise("unset")
        )

    host_config = F.col("host_config")
    published_ports = F.filter(
        host_config["port_bindings"], lambda port: F.size(port["bindings"]) > 0
    )
    scalar_features = F.array(
        bucketize_limit("memory"),
        bucketize_limit("cpu_shares"),
        F.concat(F.lit("network:"), host_config["network_mode"]),
        *(
            F.when(host_config[flag], flag)
            for flag in ("privileged", "publish_all_ports", "read_only_rootfs")
        ),
    )
    features = F.concat(
        add_prefix("published", F.transform(published_ports, ports.port_text)),
        add_prefix("bind", F.transform(host_config["binds"], settings.bind_text)),
        add_prefix("mount", F.col("mounts.container_path")),
        add_prefix("cap_add", host_config["capabilities"]["add"]),
        add_prefix("cap_drop", host_config["capabilities"]["drop"]),
        add_prefix("device", host_config["devices"]["path_on_host"]),
        F.array_compact(scalar_features),
    )
    image = F.col("config.image")
    return inspections.select(
        *CONTAINER_KEY,
        image.alias("image"),
        strip_tag(image).alias("repository"),
        F.array_distinct(features).alias("traits"),
    )


def fit_frequencies(features_df: DataFrame) -> DataFrame:
    """Count containers with each feature (``holders``) and in total (``containers``), per repository and fleet-wide."""
    container_counts = features_df.groupBy("repository").agg(
        F.count("*").alias("containers")
    )
    feature_counts = (
        features_df.select("repository", F.explode("traits").alias("trait"))
        .groupBy("repository", "trait")
        .agg(F.count("*").alias("holders"))
    )
    fleet_feature_counts = feature_counts.groupBy("trait").agg(
        F.sum("holders").alias("fleet_holders")
    )
    return (
        feature_counts.transform(hot_join, container_counts, ["repository"])
        .transform(hot_join, fleet_feature_counts, ["trait"])
        .withColumn("fleet_containers", F.lit(features_df.count()))
    )


def rank_outliers(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Rank all containers, most anomalous first. ``score`` is the total surprisal of their ``findings``, in bits."""

    def estimate_likelihood(count: Column, fleet_count: Column) -> Column:
        """Return the smoothed leave-one-out probability of an outcome seen in ``count`` of a repository's containers."""
        fleet_rate = (fleet_count - 0.5) / F.col("fleet_containers")
        return (count - 1 + PRIOR_CONTAINERS * fleet_rate) / (
            F.col("containers") - 1 + PRIOR_CONTAINERS
        )

    feature_count = F.col("holders")
    fleet_feature_count = F.col("fleet_holders")
    likelihoods = model.select(
        "repository",
        "trait",
        estimate_likelihood(feature_count, fleet_feature_count).alias("likelihood"),
    )
    rare_features = likelihoods.filter(F.col("likelihood") < RARITY_THRESHOLD)
    absence_likelihood = estimate_likelihood(
        F.col("containers") - feature_count,
        F.col("fleet_containers") - fleet_feature_count,
    )
    # Nearly every container of an image has these features, so each list is about the size of one container's.
    common_features = (
        model.filter(
            (feature_count < F.col("containers"))
            & (absence_likelihood < RARITY_THRESHOLD)
        )
        .groupBy("repository")
        .agg(
            F.collect_list(
                F.struct("trait", absence_likelihood.alias("likelihood"))
            ).alias("usual")
        )
    )
    exploded_df = features_df.select(
        *CONTAINER_KEY, "repository", F.explode("traits").alias("trait")
    )
    unexpected_features = exploded_df.join(rare_features, ["repository", "trait"])
    missing_features = hot_join(features_df, common_features, ["repository"]).select(
        *CONTAINER_KEY,
        F.inline(
            F.filter("usual", lambda entry: ~F.array_contains("traits", entry["trait"]))
        ),
    )

    def to_findings(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *CONTAINER_KEY,
            "likelihood",
            F.concat_ws(" ", F.lit(prefix), "trait").alias("finding"),
        )

    findings = (
        to_findings(unexpected_features, "has")
        .union(to_findings(missing_features, "lacks"))
        .groupBy(*CONTAINER_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("likelihood", "finding"))).alias(
                "found"
            )
        )
    )
    # Sum in a deterministic order so that identical containers get identical floating-point scores.
    surprisal = F.aggregate(
        "found.likelihood", F.lit(0.0), lambda acc, likelihood: acc - F.log2(likelihood)
    )
    scored_df = features_df.join(findings, list(CONTAINER_KEY), "left").select(
        *CONTAINER_KEY,
        "image",
        F.coalesce(surprisal, F.lit(0.0)).alias("score"),
        F.coalesce("found.finding", F.array()).alias("findings"),
    )
    sortable_df = scored_df.withColumn("usualness", -F.col("score"))
    ranked_df = with_row_number(
        sortable_df, [], ["usualness", *CONTAINER_KEY], "rank", first=1
    )
    return ranked_df.select("rank", *scored_df.columns)
