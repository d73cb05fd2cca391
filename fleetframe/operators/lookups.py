"""Bulk lookups of containers, images and registry logins, always scoped to a single host.

The lookup side is first aggregated to one row per search term. This prevents join fan-out when a term
is requested many times or matches many containers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import image_names
from fleetframe.functions.arrays import build_struct
from fleetframe.functions.text import bare, extract_hostname, short_id
from fleetframe.operators.current import explode_image_tags
from fleetframe.operators.decode import is_valid
from fleetframe.operators.ordered import OrderedGroups
from fleetframe.operators.skew import hot_join

# Used for image names that do not specify a registry.
DEFAULT_REGISTRY_URL = "https://index.hub.example/v1/"
# The ways a key can match, in order of precedence.
MATCH_LEVELS = ("id", "name", "short_id")

_MAX_TIMESTAMP_MS = (1 << 63) - 1


def resolve_containers(
    keys: DataFrame, inspections: DataFrame, carried: Sequence[str] = ("lookup_id",)
) -> DataFrame:
    """Resolve each (host, lookup_key) to a container by full id, then by name, then by short id.

    The ``carried`` columns are passed through and must uniquely identify the rows of ``keys``.
    """
    index = _build_lookup_index(
        inspections,
        F.col("container_id"),
        F.array(bare("name")),
        ["container_id", "config.image", "state.running", "network.ip_address"],
    )
    key = F.col("lookup_key")
    return _resolve_keys(keys, carried, key, bare(key), index)


def with_resolved_container(
    df: DataFrame, key: str, inspections: DataFrame, at: str | None = None
) -> DataFrame:
    """Add the ``container_id`` that each row's ``key`` resolves to on its host, and the lookup ``outcome``.

    A full id match takes precedence. Otherwise, among containers created as of ``at``, the key resolves
    to the latest with that name, or else the only one with that short id. ``outcome`` is ``found``,
    ``ambiguous`` or ``unknown``. This as-of join unions containers and keys into one timeline per term,
    so frequently reused names cause no fan-out.
    """
    level = F.col("level")
    container_id = F.col("container_id")
    lookups = df.withColumn(
        "_ms", F.unix_millis(at) if at else F.lit(_MAX_TIMESTAMP_MS)
    )
    terms = F.posexplode(
        F.array(container_id, bare("name"), short_id(container_id))
    ).alias("level", "term")
    candidates = inspections.select("host", "container_id", "created", terms).select(
        "host",
        "level",
        "term",
        container_id,
        F.when(level > 0, F.unix_millis("created")).alias("_ms"),
    )
    probes = lookups.select("host", F.col(key).alias("_key"), "_ms").dropna().distinct()
    probes = probes.select(
        "*", F.posexplode(F.array("_key", bare("_key"), "_key")).alias("level", "term")
    )
    events = probes.unionByName(candidates, allowMissingColumns=True).withColumn(
        "is_probe", container_id.isNull()
    )
    timeline = OrderedGroups.by_range(
        events, ["host", "level", "term"], ["_ms", "is_probe", "container_id", "_key"]
    )
    matches = timeline.looking_back(
        sums={"bearers": F.when(~F.col("is_probe"), 1)}, latest={"bearer": container_id}
    )
    is_unambiguous = (level != MATCH_LEVELS.index("short_id")) | (F.col("bearers") == 1)
    best_matches = (
        matches.rows.filter(F.col("is_probe") & (F.col("bearers") > 0))
        .groupBy("host", F.col("_key").alias(key), "_ms")
        .agg(
            F.min(
                F.struct(
                    level, F.when(is_unambiguous, F.col("bearer")).alias("container_id")
                )
            ).alias("_meant")
        )
    )
    match_id = F.col("_meant.container_id")
    outcome = (
        F.when(match_id.isNotNull(), "found")
        .when(F.col("_meant").isNotNull(), "ambiguous")
        .otherwise("unknown")
    )
    resolved = hot_join(lookups, best_matches, ["host", key, "_ms"], "left")
    return resolved.select(*df.columns, match_id, outcome.alias("outcome"))


def resolve_images(
    keys: DataFrame, images: DataFrame, carried: Sequence[str] = ("lookup_id",)
) -> DataFrame:
    """Resolve images like ``resolve_containers``: by full id, then by canonicalized tag, then by short id."""
    index = _build_lookup_index(
        images,
        F.col("image_id"),
        F.col("tags"),
        ["image_id", "created", "virtual_size"],
    )
    key = F.col("lookup_key")
    return _resolve_keys(keys, carried, key, image_names.try_canonicalize(key), index)


def plan_retags(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Dry-run each tag request independently against its host's images."""
    source = F.col("source_ref")
    target = F.col("target")
    index = _build_lookup_index(images, F.col("image_id"), F.col("tags"), ["image_id"])
    normalized = requests.withColumn(
        "target", image_names.try_canonicalize(F.col("target_ref"))
    )
    passthrough_cols = ["retag_id", "host", "target", "forced"]
    sources = _resolve_keys(
        normalized,
        passthrough_cols,
        source,
        image_names.try_canonicalize(source),
        index,
    )
    existing_tags = (
        explode_image_tags(images)
        .groupBy("host", F.col("image").alias("target"))
        .agg(F.count("*").alias("holders"), F.min("image_id").alias("holder"))
    )

    has_target = F.col("holder") == F.col("image_id")
    has_conflict = (F.col("holders") > 1) | ~has_target
    outcome = (
        F.when(target.isNull(), "invalid_target")
        .when(F.col("outcome") == "not_found", "image_not_found")
        .when(F.col("outcome") == "ambiguous", "ambiguous")
        .when(has_conflict & F.col("forced"), "moved")
        .when(has_conflict, "conflict")
        .when(has_target, "unchanged")
        .otherwise("tagged")
    )
    return hot_join(sources, existing_tags, ["host", "target"], "left").select(
        "retag_id",
        "image_id",
        image_names.strip_tag(target).alias("repo"),
        image_names.extract_tag(target).alias("tag"),
        outcome.alias("outcome"),
    )


def match_logins(
    df: DataFrame, logins: DataFrame, default_url: str = DEFAULT_REGISTRY_URL
) -> DataFrame:
    """Add the login that each row's canonical ``image`` would use on its ``host``.

    Uses the first entry in the host's login file that matches the registry URL exactly, falling back to
    the first with the same hostname. ``logins`` comes from ``decode.logins`` and contains no passwords.
    """
    valid_logins = logins.filter(is_valid())
    login = build_struct(
        login_url=F.col("url"), username=F.col("username"), ordinal=F.col("ordinal")
    )
    # URLs are the keys of a single JSON object, so they are unique per host.
    by_url = valid_logins.select(
        "host", F.col("url").alias("registry_url"), login.alias("exact")
    )
    by_hostname = valid_logins.groupBy(
        "host", extract_hostname("url").alias("registry_host")
    ).agg(F.min_by(login, "ordinal").alias("similar"))
    registry_url = F.coalesce(image_names.registry(F.col("image")), F.lit(default_url))
    matched_by = (
        F.when(F.col("exact").isNotNull(), "exact")
        .when(F.col("similar").isNotNull(), "hostname")
        .otherwise("none")
    )
    return (
        df.withColumns(
            {
                "registry_url": registry_url,
                "registry_host": extract_hostname(registry_url),
            }
        )
        .transform(hot_join, by_url, ["host", "registry_url"], "left")
        .transform(hot_join, by_hostname, ["host", "registry_host"], "left")
        .withColumns(
            {"matched_by": matched_by, "login": F.coalesce("exact", "similar")}
        )
        .select(*df.columns, "registry_url", "matched_by", "login.*")
    )


def _build_lookup_index(
    df: DataFrame, identifier: Column, names: Column, detail_cols: Sequence[str]
) -> DataFrame:
    """Count matches per host, match level and term, including the details when the match is unique."""
    terms = F.array(F.array(identifier), names, F.array(short_id(identifier)))
    return (
        df.select(
            "host",
            F.struct(*detail_cols).alias("details"),
            F.posexplode(terms).alias("level", "terms"),
        )
        .withColumn("term", F.explode("terms"))
        .groupBy("host", "level", "term")
        .agg(
            F.count("*").alias("matches"),
            F.when(F.count("*") == 1, F.any_value("details")).alias("details"),
        )
    )


def _resolve_keys(
    keys: DataFrame, carried: Sequence[str], key: Column, name: Column, index: DataFrame
) -> DataFrame:
    """Probe the index at every match level and keep the highest-precedence match for each key."""
    probes = keys.select(
        "*", F.posexplode(F.array(key, name, key)).alias("level", "term")
    )
    best_match = F.min_by(
        F.struct("level", "matches", "details"),
        F.when(F.col("matches") > 0, F.col("level")),
    )
    result = (
        hot_join(probes, index, ["host", "level", "term"], "left")
        .groupBy(*carried)
        .agg(best_match.alias("best"))
    )
    matches = F.zeroifnull("best.matches")
    return result.select(
        *carried,
        F.when(matches == 0, "not_found")
        .when(matches == 1, "found")
        .otherwise("ambiguous")
        .alias("outcome"),
        F.get(F.lit(list(MATCH_LEVELS)), F.col("best.level")).alias("matched_by"),
        matches.alias("matches"),
        "best.details.*",
    )
