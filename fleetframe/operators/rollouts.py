"""Plan rollouts of container specs and detect drift from the current containers.

``specs`` comes from ``decode.specs``; the other tables come from ``operators.current``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import ports, settings
from fleetframe.functions.arrays import (
    build_struct,
    true_condition_names,
    sorted_distinct,
)
from fleetframe.functions.text import bare
from fleetframe.operators.current import explode_image_tags, get_latest_by_name
from fleetframe.operators.decode import is_valid
from fleetframe.operators.lookups import DEFAULT_REGISTRY_URL, match_logins
from fleetframe.operators.skew import hot_join
from fleetframe.sources.scratch import materialize

_HOST_PORT_KEY = ("host", "protocol", "host_port")


def find_missing_images(specs: DataFrame, images: DataFrame) -> DataFrame:
    """Return the (host, image) pairs that must be pulled, with the number of other hosts that have the image."""
    available = materialize(_get_available_images(images))
    host_counts = available.groupBy("image").agg(F.count("*").alias("hosts_holding"))
    required = (
        specs.filter(is_valid())
        .groupBy("host", "config.image")
        .agg(F.count("*").alias("specs"), F.count_distinct("rollout").alias("rollouts"))
    )
    return (
        required.join(available, ["host", "image"], "left_anti")
        .transform(hot_join, host_counts, ["image"], "left")
        .select(*required.columns, F.zeroifnull("hosts_holding").alias("hosts_holding"))
    )


def plan_rollout(
    specs: DataFrame,
    images: DataFrame,
    logins: DataFrame,
    default_url: str = DEFAULT_REGISTRY_URL,
) -> DataFrame:
    """Assign each spec an action: ``run``, ``pull_then_run`` with the login to use, or ``rejected`` with a reason."""
    desired = specs.select(
        "spec_id",
        "rollout",
        "host",
        F.when(is_valid(), F.col("config.image")).alias("image"),
        "error_reason",
    )
    joined = hot_join(
        desired,
        _get_available_images(images).withColumn("held", F.lit(True)),
        ["host", "image"],
        "left",
    )
    action = (
        F.when(~is_valid(), "rejected")
        .when(F.col("held"), "run")
        .otherwise("pull_then_run")
    )
    return match_logins(joined, logins, default_url).select(
        "spec_id",
        "rollout",
        "host",
        action.alias("action"),
        "image",
        *(
            F.when(action == "pull_then_run", F.col(name)).alias(name)
            for name in ("login_url", "username")
        ),
        "error_reason",
    )


def get_required_pulls(plan: DataFrame) -> DataFrame:
    """Return the distinct image pulls required by a plan."""
    return (
        plan.filter(F.col("action") == "pull_then_run")
        .select("host", "image", "login_url", "username")
        .distinct()
    )


def get_requested_ports(specs: DataFrame) -> DataFrame:
    """Return the distinct host ports and IPs requested by each valid spec."""
    return _explode_bound_ports(
        specs.filter(is_valid()), "host_config.port_bindings", "spec_id", "rollout"
    )


def find_port_conflicts(requested: DataFrame, containers: DataFrame) -> DataFrame:
    """Return the requested ports that conflict with a running container or another spec in the same rollout."""
    in_use = _explode_bound_ports(containers.filter("up"), "ports", "container_id")
    conflict_counts = _count_conflicts(
        requested, in_use, _HOST_PORT_KEY, "container_id", "containers"
    )
    conflict_counts = _count_conflicts(
        conflict_counts, requested, (*_HOST_PORT_KEY, "rollout"), "spec_id", "specs"
    )
    return conflict_counts.select(
        "spec_id",
        "protocol",
        "host_port",
        "host_ip",
        "host",
        "rollout",
        "containers",
        (F.col("specs") - 1).alias("other_specs"),
    ).filter((F.col("containers") > 0) | (F.col("other_specs") > 0))


def detect_spec_drift(specs: DataFrame, inspections: DataFrame) -> DataFrame:
    """List the settings that differ between each named spec and the current container with that name."""
    fields = _normalized_settings()
    desired = specs.filter(is_valid() & F.col("container_name").isNotNull()).select(
        "spec_id",
        "host",
        bare("container_name").alias("bare_name"),
        build_struct(**fields).alias("wanted"),
    )
    actual = get_latest_by_name(inspections).select(
        "host", "bare_name", "container_id", build_struct(**fields).alias("actual")
    )
    differences = true_condition_names(
        {name: F.col("wanted")[name] != F.col("actual")[name] for name in fields}
    )
    drift_status = (
        F.when(F.col("container_id").isNull(), "absent")
        .when(F.size("differences") == 0, "in_sync")
        .otherwise("drifted")
    )
    return (
        hot_join(desired, actual, ["host", "bare_name"], "left")
        .withColumn("differences", differences)
        .select("spec_id", "container_id", drift_status.alias("verdict"), "differences")
    )


def _normalized_settings() -> dict[str, Column]:
    """Normalize each setting so that values compare equal exactly when they have the same effect."""
    env = F.transform(
        settings.effective_env("config.env"),
        lambda variable: variable.dropFields("entries"),
    )
    return {
        "binds": sorted_distinct(F.col("host_config.binds")),
        "command": F.col("config.command"),
        "env": env,
        "image": F.col("config.image"),
        "memory": F.col("host_config.limits.memory"),
        "ports": F.array_distinct(ports.format_port_map("host_config.port_bindings")),
        "privileged": F.col("host_config.privileged"),
        "restart_policy": F.col("host_config.restart_policy"),
    }


def _get_available_images(images: DataFrame) -> DataFrame:
    return explode_image_tags(images).select("host", "image").distinct()


def _explode_bound_ports(
    df: DataFrame, port_map_col: str, *owner_cols: str
) -> DataFrame:
    host_ip = F.coalesce(F.nullif("host_ip", F.lit("")), F.lit(ports.ALL_INTERFACES))
    return (
        df.select("host", *owner_cols, F.inline(ports.flatten_port_map(port_map_col)))
        .filter(F.col("host_port").isNotNull())
        .select(*_HOST_PORT_KEY, *owner_cols, host_ip.alias("host_ip"))
        .distinct()
    )


def _count_conflicts(
    requested: DataFrame,
    bindings: DataFrame,
    keys: Sequence[str],
    owner_col: str,
    name: str,
) -> DataFrame:
    """Add the number of owners with a conflicting binding to each request, aggregating to avoid a pairwise join.

    A request for all interfaces conflicts with every owner of the port. A request for one IP conflicts with
    owners bound to all interfaces, and with the remaining owners bound to that IP.
    """
    is_wildcard = F.array_contains("ips", ports.ALL_INTERFACES)
    owners = bindings.groupBy(*keys, owner_col).agg(
        F.collect_set("host_ip").alias("ips")
    )
    per_port = owners.groupBy(*keys).agg(
        F.count("*").alias("on_port"), F.count_if(is_wildcard).alias("on_all")
    )
    per_ip = (
        owners.filter(~is_wildcard)
        .select(*keys, F.explode("ips").alias("host_ip"))
        .groupBy(*keys, "host_ip")
        .agg(F.count("*").alias("on_ip"))
    )
    conflict_count = F.when(
        F.col("host_ip") == ports.ALL_INTERFACES, F.zeroifnull("on_port")
    ).otherwise(F.zeroifnull("on_all") + F.zeroifnull("on_ip"))
    return (
        requested.transform(hot_join, per_port, keys, "left")
        .transform(hot_join, per_ip, [*keys, "host_ip"], "left")
        .select(*requested.columns, conflict_count.alias(name))
    )
