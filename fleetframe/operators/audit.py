"""Audit running containers for elevated access to their host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import ports
from fleetframe.functions.arrays import true_condition_names
from fleetframe.operators.current import CONTAINER_KEY, get_running_inspections

TEAM_LABEL = "org.example.team"
# Host IPs that bind to all interfaces.
WILDCARD_ADDRESSES = ("", ports.ALL_INTERFACES, "::")


def audit_exposure(
    inspections: DataFrame, containers: DataFrame, team_label: str = TEAM_LABEL
) -> DataFrame:
    """Return one row per running container with a security finding, including its network reachability."""

    def format_host_port(binding: Column) -> Column:
        return F.concat_ws(
            "/", binding["host_port"].cast("string"), binding["protocol"]
        )

    host_config = F.col("host_config")
    on_host_network = host_config["network_mode"].eqNullSafe("host")
    findings = true_condition_names(
        {
            "added_capability": F.size(host_config["capabilities"]["add"]) > 0,
            "device": F.size(host_config["devices"]) > 0,
            "host_network": on_host_network,
            "privileged": host_config["privileged"],
            "writable_bind": F.array_contains(host_config["binds"]["rw"], True),
        }
    )
    open_bindings = F.filter(
        ports.flatten_port_map("network.ports"),
        lambda binding: binding["host_ip"].isin(*WILDCARD_ADDRESSES),
    )
    audited = get_running_inspections(inspections, containers).select(
        *CONTAINER_KEY,
        "config.image",
        F.try_element_at("config.labels", F.lit(team_label)).alias("team"),
        findings.alias("findings"),
        F.size(F.array_distinct(F.transform(open_bindings, format_host_port)))
        .cast("long")
        .alias("open_ports"),
    )
    is_reachable = (F.col("open_ports") > 0) | F.array_contains(
        "findings", "host_network"
    )
    return audited.filter(F.size("findings") > 0).withColumn("reachable", is_reachable)
