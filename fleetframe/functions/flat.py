"""Flatten decoded configs into top-level columns, for reports and tools that don't support nested types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions import ports, settings
from fleetframe.functions.arrays import true_condition_names, format_map_entries
from fleetframe.functions.records import DEVICE_FIELDS, HOST_FLAGS, LIMITS, STREAM_FLAGS


def flatten_config(col_name: str = "config") -> list[Column]:
    config = F.col(col_name)
    columns = {
        **{name: config[name] for name in ("image", "entry_point", "command", "env")},
        "exposed_ports": F.sort_array(
            F.transform(config["exposed_ports"], ports.port_text)
        ),
        **{
            name: config[name]
            for name in (
                "volumes",
                "working_dir",
                "user_name",
                "hostname",
                "domain_name",
            )
        },
        "stream_flags": _enabled_flag_names(config["streams"], STREAM_FLAGS),
        "labels": format_map_entries(config["labels"]),
        "network_disabled": config["network_disabled"],
    }
    return [value.alias(name) for name, value in columns.items()]


def flatten_host_config(col_name: str = "host_config") -> list[Column]:
    def format_device(device: Column) -> Column:
        return F.concat_ws(":", *(device[name] for name in DEVICE_FIELDS))

    host_config = F.col(col_name)
    columns = {
        "port_bindings": ports.format_port_map(host_config["port_bindings"]),
        "flags": _enabled_flag_names(host_config, HOST_FLAGS),
        "links": F.transform(host_config["links"], settings.link_text),
        "binds": F.transform(host_config["binds"], settings.bind_text),
        "volumes_from": host_config["volumes_from"],
        "devices": F.transform(host_config["devices"], format_device),
        **{name: host_config[name] for name in ("dns", "dns_search", "network_mode")},
        "cap_add": host_config["capabilities"]["add"],
        "cap_drop": host_config["capabilities"]["drop"],
        **{name: host_config["limits"][name] for name in (*LIMITS, "cpuset")},
        "restart_policy": host_config["restart_policy"]["kind"],
        "max_retries": host_config["restart_policy"]["max_retries"],
    }
    return [value.alias(name) for name, value in columns.items()]


def _enabled_flag_names(struct_col: Column, flags: dict[str, str]) -> Column:
    """Return the sorted JSON keys of the enabled flags."""
    return F.when(
        struct_col.isNotNull(),
        true_condition_names({key: struct_col[name] for name, key in flags.items()}),
    )
