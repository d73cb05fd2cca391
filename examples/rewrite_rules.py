"""Rules for ``rewrite_container_configs``, ``rewrite_host_configs`` and ``migrate_specs`` that set every field."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetframe.functions import image_names
from fleetframe.plans.rollouts import Rule


def config_policy() -> list[Rule]:
    """Move images off the retired registry, and run batch containers as standardized one-off jobs."""
    image = F.col("config.image")
    batch_overrides = {
        "entry_point": [],
        "command": ["work", "--once"],
        "env": {"OPTS": "a=1"},
        "exposed_ports": ["9100/tcp"],
        "volumes": ["/spool"],
        "working_dir": "",
        "user_name": "svc",
        "hostname": "",
        "domain_name": "jobs.example",
        "streams": ["attach_stderr"],
        "labels": {"tier": "job"},
        "network_disabled": True,
    }
    return [
        (
            image_names.registry(image) == "old-reg.example:8443",
            {"image": image_names.replace_registry(image, "reg.corp.example")},
        ),
        (F.try_element_at("config.labels", F.lit("tier")) == "batch", batch_overrides),
    ]


def host_policy() -> list[Rule]:
    """Harden privileged containers, and put containers that use host networking behind a proxy."""
    hardened = {
        "privileged": False,
        "read_only_rootfs": True,
        "capabilities": {"add": ["NET_ADMIN"], "drop": ["ALL"]},
        "devices": [],
        "binds": ["/srv/safe:/data:ro"],
        "volumes_from": [],
        "limits": {"memory": 512 << 20},
    }
    proxied = {
        "network_mode": "",
        "publish_all_ports": False,
        "port_bindings": {"80/tcp": [("0.0.0.0", 8080)]},
        "links": ["gate:proxy"],
        "dns": ["192.0.2.53"],
        "dns_search": ["svc.example"],
        "restart_policy": ("on_failure", 3),
    }
    return [
        (F.col("host_config.privileged"), hardened),
        (F.col("host_config.network_mode") == "host", proxied),
    ]
