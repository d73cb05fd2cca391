"""Serialize typed records to the JSON format of the engine's API.

Fields with defaults are always written and null fields are omitted, so decoding a serialized body
returns the original record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import ports, settings
from fleetframe.functions.arrays import build_struct, sorted_distinct
from fleetframe.functions.records import DEVICE_FIELDS, HOST_FLAGS, LIMITS, STREAM_FLAGS
from fleetframe.functions.times import ZERO_TIMESTAMP, format_iso_timestamp
from fleetframe.operators import decode
from fleetframe.operators.current import CONTAINER_KEY
from fleetframe.operators.ordered import concat_in_order
from fleetframe.schemas import RECORD_KEY


def serialize_container_lists(containers: DataFrame) -> DataFrame:
    """Serialize one container list response per host. Each came from one captured row, which bounds the group size."""

    def format_port(row: Column) -> Column:
        return build_struct(
            PrivatePort=row["port"],
            Type=row["protocol"],
            PublicPort=row["host_port"],
            IP=row["host_ip"],
        )

    element = build_struct(
        Id=F.col("container_id"),
        Command=F.col("command"),
        Created=F.unix_seconds("created"),
        Image=F.col("image"),
        Names=F.col("names"),
        Ports=F.col("port_rows"),
        Labels=F.col("labels"),
        Status=F.col("status"),
    )
    return (
        containers.withColumn(
            "port_rows", F.transform(ports.flatten_port_map("ports"), format_port)
        )
        .groupBy("host")
        .agg(
            F.count("*").alias("containers"),
            F.sum(F.size("port_rows")).alias("port_rows"),
            _collect_json_array(element, "container_id").alias("body"),
        )
    )


def serialize_image_lists(images: DataFrame) -> DataFrame:
    """Serialize one image list response per host. Each came from one captured row, which bounds the group size."""
    element = build_struct(
        Id=F.col("image_id"),
        ParentId=F.col("parent_id"),
        Created=F.unix_seconds("created"),
        RepoTags=F.col("repo_tags"),
        Labels=F.col("labels"),
        Size=F.col("size"),
        VirtualSize=F.col("virtual_size"),
    )
    return images.groupBy("host").agg(
        F.count("*").alias("images"),
        F.sum(F.size("repo_tags")).alias("repo_tags"),
        _collect_json_array(element, "image_id").alias("body"),
    )


def inspections(inspections: DataFrame) -> DataFrame:
    """Serialize each record as an inspect response."""

    def format_timestamp(ts: Column) -> Column:
        return F.coalesce(format_iso_timestamp(ts, 3), F.lit(ZERO_TIMESTAMP))

    state = F.col("state")
    network = F.col("network")
    node = F.col("node")
    body = build_struct(
        Id=F.col("container_id"),
        Name=F.col("name"),
        Created=format_timestamp(F.col("created")),
        Path=F.col("path"),
        Args=F.col("args"),
        Image=F.col("image_id"),
        ResolvConfPath=F.col("resolv_conf_path"),
        HostnamePath=F.col("hostname_path"),
        HostsPath=F.col("hosts_path"),
        MountLabel=F.col("mount_label"),
        ProcessLabel=F.col("process_label"),
        Config=build_struct(**_format_config(F.col("config"))),
        HostConfig=_format_host_config(F.col("host_config")),
        Volumes=F.map_from_arrays("mounts.container_path", "mounts.host_path"),
        VolumesRW=F.map_from_arrays("mounts.container_path", "mounts.rw"),
        State=build_struct(
            Running=state["running"],
            Paused=state["paused"],
            Restarting=state["restarting"],
            Pid=state["pid"],
            ExitCode=state["exit_code"],
            StartedAt=format_timestamp(state["started_at"]),
            FinishedAt=format_timestamp(state["finished_at"]),
        ),
        NetworkSettings=build_struct(
            IPAddress=network["ip_address"],
            IPPrefixLen=network["ip_prefix_len"],
            Gateway=network["gateway"],
            Bridge=network["bridge"],
            Ports=_format_port_map(network["ports"]),
        ),
        Node=F.when(
            node.isNotNull(),
            build_struct(
                ID=node["id"],
                Name=node["name"],
                Addr=node["address"],
                IP=node["ip"],
                Memory=node["memory"],
                Cpus=node["cpus"],
                Labels=node["labels"],
            ),
        ),
    )
    return inspections.select(
        *CONTAINER_KEY,
        F.size("mounts").cast("long").alias("mounts"),
        _to_json(body).alias("body"),
    )


def serialize_create_requests(specs: DataFrame) -> DataFrame:
    """Serialize each valid spec as a create request, with its config fields and ``HostConfig`` at the top level."""
    body = build_struct(
        **_format_config(F.col("config")),
        HostConfig=_format_host_config(F.col("host_config")),
    )
    return specs.filter(decode.is_valid()).select(
        "spec_id",
        "host",
        "container_name",
        "config.image",
        _to_json(body).alias("body"),
    )


def serialize_specs(specs: DataFrame) -> DataFrame:
    """Serialize valid specs to the input table's schema so that rewritten specs can be rolled out."""
    return specs.filter(decode.is_valid()).select(
        "spec_id",
        "rollout",
        "host",
        "container_name",
        _to_json(build_struct(**_format_config(F.col("config")))).alias("config"),
        _to_json(_format_host_config(F.col("host_config"))).alias("host_config"),
    )


def messages(transfers: DataFrame, builds: DataFrame, removals: DataFrame) -> DataFrame:
    """Serialize each message as a JSON object with only the fields for its kind. All input rows must be valid."""
    progress_detail = build_struct(
        Current=F.col("current_bytes"),
        Total=F.col("total_bytes"),
        Start=F.col("start_epoch"),
    )
    transfer = build_struct(
        Status=F.col("status"),
        Id=F.col("layer_id"),
        Progress=F.col("progress"),
        ProgressDetail=F.when(F.col("kind") == "progress", progress_detail),
        Error=F.col("error"),
    )
    build = build_struct(
        Stream=F.col("stream"),
        Error=F.col("error"),
        ErrorDetail=F.when(
            F.col("kind") == "error",
            build_struct(Code=F.col("error_code"), Message=F.col("error_message")),
        ),
    )
    removal = build_struct(Untagged=F.col("image"), Deleted=F.col("image_id"))

    def serialize(df: DataFrame, body: Column) -> DataFrame:
        return df.select(*RECORD_KEY, "op", "kind", _to_json(body).alias("body"))

    return (
        serialize(transfers, transfer)
        .union(serialize(builds, build))
        .union(serialize(removals, removal))
    )


def _to_json(value: Column) -> Column:
    return F.to_json(value, {"ignoreNullFields": "true"})


def _collect_json_array(element: Column, order_by: str) -> Column:
    return F.concat(
        F.lit("["), concat_in_order(_to_json(element), ",", F.col(order_by)), F.lit("]")
    )


def _to_map(
    items: Column,
    key_fn: Callable[[Column], Column],
    value_fn: Callable[[Column], Column],
) -> Column:
    return F.map_from_arrays(F.transform(items, key_fn), F.transform(items, value_fn))


def _key_set(keys: Column) -> Column:
    """Encode a set as an object that maps each member to ``{}``."""
    return _to_map(sorted_distinct(keys), lambda key: key, lambda key: F.create_map())


def _format_port_map(port_map: Column) -> Column:
    def format_binding(binding: Column) -> Column:
        return build_struct(
            HostIp=binding["host_ip"], HostPort=binding["host_port"].cast("string")
        )

    return _to_map(
        port_map,
        ports.port_text,
        lambda port: F.transform(port["bindings"], format_binding),
    )


def _format_config(config: Column) -> dict[str, Column]:
    return {
        "Image": config["image"],
        "Entrypoint": config["entry_point"],
        "Cmd": config["command"],
        "Env": config["env"],
        "ExposedPorts": _key_set(F.transform(config["exposed_ports"], ports.port_text)),
        "Volumes": _key_set(config["volumes"]),
        "WorkingDir": config["working_dir"],
        "User": config["user_name"],
        "Hostname": config["hostname"],
        "Domainname": config["domain_name"],
        **{key: config["streams"][name] for name, key in STREAM_FLAGS.items()},
        "Labels": config["labels"],
        "NetworkDisabled": config["network_disabled"],
    }


def _format_host_config(host_config: Column) -> Column:
    def format_device(device: Column) -> Column:
        return build_struct(
            **{key: device[name] for name, key in DEVICE_FIELDS.items()}
        )

    policy = host_config["restart_policy"]
    return build_struct(
        PortBindings=_format_port_map(host_config["port_bindings"]),
        Links=F.transform(host_config["links"], settings.link_text),
        Binds=F.transform(host_config["binds"], settings.bind_text),
        VolumesFrom=host_config["volumes_from"],
        Devices=F.transform(host_config["devices"], format_device),
        Dns=host_config["dns"],
        DnsSearch=host_config["dns_search"],
        NetworkMode=host_config["network_mode"],
        **{key: host_config[name] for name, key in HOST_FLAGS.items()},
        CapAdd=host_config["capabilities"]["add"],
        CapDrop=host_config["capabilities"]["drop"],
        **{key: host_config["limits"][name] for name, key in LIMITS.items()},
        CpusetCpus=host_config["limits"]["cpuset"],
        RestartPolicy=build_struct(
            Name=settings.restart_policy_name(policy["kind"]),
            MaximumRetryCount=policy["max_retries"],
        ),
    )
