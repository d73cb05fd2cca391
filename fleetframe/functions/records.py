"""Schemas, validation rules and field readers for the engine API's JSON documents.

Each document type has a schema, additional validation rules, and the typed fields extracted from a
document that satisfies both. Missing or null optional fields default to empty, false or 0, except for
strings and arrays where null has a distinct meaning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from fleetframe.functions import image_names, ports, settings
from fleetframe.functions.arrays import build_struct
from fleetframe.functions.reasons import Check
from fleetframe.functions.strict_json import (
    VARIANT,
    FLAG,
    INT,
    LONG,
    TEXT,
    TEXT_MAP,
    TEXT_ARRAY,
    JsonPath,
    any_true,
    shape,
)
from fleetframe.functions.times import from_epoch_seconds, parse_timestamp

# Mappings from output field names to source JSON keys.
STREAM_FLAGS = {
    "attach_stdin": "AttachStdin",
    "attach_stdout": "AttachStdout",
    "attach_stderr": "AttachStderr",
    "tty": "Tty",
    "open_stdin": "OpenStdin",
    "stdin_once": "StdinOnce",
}
HOST_FLAGS = {
    "publish_all_ports": "PublishAllPorts",
    "read_only_rootfs": "ReadonlyRootfs",
    "privileged": "Privileged",
}
LIMITS = {
    "memory": "Memory",
    "memory_swap": "MemorySwap",
    "memory_reservation": "MemoryReservation",
    "cpu_shares": "CpuShares",
}
DEVICE_FIELDS = {
    "path_on_host": "PathOnHost",
    "path_in_container": "PathInContainer",
    "cgroup_permissions": "CgroupPermissions",
}

_KEY_SET_SCHEMA = MapType(TEXT, VARIANT)
_FLAG_MAP_SCHEMA = MapType(TEXT, FLAG)
_DEVICES_SCHEMA = ArrayType(VARIANT)

_CONTAINER_SCHEMA = shape(
    required={
        "Id": TEXT,
        "Command": TEXT,
        "Created": LONG,
        "Image": TEXT,
        "Status": TEXT,
    },
    optional={"Names": TEXT_ARRAY, "Labels": TEXT_MAP, "Ports": ports.PORT_ROWS_SCHEMA},
)
_IMAGE_SCHEMA = shape(
    required={
        "Id": TEXT,
        "ParentId": TEXT,
        "Created": LONG,
        "Size": LONG,
        "VirtualSize": LONG,
    },
    optional={"RepoTags": TEXT_ARRAY, "Labels": TEXT_MAP},
)
_CREATE_RESPONSE_SCHEMA = shape(
    required={"Id": TEXT}, optional={"Warnings": TEXT_ARRAY}
)
_CONFIG_SCHEMA = shape(
    required={"Image": TEXT},
    optional={
        **dict.fromkeys(("Entrypoint", "Cmd", "Env"), TEXT_ARRAY),
        **dict.fromkeys(("WorkingDir", "User", "Hostname", "Domainname"), TEXT),
        **dict.fromkeys((*STREAM_FLAGS.values(), "NetworkDisabled"), FLAG),
        "ExposedPorts": _KEY_SET_SCHEMA,
        "Volumes": _KEY_SET_SCHEMA,
        "Labels": TEXT_MAP,
    },
)
_HOST_CONFIG_SCHEMA = shape(
    optional={
        **dict.fromkeys(
            ("Links", "Binds", "VolumesFrom", "Dns", "DnsSearch", "CapAdd", "CapDrop"),
            TEXT_ARRAY,
        ),
        **dict.fromkeys(("NetworkMode", "CpusetCpus"), TEXT),
        **dict.fromkeys(HOST_FLAGS.values(), FLAG),
        **dict.fromkeys(LIMITS.values(), LONG),
        "PortBindings": ports.PORT_KEYS_SCHEMA,
        "Devices": _DEVICES_SCHEMA,
        "RestartPolicy": shape(
            required={"Name": TEXT}, optional={"MaximumRetryCount": VARIANT}
        ),
    }
)
_STATE_SCHEMA = shape(
    required={
        **dict.fromkeys(("Running", "Paused", "Restarting"), FLAG),
        **dict.fromkeys(("Pid", "ExitCode"), INT),
        **dict.fromkeys(("StartedAt", "FinishedAt"), TEXT),
    }
)
_NETWORK_SCHEMA = shape(
    required={"IPAddress": TEXT, "IPPrefixLen": INT, "Gateway": TEXT, "Bridge": TEXT},
    optional={"Ports": ports.PORT_KEYS_SCHEMA},
)
_NODE_SCHEMA = shape(
    required={
        "ID": TEXT,
        "Name": TEXT,
        "Addr": TEXT,
        "IP": TEXT,
        "Memory": LONG,
        "Cpus": LONG,
    },
    optional={"Labels": TEXT_MAP},
)
_INSPECTION_SCHEMA = shape(
    required={
        **dict.fromkeys(("Id", "Name", "Created", "Path", "Image"), TEXT),
        **dict.fromkeys(("ResolvConfPath", "HostnamePath", "HostsPath"), TEXT),
        "Args": TEXT_ARRAY,
        "Config": _CONFIG_SCHEMA,
        "HostConfig": _HOST_CONFIG_SCHEMA,
        "State": _STATE_SCHEMA,
        "NetworkSettings": _NETWORK_SCHEMA,
    },
    optional={
        "MountLabel": TEXT,
        "ProcessLabel": TEXT,
        "Volumes": TEXT_MAP,
        "VolumesRW": _FLAG_MAP_SCHEMA,
        "Node": _NODE_SCHEMA,
    },
)
_LOGIN_SCHEMA = shape(required={"auth": TEXT})


@dataclass(frozen=True, eq=False)
class RecordSpec:
    """The schema, additional validation rules and field reader for one document type."""

    shape: StructType
    rules: Callable[[JsonPath], list[Check]]
    fields: Callable[[JsonPath], dict[str, Column]]

    def checks(self, doc: JsonPath) -> list[Check]:
        return [
            ("malformed_json", doc.is_malformed()),
            ("wrong_type", ~doc.is_object() | doc.is_mistyped(self.shape)),
            ("missing_field", doc.is_incomplete(self.shape)),
            *self.rules(doc),
        ]


def _container_checks(doc: JsonPath) -> list[Check]:
    return [
        *image_names.checks(doc["Image"].read(TEXT)),
        ("bad_timestamp", from_epoch_seconds(doc["Created"].read(LONG)).isNull()),
    ]


def _read_container_fields(doc: JsonPath) -> dict[str, Column]:
    return {
        "container_id": doc["Id"].read(TEXT),
        "command": doc["Command"].read(TEXT),
        "created": from_epoch_seconds(doc["Created"].read(LONG)),
        "image": image_names.canonical(doc["Image"].read(TEXT)),
        "names": doc["Names"].read_or_default(TEXT_ARRAY),
        "ports": ports.read_port_rows(doc["Ports"]),
        "labels": doc["Labels"].read_or_default(TEXT_MAP),
        "status": doc["Status"].read(TEXT),
    }


def _image_checks(doc: JsonPath) -> list[Check]:
    def any_tag_matches(pattern: str) -> Column:
        return F.exists(
            doc["RepoTags"].read(TEXT_ARRAY), lambda tag: tag.rlike(pattern)
        )

    return [
        *(
            (reason, any_tag_matches(pattern))
            for reason, pattern in image_names.INVALID_NAME_PATTERNS.items()
        ),
        ("bad_timestamp", from_epoch_seconds(doc["Created"].read(LONG)).isNull()),
    ]


def _read_image_fields(doc: JsonPath) -> dict[str, Column]:
    return {
        "image_id": doc["Id"].read(TEXT),
        "parent_id": doc["ParentId"].read(TEXT),
        "created": from_epoch_seconds(doc["Created"].read(LONG)),
        "size": doc["Size"].read(LONG),
        "virtual_size": doc["VirtualSize"].read(LONG),
        "labels": doc["Labels"].read_or_default(TEXT_MAP),
        "repo_tags": F.transform(
            doc["RepoTags"].read_or_default(TEXT_ARRAY), image_names.canonical
        ),
    }


def _read_create_response_fields(doc: JsonPath) -> dict[str, Column]:
    return {
        "container_id": doc["Id"].read(TEXT),
        "warnings": doc["Warnings"].read_or_default(TEXT_ARRAY),
    }


def _config_checks(doc: JsonPath) -> list[Check]:
    return [
        (
            "wrong_type",
            ~doc["Domainname"].is_present() & doc["DomainName"].is_mistyped(TEXT),
        ),
        *image_names.checks(doc["Image"].read(TEXT)),
        ("bad_port", ports.has_invalid_port_key(doc["ExposedPorts"])),
    ]


def _read_config_fields(doc: JsonPath) -> dict[str, Column]:
    config = build_struct(
        image=image_names.canonical(doc["Image"].read(TEXT)),
        entry_point=doc["Entrypoint"].read(TEXT_ARRAY),
        command=doc["Cmd"].read_or_default(TEXT_ARRAY),
        env=doc["Env"].read_or_default(TEXT_ARRAY),
        exposed_ports=ports.read_port_set(doc["ExposedPorts"]),
        volumes=F.sort_array(
            F.map_keys(doc["Volumes"].read_or_default(_KEY_SET_SCHEMA))
        ),
        working_dir=doc["WorkingDir"].read(TEXT),
        user_name=doc["User"].read(TEXT),
        hostname=doc["Hostname"].read(TEXT),
        domain_name=F.coalesce(
            doc["Domainname"].read(TEXT), doc["DomainName"].read(TEXT)
        ),
        streams=build_struct(
            **{
                name: doc[key].read_or_default(FLAG)
                for name, key in STREAM_FLAGS.items()
            }
        ),
        labels=doc["Labels"].read_or_default(TEXT_MAP),
        network_disabled=doc["NetworkDisabled"].read_or_default(FLAG),
    )
    return {"config": config}


def _host_config_checks(doc: JsonPath) -> list[Check]:
    def get_device_fields(device: JsonPath) -> list[JsonPath]:
        return [device.either_case(key) for key in DEVICE_FIELDS.values()]

    def has_wrong_type(device: JsonPath) -> Column:
        return ~device.is_object() | any_true(
            field.is_mistyped(TEXT) for field in get_device_fields(device)
        )

    def has_missing_field(device: JsonPath) -> Column:
        return any_true(
            field.read(TEXT).isNull() for field in get_device_fields(device)
        )

    policy = _read_restart_policy(doc)
    max_retries = doc["RestartPolicy"]["MaximumRetryCount"]
    return [
        ("wrong_type", doc["Devices"].any_element(has_wrong_type)),
        ("wrong_type", (policy == "on_failure") & max_retries.is_mistyped(INT)),
        ("missing_field", doc["Devices"].any_element(has_missing_field)),
        ("missing_field", (policy == "on_failure") & max_retries.read(INT).isNull()),
        ("bad_port", ports.has_invalid_port(doc["PortBindings"])),
        ("bad_bind", ~F.forall(doc["Binds"].read(TEXT_ARRAY), settings.is_bind)),
        ("bad_link", ~F.forall(doc["Links"].read(TEXT_ARRAY), settings.is_link)),
        ("bad_restart_policy", policy.isNull()),
    ]


def _read_host_config_fields(doc: JsonPath) -> dict[str, Column]:
    def parse_device(element: Column) -> Column:
        return build_struct(
            **{
                name: JsonPath(element).either_case(key).read(TEXT)
                for name, key in DEVICE_FIELDS.items()
            }
        )

    policy = _read_restart_policy(doc)
    max_retries = doc["RestartPolicy"]["MaximumRetryCount"].read(INT)
    host_config = build_struct(
        port_bindings=ports.read_port_map(doc["PortBindings"]),
        links=F.transform(
            doc["Links"].read_or_default(TEXT_ARRAY), settings.parse_link
        ),
        binds=F.transform(
            doc["Binds"].read_or_default(TEXT_ARRAY), settings.parse_bind
        ),
        volumes_from=doc["VolumesFrom"].read_or_default(TEXT_ARRAY),
        devices=F.transform(
            doc["Devices"].read_or_default(_DEVICES_SCHEMA), parse_device
        ),
        dns=doc["Dns"].read_or_default(TEXT_ARRAY),
        dns_search=doc["DnsSearch"].read_or_default(TEXT_ARRAY),
        network_mode=F.nullif(doc["NetworkMode"].read(TEXT), F.lit("")),
        **{name: doc[key].read_or_default(FLAG) for name, key in HOST_FLAGS.items()},
        capabilities=build_struct(
            add=doc["CapAdd"].read_or_default(TEXT_ARRAY),
            drop=doc["CapDrop"].read_or_default(TEXT_ARRAY),
        ),
        limits=build_struct(
            **{name: doc[key].read_or_default(LONG) for name, key in LIMITS.items()},
            cpuset=doc["CpusetCpus"].read(TEXT),
        ),
        restart_policy=build_struct(
            kind=policy, max_retries=F.when(policy == "on_failure", max_retries)
        ),
    )
    return {"host_config": host_config}


def _inspection_checks(doc: JsonPath) -> list[Check]:
    return [
        *_config_checks(doc["Config"]),
        *_host_config_checks(doc["HostConfig"]),
        ("bad_timestamp", parse_timestamp(doc["Created"].read(TEXT)).isNull()),
        ("bad_port", ports.has_invalid_port(doc["NetworkSettings"]["Ports"])),
    ]


def _read_inspection_fields(doc: JsonPath) -> dict[str, Column]:
    state = doc["State"]
    network = doc["NetworkSettings"]
    node = doc["Node"]
    return {
        "container_id": doc["Id"].read(TEXT),
        "name": doc["Name"].read(TEXT),
        "created": parse_timestamp(doc["Created"].read(TEXT)),
        "path": doc["Path"].read(TEXT),
        "args": doc["Args"].read(TEXT_ARRAY),
        "image_id": doc["Image"].read(TEXT),
        "resolv_conf_path": doc["ResolvConfPath"].read(TEXT),
        "hostname_path": doc["HostnamePath"].read(TEXT),
        "hosts_path": doc["HostsPath"].read(TEXT),
        "mount_label": doc["MountLabel"].read(TEXT),
        "process_label": doc["ProcessLabel"].read(TEXT),
        **_read_config_fields(doc["Config"]),
        **_read_host_config_fields(doc["HostConfig"]),
        "mounts": _read_mounts(doc),
        "state": build_struct(
            running=state["Running"].read(FLAG),
            paused=state["Paused"].read(FLAG),
            restarting=state["Restarting"].read(FLAG),
            pid=state["Pid"].read(INT),
            exit_code=state["ExitCode"].read(INT),
            started_at=parse_timestamp(state["StartedAt"].read(TEXT)),
            finished_at=parse_timestamp(state["FinishedAt"].read(TEXT)),
        ),
        "network": build_struct(
            ip_address=network["IPAddress"].read(TEXT),
            ip_prefix_len=network["IPPrefixLen"].read(INT),
            gateway=network["Gateway"].read(TEXT),
            bridge=network["Bridge"].read(TEXT),
            ports=ports.read_port_map(network["Ports"]),
        ),
        "node": F.when(
            node.is_object(),
            build_struct(
                id=node["ID"].read(TEXT),
                name=node["Name"].read(TEXT),
                address=node["Addr"].read(TEXT),
                ip=node["IP"].read(TEXT),
                memory=node["Memory"].read(LONG),
                cpus=node["Cpus"].read(LONG),
                labels=node["Labels"].read_or_default(TEXT_MAP),
            ),
        ),
    }


def _login_checks(doc: JsonPath) -> list[Check]:
    return [
        ("bad_login", ~F.coalesce(_decode_credentials(doc), F.lit("")).contains(":"))
    ]


def _read_login_fields(doc: JsonPath) -> dict[str, Column]:
    """Extract only the username, so the password never appears in an output column."""
    return {"username": F.substring_index(_decode_credentials(doc), ":", 1)}


def _decode_credentials(doc: JsonPath) -> Column:
    """Decode ``auth`` to ``username:password``, or return null if it is not padded base64 of UTF-8 text."""
    auth = doc["auth"].read(TEXT)
    is_base64 = auth.rlike(r"\A[A-Za-z0-9+/]*={0,2}\z") & (F.length(auth) % 4 == 0)
    return F.when(
        is_base64,
        F.try_validate_utf8(F.try_to_binary(auth, F.lit("base64")).cast("string")),
    )


def _read_restart_policy(host_config: JsonPath) -> Column:
    return settings.restart_policy_kind(
        F.coalesce(host_config["RestartPolicy"]["Name"].read(TEXT), F.lit(""))
    )


def _read_mounts(inspection: JsonPath) -> Column:
    """Read the mounts from ``Volumes``. Each is read-only unless ``VolumesRW`` marks it writable."""

    def build_mount(container_path: Column, host_path: Column, rw: Column) -> Column:
        return build_struct(
            container_path=container_path,
            host_path=host_path,
            rw=F.coalesce(rw, F.lit(False)),
        )

    volumes = inspection["Volumes"].read_or_default(TEXT_MAP)
    mounts_by_path = F.map_zip_with(
        volumes, inspection["VolumesRW"].read_or_default(_FLAG_MAP_SCHEMA), build_mount
    )
    return F.filter(
        F.map_values(mounts_by_path), lambda mount: mount["host_path"].isNotNull()
    )


CONTAINER = RecordSpec(_CONTAINER_SCHEMA, _container_checks, _read_container_fields)
IMAGE = RecordSpec(_IMAGE_SCHEMA, _image_checks, _read_image_fields)
CREATE_RESPONSE = RecordSpec(
    _CREATE_RESPONSE_SCHEMA, lambda doc: [], _read_create_response_fields
)
CONFIG = RecordSpec(_CONFIG_SCHEMA, _config_checks, _read_config_fields)
HOST_CONFIG = RecordSpec(
    _HOST_CONFIG_SCHEMA, _host_config_checks, _read_host_config_fields
)
INSPECTION = RecordSpec(_INSPECTION_SCHEMA, _inspection_checks, _read_inspection_fields)
LOGIN = RecordSpec(_LOGIN_SCHEMA, _login_checks, _read_login_fields)
