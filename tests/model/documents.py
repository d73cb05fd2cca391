"""Decode JSON documents one at a time. Decoded documents keep their JSON keys."""

import base64
import binascii
import json
import re
from datetime import datetime, timedelta, timezone

REASON_PRECEDENCE = (
    "malformed_json wrong_type missing_field invalid_registry invalid_namespace invalid_repository invalid_tag "
    "bad_timestamp bad_port bad_bind bad_link bad_restart_policy bad_login unknown_message"
).split()
STREAM_FLAGS = [
    "AttachStdin",
    "AttachStdout",
    "AttachStderr",
    "Tty",
    "OpenStdin",
    "StdinOnce",
]
HOST_FLAGS = ["PublishAllPorts", "ReadonlyRootfs", "Privileged"]
RESOURCE_LIMITS = ["Memory", "MemorySwap", "MemoryReservation", "CpuShares"]
DEVICE_KEYS = ["PathOnHost", "PathInContainer", "CgroupPermissions"]
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MALFORMED = object()


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return MALFORMED


def trim(text):
    return text.strip("".join(map(chr, range(33))))


def split_image(name):
    """Parse an image name into ((registry, namespace, repository, tag), None), or (None, reason) if invalid."""
    if name is None:
        return None, "missing_field"
    segments = name.split("/", 2)
    registry = namespace = None
    if len(segments) > 1 and (
        "." in segments[0] or ":" in segments[0] or segments[0] == "localhost"
    ):
        registry = segments.pop(0)
    elif len(segments) == 3:
        return None, "invalid_registry"
    if len(segments) == 2:
        namespace = segments.pop(0)
    repository, colon, tag = segments[0].partition(":")
    tag = tag if colon else "latest"
    for part, reason in (
        (namespace, "invalid_namespace"),
        (repository, "invalid_repository"),
    ):
        if part is not None and (len(part) > 255 or not re.search("[a-z0-9]", part)):
            return None, reason
    if tag != "<none>" and not re.fullmatch(r"\w[\w.-]{0,128}", tag, re.ASCII):
        return None, "invalid_tag"
    return (registry, namespace, repository, tag), None


def canonicalize_image(name):
    parts, _ = split_image(name)
    return (
        parts
        and "/".join(part for part in parts[:3] if part is not None) + ":" + parts[3]
    )


def parse_timestamp(text):
    pattern = (
        r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d|\d{8}T\d{6})\.(\d{1,9})(Z|[+-]\d\d:?\d\d)"
    )
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    date_time, fraction, utc_offset = match.groups()
    try:
        timestamp = datetime.strptime(
            re.sub("[-:]", "", date_time) + utc_offset, "%Y%m%dT%H%M%S%z"
        )
        return (
            timestamp + timedelta(milliseconds=int(fraction.ljust(3, "0")[:3]))
        ).astimezone(timezone.utc)
    except (ValueError, OverflowError):
        return None


def is_text(value):
    return type(value) is str


def is_flag(value):
    return type(value) is bool


def is_int(value):
    return type(value) is int and -(2**31) <= value < 2**31


def is_long(value):
    return type(value) is int and -(2**63) <= value < 2**63


def is_object(value):
    return type(value) is dict


def list_of(predicate):
    return lambda value: type(value) is list and all(map(predicate, value))


def map_of(predicate):
    return lambda value: is_object(value) and all(map(predicate, value.values()))


def capitalised(obj):
    return {key[:1].upper() + key[1:]: value for key, value in obj.items()}


class RecordValidator:
    """Decodes a single record and collects all of its rejection reasons."""

    def __init__(self):
        self.reasons = set()

    def may(self, obj, key, predicate, default=None):
        if obj.get(key) is None:
            return default
        if predicate(obj[key]):
            return obj[key]
        self.reasons.add("wrong_type")
        return default

    def must(self, obj, key, predicate, default=None):
        if obj.get(key) is None:
            self.reasons.add("missing_field")
        return self.may(obj, key, predicate, default)

    def texts(self, obj, key):
        return self.may(obj, key, list_of(is_text), [])

    def labels(self, obj):
        return self.may(obj, "Labels", map_of(is_text), {})

    def image_name(self, name):
        self.reasons.add(split_image(name)[1])
        return canonicalize_image(name)

    def seconds(self, obj):
        try:
            return EPOCH + timedelta(seconds=self.must(obj, "Created", is_long, 0))
        except OverflowError:
            self.reasons.add("bad_timestamp")

    def number(self, text):
        if re.fullmatch("[0-9]+", text) and int(text) < 2**31:
            return int(text)
        self.reasons.add("bad_port")
        return 0

    def port(self, text):
        digits, _, protocol = text.partition("/")
        if protocol not in ("tcp", "udp"):
            self.reasons.add("bad_port")
        return self.number(digits), protocol

    def port_map(self, obj, key):
        ports = {}
        is_binding_list = list_of(
            lambda b: is_object(b)
            and is_text(b.get("HostIp"))
            and is_text(b.get("HostPort"))
        )
        for port_spec, entries in sorted(self.may(obj, key, is_object, {}).items()):
            bindings = (
                [(b["HostIp"], self.number(b["HostPort"])) for b in entries]
                if is_binding_list(entries)
                else []
            )
            ports.setdefault(self.port(port_spec), []).extend(bindings)
        return ports

    def container(self, obj):
        ports = {}
        for entry in self.may(obj, "Ports", list_of(is_object), []):
            port = self.must(entry, "PrivatePort", is_int), self.must(
                entry, "Type", is_text
            )
            binding = self.may(entry, "IP", is_text), self.may(
                entry, "PublicPort", is_int
            )
            if port[1] in ("tcp", "udp"):
                ports[port] = ([] if None in binding else [binding]) + ports.get(
                    port, []
                )
        return {
            **{
                key: self.must(obj, key, is_text) for key in ("Id", "Command", "Status")
            },
            "Created": self.seconds(obj),
            "Image": self.image_name(self.must(obj, "Image", is_text)),
            "Names": self.texts(obj, "Names"),
            "Labels": self.labels(obj),
            "Ports": ports,
        }

    def image(self, obj):
        return {
            **{key: self.must(obj, key, is_text) for key in ("Id", "ParentId")},
            **{key: self.must(obj, key, is_long) for key in ("Size", "VirtualSize")},
            "Created": self.seconds(obj),
            "RepoTags": [self.image_name(name) for name in self.texts(obj, "RepoTags")],
            "Labels": self.labels(obj),
        }

    def create_response(self, obj):
        return {
            "Id": self.must(obj, "Id", is_text),
            "Warnings": self.texts(obj, "Warnings"),
        }

    def config(self, obj):
        return {
            "Image": self.image_name(self.must(obj, "Image", is_text)),
            "Entrypoint": self.may(obj, "Entrypoint", list_of(is_text)),
            **{key: self.texts(obj, key) for key in ("Cmd", "Env")},
            "ExposedPorts": {
                self.port(text): []
                for text in self.may(obj, "ExposedPorts", is_object, {})
            },
            "Volumes": sorted(self.may(obj, "Volumes", is_object, {})),
            "Labels": self.labels(obj),
            **{
                key: self.may(obj, key, is_text)
                for key in ("WorkingDir", "User", "Hostname")
            },
            "Domainname": self.may(
                obj,
                "DomainName" if obj.get("Domainname") is None else "Domainname",
                is_text,
            ),
            **{
                key: self.may(obj, key, is_flag, False)
                for key in (*STREAM_FLAGS, "NetworkDisabled")
            },
        }

    def host_config(self, obj):
        binds = [text.rstrip(":") for text in self.texts(obj, "Binds")]
        links = [text.rstrip(":") for text in self.texts(obj, "Links")]
        if any(
            bind.count(":") != 1 and bind.split(":")[2:] != ["ro"] for bind in binds
        ):
            self.reasons.add("bad_bind")
        if any(link.count(":") > 1 for link in links):
            self.reasons.add("bad_link")
        raw_policy = self.may(obj, "RestartPolicy", is_object, {"Name": ""})
        policy = {"Name": self.must(raw_policy, "Name", is_text)}
        if policy["Name"] == "on-failure":
            policy["MaximumRetryCount"] = self.must(
                raw_policy, "MaximumRetryCount", is_int
            )
        elif policy["Name"] not in ("", "always"):
            self.reasons.add("bad_restart_policy")
        devices = map(capitalised, self.may(obj, "Devices", list_of(is_object), []))
        return {
            "PortBindings": self.port_map(obj, "PortBindings"),
            "Binds": binds,
            "Links": links,
            **{
                key: self.texts(obj, key)
                for key in ("VolumesFrom", "Dns", "DnsSearch", "CapAdd", "CapDrop")
            },
            "Devices": [
                {key: self.must(device, key, is_text) for key in DEVICE_KEYS}
                for device in devices
            ],
            "NetworkMode": self.may(obj, "NetworkMode", is_text) or None,
            "CpusetCpus": self.may(obj, "CpusetCpus", is_text),
            **{key: self.may(obj, key, is_flag, False) for key in HOST_FLAGS},
            **{key: self.may(obj, key, is_long, 0) for key in RESOURCE_LIMITS},
            "RestartPolicy": policy,
        }

    def inspection(self, obj):
        state, network = (
            self.must(obj, key, is_object, {}) for key in ("State", "NetworkSettings")
        )
        node = self.may(obj, "Node", is_object)
        created = parse_timestamp(self.must(obj, "Created", is_text))
        if created is None:
            self.reasons.add("bad_timestamp")
        volumes = self.may(obj, "Volumes", map_of(is_text), {})
        writable = self.may(obj, "VolumesRW", map_of(is_flag), {})
        if node is not None:
            node = {
                **{
                    key: self.must(node, key, is_text)
                    for key in ("ID", "Name", "Addr", "IP")
                },
                **{key: self.must(node, key, is_long) for key in ("Memory", "Cpus")},
                "Labels": self.labels(node),
            }
        required_keys = (
            "Id",
            "Name",
            "Path",
            "Image",
            "ResolvConfPath",
            "HostnamePath",
            "HostsPath",
        )
        return {
            **{key: self.must(obj, key, is_text) for key in required_keys},
            **{
                key: self.may(obj, key, is_text)
                for key in ("MountLabel", "ProcessLabel")
            },
            "Created": created,
            "Args": self.must(obj, "Args", list_of(is_text)),
            "Config": self.config(self.must(obj, "Config", is_object, {})),
            "HostConfig": self.host_config(self.must(obj, "HostConfig", is_object, {})),
            "Volumes": volumes,
            "VolumesRW": {path: writable.get(path, False) for path in volumes},
            "State": {
                **{
                    key: self.must(state, key, is_flag)
                    for key in ("Running", "Paused", "Restarting")
                },
                **{key: self.must(state, key, is_int) for key in ("Pid", "ExitCode")},
                **{
                    key: parse_timestamp(self.must(state, key, is_text))
                    for key in ("StartedAt", "FinishedAt")
                },
            },
            "NetworkSettings": {
                **{
                    key: self.must(network, key, is_text)
                    for key in ("IPAddress", "Gateway", "Bridge")
                },
                "IPPrefixLen": self.must(network, "IPPrefixLen", is_int),
                "Ports": self.port_map(network, "Ports"),
            },
            "Node": node,
        }

    def login(self, obj):
        try:
            credentials = base64.b64decode(
                self.must(obj, "auth", is_text, ""), validate=True
            ).decode()
        except (binascii.Error, ValueError):
            credentials = ""
        if ":" not in credentials:
            self.reasons.add("bad_login")
        return {"username": credentials.partition(":")[0]}

    def transfer(self, obj):
        obj = capitalised(obj)
        detail = (
            capitalised(obj["ProgressDetail"])
            if is_object(obj.get("ProgressDetail"))
            else {}
        )
        progress_values = {
            key: detail[key]
            for key in ("Current", "Total", "Start")
            if detail.get(key) is not None
        }
        valid_fields = {
            key: obj[key]
            for key in ("Status", "Id", "Progress", "Error")
            if is_text(obj.get(key))
        }
        if "Current" in progress_values and all(map(is_long, progress_values.values())):
            valid_fields["ProgressDetail"] = progress_values
        return self._first_kind(
            valid_fields,
            progress=["Status", "Id", "Progress", "ProgressDetail"],
            error=["Error"],
            image_status=["Status", "Id"],
            status=["Status"],
        )

    def build(self, obj):
        obj = capitalised(obj)
        detail = (
            capitalised(obj["ErrorDetail"]) if is_object(obj.get("ErrorDetail")) else {}
        )
        valid_fields = {
            key: obj[key] for key in ("Stream", "Error") if is_text(obj.get(key))
        }
        if is_text(detail.get("Message")) and (
            detail.get("Code") is None or is_int(detail["Code"])
        ):
            valid_fields["ErrorDetail"] = {
                k: detail[k] for k in ("Code", "Message") if detail.get(k) is not None
            }
        return self._first_kind(
            valid_fields, output=["Stream"], error=["Error", "ErrorDetail"]
        )

    def removal(self, obj):
        valid_fields = {
            key: obj[key] for key in ("Untagged", "Deleted") if is_text(obj.get(key))
        }
        if "Untagged" in valid_fields:
            valid_fields["Untagged"] = self.image_name(valid_fields["Untagged"])
        return self._first_kind(
            valid_fields, untagged=["Untagged"], deleted=["Deleted"]
        )

    def _first_kind(self, valid_fields, **required_keys_by_kind):
        for kind, required_keys in required_keys_by_kind.items():
            if valid_fields.keys() >= set(required_keys):
                return {
                    "kind": kind,
                    **{key: valid_fields[key] for key in required_keys},
                }
        self.reasons.add("unknown_message")


def decode(record_type, value):
    """Validate a parsed JSON value and return (document, None), or (None, highest-precedence reason) if invalid."""
    if not is_object(value):
        return None, "malformed_json" if value is MALFORMED else "wrong_type"
    validator = RecordValidator()
    document = getattr(validator, record_type)(value)
    reasons = [reason for reason in REASON_PRECEDENCE if reason in validator.reasons]
    return (None, reasons[0]) if reasons else (document, None)


def format_ports(ports):
    return sorted(
        f"{container_port}/{protocol}{suffix}"
        for (container_port, protocol), bindings in ports.items()
        for suffix in [f"={host_ip}:{host_port}" for host_ip, host_port in bindings]
        or [""]
    )


def format_key_values(mapping):
    return sorted(f"{key}={value}" for key, value in mapping.items())


def effective_env(entries):
    return {entry.partition("=")[0]: entry.partition("=")[2] for entry in entries}
