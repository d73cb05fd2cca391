"""Expected output rows for the jobs that decode, rewrite and export records."""

import json

from tests.model import documents
from tests.model.documents import (
    HOST_FLAGS,
    RESOURCE_LIMITS,
    STREAM_FLAGS,
    format_key_values,
    format_ports,
    trim,
)
from tests.model.fleet import (
    RECORD_TYPES_BY_OP,
    MESSAGE_OPS,
    TRANSFER_OPS,
    Fleet,
    extend,
    group_by,
    row_key,
)

POLICY_KINDS = {"": "never", "always": "always", "on-failure": "on_failure"}


def _to_decoded_row(doc, reason, field_count, extract_fields):
    return (*(extract_fields(doc) if doc else [None] * field_count), reason)


def _get_fields(doc, *keys):
    return [(doc or {}).get(key) for key in keys]


def decode_dump(dump):
    charset = "utf-8" if dump.charset is None else dump.charset.lower()
    content = dump.content or b""
    if charset not in (
        "utf-8",
        "utf-16",
        "utf-16le",
        "utf-16be",
        "iso-8859-1",
        "us-ascii",
    ):
        return None
    if charset == "utf-16" and content[:2] not in (b"\xfe\xff", b"\xff\xfe"):
        content = b"\xfe\xff" + content
    return content.decode(charset, "replace")


def ingest_response_dumps(fleet):
    def to_captures(dump):
        status = 201 if dump.op == "container_create" else 200
        text = decode_dump(dump)
        is_line_delimited = dump.op in ("image_pull", "image_push", "image_build")
        for body in (
            text.replace("\r\n", "\n").split("\n")
            if is_line_delimited and text
            else [text]
        ):
            yield extend(
                dump,
                http_status=status,
                chunked=is_line_delimited or dump.op == "container_logs",
                body=body,
            )

    tables_by_op = {
        "container_logs": "logs",
        **{op: table for op, (_, table) in RECORD_TYPES_BY_OP.items()},
    }
    by_charset_support = group_by(
        fleet.table("response_dumps"),
        lambda dump: decode_dump(extend(dump, content=b"")) is not None,
    )
    dump_fleet = Fleet(fleet.data_dir)
    dump_fleet.rows = [
        row for dump in by_charset_support[True] for row in to_captures(dump)
    ]
    return ingest_fleet(
        dump_fleet,
        [
            (tables_by_op[dump.op], dump, False)
            for dump in by_charset_support[False]
            if dump.op in tables_by_op
        ],
    )


def ingest_fleet(fleet, undecodable_entries=()):
    entries = [
        (RECORD_TYPES_BY_OP[r.op][1], r, bool(r.doc))
        for r in fleet.records(*RECORD_TYPES_BY_OP)
    ]
    entries += [("logs", chunk, True) for chunk in fleet.chunks] + list(
        undecodable_entries
    )
    for key, group in group_by(
        entries, lambda entry: (entry[0], entry[1].ts.date())
    ).items():
        valid_count = sum(is_valid for _, _, is_valid in group)
        yield *key, valid_count, len(group) - valid_count, len(
            {record.host for _, record, _ in group}
        )


def quarantine_records(fleet):
    for r in fleet.records(*RECORD_TYPES_BY_OP):
        if r.reason:
            yield r.op, r.host, f"{r.request_id}:{r.seq}", r.pos, r.reason, r.body
    for spec in fleet.specs:
        for origin, reason in (
            ("config", spec.cfg_reason),
            ("host_config", spec.hc_reason),
        ):
            if reason:
                yield origin, spec.host, str(spec.spec_id), 0, reason, getattr(
                    spec, origin
                )
    for host, ordinal, _, _, reason in fleet.logins:
        if reason:
            yield "login", host, host, ordinal, reason, None


def ingest_containers(fleet):
    def extract_fields(c):
        return (
            *_get_fields(c, "Id", "Command", "Created", "Image", "Names"),
            format_ports(c["Ports"]),
            format_key_values(c["Labels"]),
            c["Status"],
        )

    latest_snapshots = fleet.newest_lists("container_list")
    for r in fleet.records("container_list"):
        yield *row_key(r), r.pos, r.ts, row_key(
            r
        ) in latest_snapshots, *_to_decoded_row(r.doc, r.reason, 8, extract_fields)


def ingest_inspections(fleet):
    def extract_fields(inspection):
        return (
            *_get_fields(inspection, "Id", "Name", "Created", "Path", "Args", "Image"),
            inspection["Config"]["Image"],
            inspection["MountLabel"],
            *_get_fields(
                inspection["State"],
                "Running",
                "Paused",
                "Restarting",
                "Pid",
                "ExitCode",
                "StartedAt",
                "FinishedAt",
            ),
            *_get_fields(
                inspection["NetworkSettings"],
                "IPAddress",
                "IPPrefixLen",
                "Gateway",
                "Bridge",
            ),
            format_ports(inspection["NetworkSettings"]["Ports"]),
            *_get_fields(inspection["Node"], "ID", "Name", "Memory"),
        )

    for r in fleet.records("container_inspect"):
        yield *row_key(r), r.ts, r.target, *_to_decoded_row(
            r.doc, r.reason, 23, extract_fields
        )


def ingest_images(fleet):
    def extract_fields(image):
        return (
            *_get_fields(image, "Id", "ParentId", "Created", "Size", "VirtualSize"),
            format_key_values(image["Labels"]),
            image["RepoTags"],
        )

    for r in fleet.records("image_list", "image_get"):
        yield *row_key(r), r.pos, r.op, r.ts, *_to_decoded_row(
            r.doc, r.reason, 7, extract_fields
        )


def ingest_create_responses(fleet):
    for r in fleet.records("container_create"):
        yield *row_key(r), r.ts, r.run_id, r.target, *_get_fields(
            r.doc, "Id", "Warnings"
        ), r.reason


def ingest_transfer_messages(fleet):
    for r in fleet.records(*TRANSFER_OPS):
        *fields, detail = _get_fields(
            r.doc, "kind", "Status", "Id", "Progress", "Error", "ProgressDetail"
        )
        yield *row_key(r), r.op, r.ts, *fields, *_get_fields(
            detail, "Current", "Total", "Start"
        ), r.reason


def ingest_build_messages(fleet):
    for r in fleet.records("image_build"):
        kind, stream, error, detail = _get_fields(
            r.doc, "kind", "Stream", "Error", "ErrorDetail"
        )
        yield *row_key(r), r.ts, kind, stream, stream and trim(
            stream
        ), error, *_get_fields(detail, "Code", "Message"), r.reason


def ingest_removal_messages(fleet):
    for r in fleet.records("image_remove"):
        yield *row_key(r), r.pos, r.ts, r.target, *_get_fields(
            r.doc, "kind", "Untagged", "Deleted"
        ), r.reason


def ingest_registry_logins(fleet):
    return fleet.logins


def _config_fields(c):
    return (
        *_get_fields(c, "Image", "Entrypoint", "Cmd", "Env"),
        format_ports(c["ExposedPorts"]),
        *_get_fields(c, "Volumes", "WorkingDir", "User", "Hostname", "Domainname"),
        sorted(flag for flag in STREAM_FLAGS if c[flag]),
        format_key_values(c["Labels"]),
        c["NetworkDisabled"],
    )


def _host_config_fields(h):
    return (
        format_ports(h["PortBindings"]),
        sorted(flag for flag in HOST_FLAGS if h[flag]),
        *_get_fields(h, "Links", "Binds", "VolumesFrom"),
        [":".join(device.values()) for device in h["Devices"]],
        *_get_fields(
            h,
            "Dns",
            "DnsSearch",
            "NetworkMode",
            "CapAdd",
            "CapDrop",
            *RESOURCE_LIMITS,
            "CpusetCpus",
        ),
        POLICY_KINDS[h["RestartPolicy"]["Name"]],
        h["RestartPolicy"].get("MaximumRetryCount"),
    )


def ingest_container_configs(fleet):
    return [
        (spec.spec_id, *_to_decoded_row(spec.cfg, spec.cfg_reason, 13, _config_fields))
        for spec in fleet.specs
    ]


def ingest_host_configs(fleet):
    return [
        (
            spec.spec_id,
            *_to_decoded_row(spec.hc, spec.hc_reason, 18, _host_config_fields),
        )
        for spec in fleet.specs
    ]


def _rewrite_config(config):
    changes = {}
    if config["Image"].startswith("old-reg.example:8443/"):
        changes["Image"] = "reg.corp.example/" + config["Image"].split("/", 1)[1]
    if config["Labels"].get("tier") == "batch":
        changes |= {flag: flag == "AttachStderr" for flag in STREAM_FLAGS}
        changes |= dict(
            Entrypoint=[],
            Cmd=["work", "--once"],
            Env=["OPTS=a=1"],
            ExposedPorts={(9100, "tcp"): []},
        )
        changes |= dict(
            Volumes=["/spool"],
            WorkingDir=None,
            Hostname=None,
            User="svc",
            Domainname="jobs.example",
        )
        changes |= dict(Labels={"tier": "job"}, NetworkDisabled=True)
    return bool(changes), config | changes


def _rewrite_host_config(host):
    changes = {}
    if host["Privileged"]:
        changes |= dict(
            Privileged=False,
            ReadonlyRootfs=True,
            CapAdd=["NET_ADMIN"],
            CapDrop=["ALL"],
            Devices=[],
        )
        changes |= dict(Binds=["/srv/safe:/data:ro"], VolumesFrom=[], CpusetCpus=None)
        changes |= dict.fromkeys(RESOURCE_LIMITS, 0) | {"Memory": 536870912}
    if host["NetworkMode"] == "host":
        changes |= dict(
            NetworkMode="",
            PublishAllPorts=False,
            PortBindings={(80, "tcp"): [("0.0.0.0", 8080)]},
        )
        changes |= dict(
            Links=["gate:proxy"], Dns=["192.0.2.53"], DnsSearch=["svc.example"]
        )
        changes["RestartPolicy"] = {"Name": "on-failure", "MaximumRetryCount": 3}
    return bool(changes), host | changes


def rewrite_container_configs(fleet):
    for spec in fleet.valid_specs:
        matched, config = _rewrite_config(spec.cfg)
        yield spec.spec_id, matched, *_config_fields(config)


def rewrite_host_configs(fleet):
    for spec in fleet.valid_specs:
        matched, host_config = _rewrite_host_config(spec.hc)
        yield spec.spec_id, matched, *_host_config_fields(host_config)


def migrate_specs(fleet):
    for spec in fleet.valid_specs:
        config = _rewrite_config(spec.cfg)[1]
        host_config = _rewrite_host_config(spec.hc)[1]
        yield spec.spec_id, spec.rollout, spec.host, spec.container_name, to_canonical_json(
            _config_json(config)
        ), to_canonical_json(
            _host_config_json(host_config)
        )


def to_canonical_json(value):
    """Serialize a value to JSON with sorted keys. Port rows are sorted too, since their order is unspecified."""

    def normalize(item, key=None):
        if isinstance(item, dict):
            return {k: normalize(v, k) for k, v in item.items()}
        if isinstance(item, list):
            items = [normalize(element) for element in item]
            return (
                sorted(items, key=lambda row: sorted(row.items()))
                if key == "Ports"
                else items
            )
        return item

    return json.dumps(normalize(value), sort_keys=True)


def _without_nulls(obj):
    return {key: value for key, value in obj.items() if value is not None}


def _port_map_json(ports):
    return {
        f"{private_port}/{protocol}": [
            {"HostIp": ip, "HostPort": str(public_port)} for ip, public_port in bindings
        ]
        for (private_port, protocol), bindings in ports.items()
    }


def _config_json(config):
    set_fields = {
        "ExposedPorts": format_ports(config["ExposedPorts"]),
        "Volumes": config["Volumes"],
    }
    return _without_nulls(config) | {
        key: {member: {} for member in members} for key, members in set_fields.items()
    }


def _host_config_json(host):
    return _without_nulls(host) | {"PortBindings": _port_map_json(host["PortBindings"])}


def _group_by_host(current):
    return group_by(
        (current[key] for key in sorted(current)), lambda record: record.host
    ).items()


def export_containers(fleet):
    def build_port_rows(ports):
        return [
            _without_nulls(
                {
                    "PrivatePort": private_port,
                    "Type": protocol,
                    "IP": ip,
                    "PublicPort": public_port,
                }
            )
            for (private_port, protocol), bindings in ports.items()
            for ip, public_port in bindings or [(None, None)]
        ]

    for host, records in _group_by_host(fleet.containers):
        body = [
            r.doc
            | {
                "Created": int(r.doc["Created"].timestamp()),
                "Ports": build_port_rows(r.doc["Ports"]),
            }
            for r in records
        ]
        yield host, len(body), sum(
            len(container["Ports"]) for container in body
        ), to_canonical_json(body)


def export_images(fleet):
    for host, records in _group_by_host(fleet.images):
        body = [r.doc | {"Created": int(r.doc["Created"].timestamp())} for r in records]
        yield host, len(body), sum(
            len(image["RepoTags"]) for image in body
        ), to_canonical_json(body)


def export_inspections(fleet):
    def format_timestamp(ts):
        return (
            ts.isoformat(timespec="milliseconds").replace("+00:00", "Z")
            if ts
            else "0001-01-01T00:00:00Z"
        )

    for key, record in fleet.inspections.items():
        doc = record.doc
        body = _without_nulls(doc) | {
            "Created": format_timestamp(doc["Created"]),
            "Config": _config_json(doc["Config"]),
            "HostConfig": _host_config_json(doc["HostConfig"]),
            "State": doc["State"]
            | {
                name: format_timestamp(doc["State"][name])
                for name in ("StartedAt", "FinishedAt")
            },
            "NetworkSettings": doc["NetworkSettings"]
            | {"Ports": _port_map_json(doc["NetworkSettings"]["Ports"])},
        }
        yield *key, len(doc["Volumes"]), to_canonical_json(body)


def export_messages(fleet):
    for r in fleet.valid(*MESSAGE_OPS):
        yield *row_key(r), r.pos, r.op, r.doc["kind"], to_canonical_json(
            {k: v for k, v in r.doc.items() if k != "kind"}
        )


def export_create_requests(fleet):
    for spec in fleet.valid_specs:
        body = _config_json(spec.cfg) | {"HostConfig": _host_config_json(spec.hc)}
        yield spec.spec_id, spec.host, spec.container_name, spec.cfg[
            "Image"
        ], to_canonical_json(body)


def normalize_image_refs(fleet):
    for row in fleet.table("image_refs"):
        parts, reason = documents.split_image(row.image_ref)
        image = documents.canonicalize_image(row.image_ref)
        yield row.ref_id, *(parts or [None] * 4), image, image and image.rpartition(
            ":"
        )[0], reason
