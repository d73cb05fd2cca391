"""Build rows and data directories for tests. All hosts, ids, log lines and logins in tests are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetframe import schemas

BASE_TIME = datetime(2025, 3, 7, 23, 0, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_SUCCESS_STATUS_BY_OP = {
    "container_create": 201,
    "image_tag": 201,
    **{f"container_{verb}": 204 for verb in ("start", "stop", "restart", "remove")},
}
_STREAMING_OPS = ("container_logs", "image_pull", "image_push", "image_build")


def timestamp_at(seconds):
    return BASE_TIME + timedelta(seconds=seconds)


def make_capture(
    op, request_id, body=None, *, host="h1", seq=0, ts=BASE_TIME, **overrides
):
    """Build the final capture row of a successful response. A non-null, non-string body is serialized as JSON."""
    return {
        "host": host,
        "op": op,
        "request_id": str(request_id),
        "seq": seq,
        "ts": ts,
        "http_status": _SUCCESS_STATUS_BY_OP.get(op, 200),
        "chunked": op in _STREAMING_OPS,
        "is_last": True,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        "received_at": ts,
        **overrides,
    }


def listed_container(container_id, **overrides):
    return {
        "Id": container_id,
        "Command": "serve",
        "Created": 1741000000,
        "Image": "app",
        "Status": "Up 1 hour",
        **overrides,
    }


def image(image_id, parent_id="", tags=(), **overrides):
    return {
        "Id": image_id,
        "ParentId": parent_id,
        "Created": 1741000000,
        "Size": 10,
        "VirtualSize": 99,
        "RepoTags": list(tags),
        **overrides,
    }


def inspection(container_id, *, state=None, **overrides):
    return {
        "Id": container_id,
        "Name": f"/{container_id}",
        "Created": "2025-03-04T10:00:00.123456789Z",
        "Path": "serve",
        "Args": [],
        "Image": "i0",
        "ResolvConfPath": "/r",
        "HostnamePath": "/n",
        "HostsPath": "/h",
        "Config": {"Image": "app"},
        "HostConfig": {},
        "State": {
            "Running": True,
            "Paused": False,
            "Restarting": False,
            "Pid": 7,
            "ExitCode": 0,
            "StartedAt": "20250304T100001.5Z",
            "FinishedAt": "0001-01-01T00:00:00Z",
            **(state or {}),
        },
        "NetworkSettings": {
            "IPAddress": "10.0.0.2",
            "IPPrefixLen": 24,
            "Gateway": "10.0.0.1",
            "Bridge": "br0",
        },
        **overrides,
    }


def write_rows(path, table, rows):
    fields = (field.split() for field in schemas.TABLES[table].split(","))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
        ),
        path,
    )


def write_data_dir(folder, **tables):
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in schemas.TABLES:
        write_rows(
            f"{folder}/{name}.parquet/part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)
