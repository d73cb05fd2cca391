"""Field-level decoding tests using synthetic, deliberately corrupted documents."""

import copy
import json

import pytest
from pyspark.sql import functions as F

from fleetframe.functions.times import parse_timestamp
from fleetframe.operators import current, decode, export, images
from fleetframe.sources.tables import read_captures
from tests.builders import (
    make_capture,
    image,
    inspection,
    listed_container,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows
from tests.model.fleet import Fleet

CONFIG = {
    "Image": "reg.example/team/app",
    "Entrypoint": ["sh"],
    "Cmd": ["run"],
    "Env": ["A=1"],
    "ExposedPorts": {"80/tcp": {}},
    "Volumes": {"/v": {}},
    "Labels": {"k": "v"},
    **dict.fromkeys(["WorkingDir", "User", "Hostname", "DomainName"], "text"),
    **dict.fromkeys(
        [
            "AttachStdin",
            "AttachStdout",
            "AttachStderr",
            "Tty",
            "OpenStdin",
            "StdinOnce",
            "NetworkDisabled",
        ],
        True,
    ),
}
HOST_CONFIG = {
    "PortBindings": {"80/tcp": [{"HostIp": "", "HostPort": "80"}]},
    "Binds": ["/a:/b"],
    "Devices": [
        {"pathOnHost": "/a", "PathInContainer": "/b", "CgroupPermissions": "r"}
    ],
    "RestartPolicy": {"Name": "on-failure", "MaximumRetryCount": 2},
    **dict.fromkeys(
        ["Links", "VolumesFrom", "Dns", "DnsSearch", "CapAdd", "CapDrop"], ["item"]
    ),
    **dict.fromkeys(["NetworkMode", "CpusetCpus"], "text"),
    **dict.fromkeys(["PublishAllPorts", "ReadonlyRootfs", "Privileged"], True),
    **dict.fromkeys(["Memory", "MemorySwap", "MemoryReservation", "CpuShares"], 5),
}
NODE = {
    "ID": "n",
    "Name": "node",
    "Addr": "a",
    "IP": "i",
    "Memory": 1 << 40,
    "Cpus": 4,
    "Labels": {"k": "v"},
}
INSPECTION = inspection(
    "c1",
    Config=CONFIG,
    HostConfig=HOST_CONFIG,
    Node=NODE,
    Volumes={"/v": "/h"},
    VolumesRW={"/v": True},
    MountLabel="m",
    ProcessLabel="p",
)
PORT_ROW = {"PrivatePort": 80, "Type": "tcp", "PublicPort": 8080, "IP": "::"}
PROGRESS = {
    "status": "s",
    "id": "l",
    "progress": "p",
    "error": "e",
    "progressDetail": {"current": 1, "Total": 2, "start": 3},
}
BUILD_ERROR = {"error": "e", "errorDetail": {"code": 1, "message": "m"}}

ABSENT = object()
REPLACEMENTS = [
    ABSENT,
    None,
    1,
    1.5,
    2**31,
    2**63,
    "",
    "7",
    "a:b:c:d",
    True,
    [],
    [None],
    [1],
    {},
    {"k": None},
]


def generate_mutations(document):
    """Yield one mutated copy of the document per value, at any depth, and per entry in ``REPLACEMENTS``."""
    document = json.loads(json.dumps(document))

    def iter_paths(value):
        children = (
            value.items()
            if isinstance(value, dict)
            else enumerate(value) if isinstance(value, list) else ()
        )
        for key, child in children:
            yield (key,)
            yield from ((key, *subpath) for subpath in iter_paths(child))

    for *parent_keys, key in iter_paths(document):
        for replacement in REPLACEMENTS:
            node = mutated_doc = copy.deepcopy(document)
            for parent_key in parent_keys:
                node = node[parent_key]
            if replacement is ABSENT:
                del node[key]
            else:
                node[key] = replacement
            yield mutated_doc


@pytest.fixture(scope="module")
def mutated(tmp_path_factory):
    bodies = {
        "container_inspect": INSPECTION,
        "container_list": [
            listed_container("c1", Names=["/n"], Labels={"k": "v"}, Ports=[PORT_ROW])
        ],
        "image_list": [image("i1", "i0", ["app", "b:1"], Labels={"k": "v"})],
        "container_create": {"Id": "c1", "Warnings": ["w"]},
        "image_pull": PROGRESS,
        "image_build": BUILD_ERROR,
        "image_remove": [{"Untagged": "app", "Deleted": "i1"}],
    }
    captures = [
        make_capture(op, f"{op}{n}", mutation)
        for op, body in bodies.items()
        for n, mutation in enumerate(generate_mutations(body))
    ]
    config_pairs = [(config, HOST_CONFIG) for config in generate_mutations(CONFIG)] + [
        (CONFIG, host_config) for host_config in generate_mutations(HOST_CONFIG)
    ]
    specs = [
        {
            "spec_id": n,
            "rollout": "r",
            "host": "h",
            "config": json.dumps(config),
            "host_config": json.dumps(host_config),
        }
        for n, (config, host_config) in enumerate(config_pairs)
    ]
    return Fleet(
        write_data_dir(
            tmp_path_factory.mktemp("mutated"), captures=captures, container_specs=specs
        )
    )


def test_image_name_normalization(spark):
    valid = {
        "reg.example:5000/team/app:v1": ("reg.example:5000", "team", "app", "v1"),
        "reg:5000/app:v1": ("reg:5000", None, "app", "v1"),
        "localhost/app": ("localhost", None, "app", "latest"),
        "localhosts/app": (None, "localhosts", "app", "latest"),
        "reg.example/a/b/c": ("reg.example", "a", "b/c", "latest"),
        "localhost:5000": (None, None, "localhost", "5000"),
        "<none>:<none>": (None, None, "<none>", "<none>"),
        "My_App!": (None, None, "My_App!", "latest"),
        "app@sha256:ab12": (None, None, "app@sha256", "ab12"),
        "a\n": (None, None, "a\n", "latest"),
        "a" + "🚢" * 254: (None, None, "a" + "🚢" * 254, "latest"),
        "a:" + "t" * 129: (None, None, "a", "t" * 129),
    }
    invalid = {
        "missing_field": [None],
        "invalid_registry": ["a/b/c", "//"],
        "invalid_namespace": ["/app", "%%/app", "n" * 256 + "/app", "r.example//app"],
        "invalid_repository": ["", "APP", "r" * 256, "team/"],
        "invalid_tag": [
            "app:",
            "app:.x",
            "app:v1\n",
            "app:é",
            "a:" + "t" * 130,
            "a:b:c",
        ],
    }
    expected = [(name, *parts, None) for name, parts in valid.items()]
    expected += [
        (name, None, None, None, None, reason)
        for reason, names in invalid.items()
        for name in names
    ]
    input_df = spark.createDataFrame(
        [(row[0], row[0]) for row in expected], "given string, name string"
    )
    normalized_df = images.normalize_names(input_df, "name")
    assert_same_rows(
        collect_rows(normalized_df.drop("image", "name_without_tag")), expected
    )

    renormalized_df = images.normalize_names(
        normalized_df.select(
            F.col("image").alias("once"), F.col("image").alias("name")
        ).dropna(),
        "name",
    )
    assert all(row.once == row.image for row in renormalized_df.collect())


def test_timestamp_parsing(spark):
    equivalent_timestamps = [
        "2025-03-04T10:00:00.123987654Z",
        "20250304T100000.123Z",
        "2025-03-04T15:30:00.1239+05:30",
        "20250304T060000.123-0400",
    ]
    invalid_timestamps = [
        "0001-01-01T00:00:00Z",
        "2025-03-04T10:00:00Z",
        "2025-03-04T10:00:00.123",
        "2025-02-30T10:00:00.1Z",
        "2025-03-04T24:00:00.1Z",
        "2025-03-04T10:00:00.1234567890Z",
        "2025-03-04T10:00:00.1Z\n",
        "20250304T10:00:00.1Z",
        "0000-01-01T00:00:00.0Z",
        "2025",
        "",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in equivalent_timestamps + invalid_timestamps], "text string"
    )
    parsed = dict(
        input_df.select("text", F.unix_micros(parse_timestamp(F.col("text")))).collect()
    )
    assert parsed == dict.fromkeys(
        equivalent_timestamps, 1741082400123000
    ) | dict.fromkeys(invalid_timestamps)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            '{"Image": 1, "Image": "app", "Labels": {"k": "old", "k": "new"}}',
            ({"k": "new"}, None),
        ),
        ('{"Image": "app", "Image": null}', (None, "missing_field")),
        (' {"Image": "app", "image": 5}\r\n', ({}, None)),
        ('{"Image": "app"} {}', (None, "malformed_json")),
        ('{"Image": "app"}, 0', (None, "malformed_json")),
        ('{"Image": "app"}]', (None, "malformed_json")),
        ("{'Image': 'app'}", (None, "malformed_json")),
        ('{"Image": "app", "x": NaN}', (None, "malformed_json")),
        ('"{\\"Image\\": \\"app\\"}"', (None, "wrong_type")),
    ],
)
def test_json_parsing_is_strict_and_keeps_last_duplicate_key(spark, text, expected):
    decoded_df = decode.decode_configs(
        spark.range(1).select(F.lit(text).alias("config"))
    )
    assert tuple(decoded_df.select("config.labels", "error_reason").first()) == expected


def test_inspections_round_trip_through_export_and_decode(spark, odd):
    original_df = current.inspections(read_captures(spark, odd.data_dir))
    responses_df = export.inspections(original_df).select(
        "host",
        "body",
        F.lit("container_inspect").alias("op"),
        F.lit(200).alias("http_status"),
    )
    decoded_df = decode.inspections(responses_df).drop(
        "body", "op", "http_status", "pos", "error_reason"
    )
    record_json = F.to_json(F.struct(*decoded_df.columns))
    assert_same_rows(
        collect_rows(decoded_df.select(record_json)),
        collect_rows(original_df.select(record_json)),
    )
