"""Tests for removal plans, volumes, tag changes and log tails on one small host, with hand-computed results."""

import pytest

from fleetframe.plans import containers, images, logs
from tests.builders import (
    timestamp_at,
    make_capture,
    image,
    inspection,
    listed_container,
    write_data_dir,
)
from tests.compare import assert_same_rows, collect_rows
from tests.model import inventory
from tests.model.fleet import Fleet

IMAGES = [
    image("root", tags=["base"]),
    image("fork", "root"),
    image("lower", "fork", Size=100),
    image("upper", "lower", Size=20),
    image("leaf", "upper", ["app"], Size=3),
    image("twice", "fork", ["one", "two"]),
    image("busy", "root", ["busy"]),
    image("idle", "gone", ["idle"]),
    image("loop", "loop"),
    image("off-loop", "loop"),
]
# Removal key -> (outcome, removed tags, deleted images, freed bytes).
EXPECTED_IMAGE_REMOVALS = {
    "app": ("deleted", 1, 3, 123),
    "one": ("untagged", 1, 0, 0),
    "twice": ("several_names", 0, 0, 0),
    "busy": ("in_use", 0, 0, 0),
    "idle": ("in_use", 0, 0, 0),
    "base": ("has_children", 0, 0, 0),
    "loop": ("has_children", 0, 0, 0),
    "off-loop": ("deleted", 0, 1, 10),
    None: ("not_found", 0, 0, 0),
}
# Removal key -> (outcome, dependents, owned volumes, removed volumes).
EXPECTED_CONTAINER_REMOVALS = {
    "db": ("running", 1, 1, 0),
    "/web": ("removed", 0, 0, 0),
    "old": ("unlisted", 0, 0, 0),
    "nobody": ("not_found", 0, 0, 0),
}
REMOVAL_KEYS = [
    *(("image", key) for key in EXPECTED_IMAGE_REMOVALS),
    *(("container", key) for key in EXPECTED_CONTAINER_REMOVALS),
]


@pytest.fixture(scope="module")
def host(tmp_path_factory):
    inspections = [
        inspection(
            "db",
            Image="busy",
            Volumes={
                "/a": "/vol/own",
                "/again": "/vol/own",
                "/b": "/vol/shared",
                "/etc": "/etc",
            },
            VolumesRW={"/a": True, "/again": True},
            HostConfig={"Binds": ["/etc:/etc:ro", "/never:/mounted"], "Links": ["db"]},
        ),
        inspection(
            "web",
            Image="idle",
            Volumes={"/b": "/vol/shared"},
            HostConfig={"Links": ["db:x"], "VolumesFrom": ["db"]},
        ),
        inspection(
            "old",
            Image="leaf",
            Volumes={"/c": "/vol/left"},
            HostConfig={"Links": ["db"]},
        ),
    ]
    initial_images = [
        image("root", tags=["base"]),
        image("v1", tags=["app:latest", "retired"]),
        *IMAGES[5:7],
    ]
    captures = [
        make_capture("image_list", "first", initial_images),
        make_capture(
            "image_list",
            "unsound",
            [{"Id": "incomplete"}, IMAGES[4], IMAGES[7]],
            ts=timestamp_at(1),
        ),
        make_capture("image_list", "last", IMAGES, ts=timestamp_at(2)),
        make_capture(
            "container_list",
            "list",
            [listed_container("db"), listed_container("web", Status="Exited (0)")],
        ),
        *(make_capture("container_inspect", doc["Id"], doc) for doc in inspections),
        *(
            make_capture(
                "container_logs",
                "logs",
                f"line {seq}",
                seq=seq,
                ts=timestamp_at(seq),
                target="db",
                channel=channel,
            )
            for seq, channel in enumerate(["stdout", "stdout", "stdout", "stderr"])
        ),
    ]
    requests = [
        {
            "removal_id": n,
            "host": "h1",
            "kind": kind,
            "removal_key": key,
            "remove_volumes": True,
        }
        for n, (kind, key) in enumerate(REMOVAL_KEYS)
    ]
    return Fleet(
        write_data_dir(
            tmp_path_factory.mktemp("host"),
            captures=captures * 2,
            removal_requests=requests,
        )
    )


def outcomes_by_key(rows):
    return {
        REMOVAL_KEYS[removal_id][1]: tuple(outcome_fields)
        for removal_id, _, _, *outcome_fields in rows
    }


@pytest.mark.parametrize(
    ("options", "differences"),
    [
        ({}, {}),
        ({"prune": False}, {"app": ("deleted", 1, 1, 3)}),
        (
            {"force": True},
            {"twice": ("deleted", 2, 1, 10), "idle": ("deleted", 1, 1, 10)},
        ),
    ],
)
def test_image_removals(spark, host, side_by_side, options, differences):
    rows = side_by_side(
        lambda options, **_: collect_rows(
            images.plan_image_removals(spark, host.data_dir, **options)
        )
    )
    assert outcomes_by_key(rows) == EXPECTED_IMAGE_REMOVALS | differences
    assert_same_rows(rows, inventory.plan_image_removals(host, **options))


@pytest.mark.parametrize(
    ("force", "differences"), [(False, {}), (True, {"db": ("removed", 1, 1, 1)})]
)
def test_container_removals(spark, host, side_by_side, force, differences):
    def collect_removal_plan(force, **_):
        return collect_rows(
            containers.plan_container_removals(spark, host.data_dir, force=force)
        )

    rows = side_by_side(collect_removal_plan)
    assert outcomes_by_key(rows) == EXPECTED_CONTAINER_REMOVALS | differences
    assert_same_rows(rows, inventory.plan_container_removals(host, force))


def test_volume_usage_reports_owned_shared_and_orphaned_volumes(spark, host):
    assert sorted(
        collect_rows(containers.volume_usage(spark, host.data_dir).drop("host"))
    ) == [
        ("/etc", "bind", 1, 1, 0, "db"),
        ("/vol/left", "volume", 1, 0, 0, None),
        ("/vol/own", "volume", 1, 1, 1, "db"),
        ("/vol/shared", "volume", 2, 2, 0, None),
    ]


def test_partially_invalid_list_reports_new_and_moved_tags_but_not_removals(
    spark, host
):
    assert sorted(
        collect_rows(images.tag_changes(spark, host.data_dir).drop("host", "seq"))
    ) == [
        ("last", "retired:latest", "vanished", "v1", None, timestamp_at(2)),
        ("unsound", "app:latest", "moved", "v1", "leaf", timestamp_at(1)),
        ("unsound", "idle:latest", "appeared", None, "idle", timestamp_at(1)),
    ]


@pytest.mark.parametrize(("tail", "lines"), [(0, []), (2, ["line 1", "line 2"])])
def test_tail_is_applied_after_other_filters(spark, host, tail, lines):
    logs_df = logs.filter_logs(spark, host.data_dir, containers=["h1/db"], tail=tail)
    assert sorted(row.line for row in logs_df.collect()) == lines


@pytest.mark.parametrize(("any_name", "chunks"), [(False, 0), (True, 3)])
def test_logs_match_container_alias_only_when_any_name_is_set(
    spark, host, any_name, chunks
):
    assert (
        logs.filter_logs(
            spark, host.data_dir, containers=["h1//db"], any_name=any_name
        ).count()
        == chunks
    )


def test_list_containers_filters_by_show_all(spark, host):
    listing_df = containers.list_containers(spark, host.data_dir, show_all=False)
    assert collect_rows(listing_df.select("show_all", "container_id")) == [
        (False, "db")
    ]
