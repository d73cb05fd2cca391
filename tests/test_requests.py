"""Tests for requests with missing, inconsistent, out-of-order or very large rows, with hand-computed results."""

import json

from fleetframe.plans import calls, containers, loading
from fleetframe.sources import outputs
from tests.builders import timestamp_at, make_capture, listed_container, write_data_dir
from tests.compare import collect_rows


def test_lowest_seq_determines_whether_request_is_transfer(spark, tmp_path):
    rows = [
        make_capture("image_pull", "pull", "", is_last=False),
        make_capture("ping", "pull", seq=1, ts=timestamp_at(5)),
        make_capture("ping", "no pull", is_last=False),
        make_capture("image_pull", "no pull", "", seq=1),
    ]
    outcomes_df = calls.transfer_outcomes(
        spark, write_data_dir(tmp_path, captures=rows)
    )
    assert collect_rows(
        outcomes_df.select("request_id", "outcome", "chunks", "ended_at")
    ) == [("pull", "succeeded", 2, timestamp_at(5))]


def test_run_target_and_timestamp_come_from_same_row(spark, tmp_path):
    rows = [
        make_capture("container_create", 1, {"Id": "c"}, run_id="run", target="app"),
        make_capture(
            "container_start",
            2,
            run_id="run",
            target="later",
            ts=timestamp_at(9),
            is_last=False,
        ),
        make_capture(
            "container_start",
            2,
            run_id="run",
            target="earlier",
            ts=timestamp_at(4),
            seq=1,
        ),
    ]
    outcomes_df = calls.run_outcomes(spark, write_data_dir(tmp_path, captures=rows))
    assert collect_rows(outcomes_df) == [
        ("h1", "run", "app:latest", False, "started", "earlier", 4000)
    ]


def test_error_messages_are_reassembled_and_only_exact_target_matches_are_replaced(
    spark, tmp_path
):
    def make_error_capture(request_id, target, text, seq=0):
        return make_capture(
            "container_start",
            request_id,
            text,
            target=target,
            seq=seq,
            http_status=404,
            ts=timestamp_at(seq),
        )

    rows = [
        make_error_capture(1, "a", "No such container: a\n"),
        make_error_capture(2, "x(1.\\E", "No such con", seq=1),
        *[make_error_capture(2, "x(1.\\E", "tainer: x(1.\\E", seq=2)] * 2,
        make_capture("container_start", 3, is_last=False),
        make_error_capture(3, "a", "after a success", seq=1),
    ]
    assert collect_rows(
        calls.failed_call_messages(spark, write_data_dir(tmp_path, captures=rows))
    ) == [
        (
            "container_start",
            404,
            "container_not_found",
            "No such container: <target>",
            2,
            1,
            timestamp_at(0),
            timestamp_at(1),
        )
    ]


def test_container_changes_are_reported_despite_recurring_invalid_element(
    spark, tmp_path
):
    running = listed_container("a")
    stopped = listed_container("a", Status="Exited (0)")
    snapshots = [
        [running, {}],
        [stopped, listed_container("b"), {}],
        [{}],
        [running, {}],
        [running],
        [running, listed_container("b"), {}],
    ]
    rows = [
        make_capture("container_list", n, elements, ts=timestamp_at(n))
        for n, elements in enumerate(snapshots)
    ]
    changes_df = containers.container_changes(
        spark, write_data_dir(tmp_path, captures=rows)
    )
    assert sorted(
        collect_rows(changes_df.select("request_id", "container_id", "change"))
    ) == [
        ("1", "a", "stopped"),
        ("1", "b", "appeared"),
        ("3", "a", "started"),
        ("4", "b", "vanished"),
        ("5", "b", "appeared"),
    ]


def test_body_over_twenty_million_characters_uses_same_parsing_rules(spark, tmp_path):
    row = make_capture("container_logs", "long", "x" * 20_000_001) | dict.fromkeys(
        ("ts", "received_at"), timestamp_at(0).isoformat()
    )
    line = '{"seq":"overridden",' + json.dumps(row)[1:]
    (tmp_path / "lines").mkdir()
    (tmp_path / "lines/valid.json").write_text(line)
    (tmp_path / "lines/trailing.json").write_text(
        line.replace('"long"', '"other"') + "]}"
    )
    loaded_df = loading.read_captures(
        spark, f"{tmp_path}/data", json_dirs=[f"{tmp_path}/lines"]
    )
    assert loaded_df.selectExpr("request_id", "seq", "length(body)").collect() == [
        ("long", 0, 20_000_001)
    ]
    assert spark.read.parquet(f"{tmp_path}/data/quarantine").select(
        "error_reason"
    ).collect() == [("malformed_json",)]


def test_roots_that_cannot_be_listed_are_reported(spark, tmp_path):
    (tmp_path / "file").write_text("")
    roots = [
        ("not_found", f"{tmp_path}/absent"),
        ("not_a_directory", f"{tmp_path}/file"),
        ("invalid_root", None),
    ]
    spark.createDataFrame(roots, "context string, root string").write.parquet(
        f"{tmp_path}/roots"
    )
    assert loading.scan_build_contexts(
        spark, f"{tmp_path}/roots", f"{tmp_path}/out"
    ).isEmpty()
    unlisted_df = outputs.read_current(spark, f"{tmp_path}/out/unlisted")
    assert sorted(collect_rows(unlisted_df.select("error_reason", "root"))) == sorted(
        roots
    )
