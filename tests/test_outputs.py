"""Tests for persisted job outputs, crash recovery and safe reruns."""

import base64
import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetframe.plans import containers, inventory, loading, rollouts
from fleetframe.sources import filesystem, outputs, scratch
from tests.builders import timestamp_at, make_capture, listed_container, write_data_dir
from tests.compare import assert_matches_model, assert_same_rows, collect_rows
from tests.model import inventory as expected_inventory


class SimulatedCrash(Exception):
    pass


def fail_on_nth_call(monkeypatch, function_name, n):
    """Patch a write function in ``outputs`` to raise ``SimulatedCrash`` on its ``n``-th call."""
    original_write = getattr(outputs, function_name)
    calls = []

    def write_or_fail(*args, **kwargs):
        calls.append(args)
        if len(calls) == n:
            raise SimulatedCrash
        return original_write(*args, **kwargs)

    monkeypatch.setattr(outputs, function_name, write_or_fail)


def test_uncommitted_write_leaves_previous_version_current(spark, tmp_path):
    table_path = f"{tmp_path}/table"
    outputs.publish(spark.range(2), table_path)
    spark.range(5).write.parquet(
        f"{table_path}/{outputs.get_next_version_label(spark, table_path)}.unfinished"
    )
    assert outputs.read_current(spark, table_path).count() == 2
    outputs.publish(spark.range(3), table_path)
    assert outputs.read_current(spark, table_path).count() == 3


def test_loaded_captures_are_clustered_by_operation(spark, odd, tmp_path):
    loading.read_captures(
        spark, str(tmp_path), parquet_dirs=[f"{odd.data_dir}/captures.parquet"]
    )
    ops_per_file = [
        pq.ParquetFile(file).read()["op"].to_pylist()
        for file in tmp_path.glob("captures.parquet/*/part-*")
    ]
    assert any(len(set(ops)) > 1 for ops in ops_per_file)
    assert all(ops == sorted(ops) for ops in ops_per_file)


def test_inventory_resumes_without_reprocessing_committed_days(
    spark, odd, tmp_path, monkeypatch
):
    output_dir = f"{tmp_path}/out"
    fail_on_nth_call(monkeypatch, "commit", 3)
    with pytest.raises(SimulatedCrash):
        inventory.upsert_container_inventory(spark, odd.data_dir, output_dir)
    committed_dates = sorted(
        {row.received_at.date() for row in odd.ok_rows("container_list")}
    )[:2]

    # This sentinel container would appear in the output if lists from committed days were decoded again.
    overrides = {"body": json.dumps([listed_container("reread")])}
    rows = [
        vars(row) | (overrides if row.received_at.date() in committed_dates else {})
        for row in odd.table("captures")
    ]
    data_dir = write_data_dir(f"{tmp_path}/data", captures=rows)
    inventory.upsert_container_inventory(
        spark, data_dir, output_dir, before=date(2025, 3, 10)
    )
    for _ in range(2):
        assert_matches_model(
            "upsert_container_inventory",
            inventory.upsert_container_inventory(spark, data_dir, output_dir),
            odd,
        )
    assert spark.read.parquet(f"{output_dir}/quarantine").count() == sum(
        bool(r.reason) for r in odd.records("container_list")
    )


def test_inventory_upserts_late_data_for_committed_day_and_writes_only_changes(
    spark, tmp_path
):
    captures = [
        make_capture("container_list", "other", [listed_container("still")], host="h2"),
        make_capture(
            "container_list",
            "first",
            [listed_container("gone"), listed_container("kept")],
        ),
        make_capture(
            "container_list", "second", [listed_container("kept")], ts=timestamp_at(60)
        ),
    ]
    for received_captures in (captures[:2], captures):
        data_dir = write_data_dir(
            tmp_path / str(len(received_captures)), captures=received_captures
        )
        inventory_df = inventory.upsert_container_inventory(
            spark, data_dir, f"{tmp_path}/out"
        )
    actual = sorted(
        collect_rows(inventory_df.select("container_id", "sightings", "present"))
    )
    assert actual == [("gone", 1, False), ("kept", 2, True), ("still", 1, True)]
    last_batch = max(tmp_path.glob("out/inventory/*/*"))
    assert set(pq.read_table(last_batch)["container_id"].to_pylist()) == {"kept", None}


def test_list_containers_quarantines_invalid_elements_of_latest_lists(
    spark, odd, tmp_path
):
    containers.list_containers(spark, odd.data_dir, str(tmp_path))
    latest_lists = odd.newest_lists("container_list")
    expected = [
        (r.host, r.pos, r.reason)
        for r in odd.records("container_list")
        if r.reason and (r.host, r.request_id, r.seq) in latest_lists
    ]
    assert_same_rows(
        collect_rows(
            outputs.read_current(spark, f"{tmp_path}/quarantine").select(
                "host", "pos", "error_reason"
            )
        ),
        expected,
    )


def test_rollout_outputs_are_written_and_replaced_on_rerun(
    spark, odd, empty_dir, tmp_path
):
    output_dir = str(tmp_path)
    rollouts.prepare_rollout(spark, odd.data_dir, output_dir)
    expected_pulls = {
        (row[2], row[4])
        for row in expected_inventory.prepare_rollout(odd)
        if row[3] == "pull_then_run"
    }
    assert_same_rows(
        collect_rows(
            outputs.read_current(spark, f"{output_dir}/pulls").select("host", "image")
        ),
        expected_pulls,
    )
    requests = [
        json.loads(row.value)
        for row in outputs.read_current(
            spark, f"{output_dir}/create_requests", "text"
        ).collect()
    ]
    assert {request["spec_id"]: request["body"]["Image"] for request in requests} == {
        s.spec_id: s.cfg["Image"] for s in odd.valid_specs
    }
    quarantined_keys = {
        row.source_key
        for row in outputs.read_current(spark, f"{output_dir}/quarantine").collect()
    }
    assert quarantined_keys == {str(spec.spec_id) for spec in odd.specs if spec.reason}

    rollouts.prepare_rollout(spark, empty_dir, output_dir)
    assert all(
        outputs.read_current(spark, f"{output_dir}/{table}").isEmpty()
        for table in ("plan", "pulls", "quarantine")
    )


def test_iteration_retains_only_final_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda session: str(tmp_path))
    converged_df = scratch.iterate_until_converged(
        spark.range(9),
        lambda state: state.select(F.floor(F.col("id") / 2).alias("id")),
        F.max("id"),
    )
    assert [row.id for row in converged_df.collect()] == [0] * 9
    assert len(list(tmp_path.glob("fleetframe/*/*"))) == 1


def test_refuses_to_remove_folder_not_owned_by_run(spark, tmp_path):
    with pytest.raises(TypeError):
        filesystem.remove_run_owned_folder(spark, str(tmp_path))
    assert tmp_path.exists()
