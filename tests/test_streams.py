"""Streaming jobs match batch results across micro-batch boundaries, duplicates, restarts and replays."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from fleetframe.plans import inputs, streams
from fleetframe.sources import outputs
from fleetframe.streaming.upserts import UpsertTable
from tests.builders import (
    timestamp_at,
    make_capture,
    inspection,
    write_data_dir,
    write_rows,
)
from tests.compare import assert_matches_model, assert_same_rows, collect_rows
from tests.model.fleet import MESSAGE_OPS, Fleet, group_by
from tests.settings import get_configured_jobs

STREAMING_JOBS = [
    name
    for name, job in get_configured_jobs().items()
    if job.func.__module__ == streams.__name__
]
HOUR = 3600


class StreamHarness:
    """Write capture files to a source directory and restart a streaming job against it."""

    def __init__(self, spark, folder, job, **options):
        self.spark = spark
        self.job = job
        self.options = options
        self.data_dir = f"{folder}/data"
        self.output = f"{folder}/output"
        self.files = 0

    def deliver(self, *rows):
        self.files += 1
        write_rows(
            f"{self.data_dir}/captures.parquet/{self.files}.parquet",
            "captures",
            list(rows),
        )
        return self

    def run(self, **options):
        return self.job(
            self.spark, self.data_dir, self.output, **self.options, **options
        )

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
        last_commit = max(
            Path(self.output, "checkpoint", "commits").glob("[0-9]*"),
            key=lambda path: int(path.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_stream_harness(spark, folder, name, fleet):
    """Build a harness for the named job. `follow_container_logs` gets the whole fleet's inspections up front."""
    container_options = {
        "containers": inputs.load_requested_containers(spark, fleet.data_dir, None),
        "inspections_dir": fleet.data_dir,
    }
    return StreamHarness(
        spark,
        folder / name,
        get_configured_jobs()[name],
        **container_options if name == "follow_container_logs" else {},
    )


@pytest.fixture(scope="module")
def one_host_ahead(sample, tmp_path_factory):
    """Return the sample tables with one host's clock skewed 30 days ahead."""
    rows = [vars(row) for row in sample.table("captures")]
    rows = [
        row | {"ts": row["ts"] + timedelta(days=30 * (row["host"] == rows[0]["host"]))}
        for row in rows
    ]
    keys = [vars(row) for row in sample.table("lookup_keys")]
    return Fleet(
        write_data_dir(
            tmp_path_factory.mktemp("ahead"), captures=rows, lookup_keys=keys
        )
    )


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_model_across_batches_restarts_and_replays(
    spark, odd, tmp_path, side_by_side, name
):
    rows = [vars(row) for row in odd.table("captures")]

    def run_with_restart(name):
        harness = make_stream_harness(spark, tmp_path, name, odd)
        harness.deliver(*rows[0::3]).run()
        harness.forget_last_commit()
        harness.deliver(*rows[1::3], *rows[0::9]).deliver(*rows[2::3])
        return (
            harness.run(max_files_per_batch=1, end_of_input=True),
            f"{harness.output}/quarantine",
        )

    result_df, quarantine_path = side_by_side(run_with_restart)
    assert_matches_model(name, result_df, odd)

    quarantine_ops = {
        "stream_messages": MESSAGE_OPS,
        "stream_container_state": ["container_inspect"],
    }.get(name)
    if quarantine_ops:
        quarantine_df = spark.read.parquet(quarantine_path)
        expected = [
            (r.host, r.request_id, r.seq, r.pos, r.reason, r.body)
            for r in odd.records(*quarantine_ops)
            if r.reason
        ]
        assert_same_rows(
            collect_rows(
                quarantine_df.select(
                    "host", "request_id", "seq", "pos", "error_reason", "body"
                )
            ),
            expected,
        )


@pytest.mark.exhaustive
@pytest.mark.parametrize("order", ["reversed", "shuffled"])
@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_no_data_loss_with_out_of_order_days_and_clock_skew(
    spark, one_host_ahead, tmp_path, side_by_side, name, order
):
    rows_by_day = group_by(
        map(vars, one_host_ahead.table("captures")),
        lambda row: row["received_at"].date(),
    )

    def run_with_restart(name, order):
        days = sorted(rows_by_day, reverse=True)
        if order == "shuffled":
            random.Random(1).shuffle(days)
        harness = make_stream_harness(spark, tmp_path / order, name, one_host_ahead)
        for index, day in enumerate(days):
            harness.deliver(*rows_by_day[day])
            if index == 5:
                harness.run(max_files_per_batch=1)
        return harness.run(max_files_per_batch=1, end_of_input=True)

    assert_matches_model(name, side_by_side(run_with_restart), one_host_ahead)


def test_transfer_outcomes_are_emitted_once_when_decided_or_timed_out(spark, tmp_path):
    def make_chunk(request_id, seq, body="", seconds=0, is_last=False):
        return make_capture(
            "image_pull",
            request_id,
            body,
            seq=seq,
            ts=timestamp_at(seconds),
            is_last=is_last,
        )

    def run_and_collect():
        return sorted(
            collect_rows(harness.run().select("request_id", "outcome", "error_seq"))
        )

    harness = StreamHarness(
        spark, tmp_path, streams.stream_transfer_outcomes, wait=timedelta(hours=2)
    )
    harness.deliver(
        make_chunk("whole", 0, is_last=True),
        make_chunk("gap", 0),
        make_chunk("gap", 2, {"error": "second"}),
        make_chunk("stalled", 0),
    )
    assert run_and_collect() == [("whole", "succeeded", None)]

    clock_skewed_chunk = make_chunk("stalled", 1) | {"ts": timestamp_at(9000 * HOUR)}
    harness.deliver(
        make_chunk("gap", 1, {"error": "first"}),
        make_chunk("whole", 0, is_last=True),
        clock_skewed_chunk,
    )
    assert run_and_collect() == [("gap", "failed", 1), ("whole", "succeeded", None)]

    harness.deliver(
        make_chunk("gap", 3, is_last=True), make_chunk("later", 0, seconds=3 * HOUR)
    )
    assert run_and_collect() == [
        ("gap", "failed", 1),
        ("stalled", "incomplete", None),
        ("whole", "succeeded", None),
    ]
    assert collect_rows(
        outputs.read_current(spark, f"{harness.output}/undecided").select("request_id")
    ) == [("later",)]

    harness.deliver(
        *(
            make_chunk(request_id, 9, seconds=30 * 24 * HOUR)
            for request_id in ("gap", "stalled", "whole")
        )
    )
    assert [row[0] for row in run_and_collect()] == ["gap", "later", "stalled", "whole"]


def test_failure_is_emitted_only_after_all_preceding_chunks_arrive(spark, tmp_path):
    cases = [
        (fault_seq, missing_seq)
        for fault_seq in (0, 63, 64, 130)
        for missing_seq in (0, 1, 63, 64, 65, 129, 131)
        if fault_seq != missing_seq
    ]
    chunks = [
        make_capture(
            "image_pull",
            (fault_seq, missing_seq),
            {"error": "e"} if seq == fault_seq else "",
            seq=seq,
            is_last=False,
        )
        for fault_seq, missing_seq in cases
        for seq in range(140)
        if seq != missing_seq
    ]
    harness = StreamHarness(
        spark, tmp_path, streams.stream_transfer_outcomes, max_files_per_batch=1
    )
    outcomes_df = (
        harness.deliver(*chunks[0::2])
        .deliver(*chunks[1::2])
        .run()
        .select("request_id", "error_seq")
    )
    assert_same_rows(
        collect_rows(outcomes_df),
        [
            (str((fault_seq, missing_seq)), fault_seq)
            for fault_seq, missing_seq in cases
            if missing_seq > fault_seq
        ],
    )
    assert len(outputs.list_versions(spark, f"{harness.output}/undecided")) == 1


def test_arbitrarily_late_chunk_merges_bursts_across_midnight(spark, tmp_path):
    def make_chunk(seq, seconds):
        return make_capture(
            "container_logs",
            "r",
            "é",
            seq=seq,
            ts=timestamp_at(seconds),
            target="c",
            channel="stderr",
        )

    harness = StreamHarness(spark, tmp_path, streams.stream_stderr_bursts)
    assert (
        harness.deliver(
            make_chunk(0, HOUR - 400),
            make_chunk(2, HOUR + 200),
            make_chunk(9, 900 * HOUR),
        )
        .run()
        .count()
        == 0
    )
    assert collect_rows(harness.deliver(make_chunk(1, HOUR - 100)).run()) == [
        ("h1", "c", timestamp_at(HOUR - 400), timestamp_at(HOUR + 200), 3, 6)
    ]
    assert collect_rows(harness.deliver(make_chunk(3, HOUR + 500)).run()) == [
        ("h1", "c", timestamp_at(HOUR - 400), timestamp_at(HOUR + 500), 4, 8)
    ]


def test_clock_skew_does_not_drop_other_hosts_and_unaffected_partitions_are_not_read(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, streams.stream_call_windows)
    assert (
        harness.deliver(
            make_capture("ping", 1),
            make_capture("ping", 1, host="ahead", ts=timestamp_at(720 * HOUR)),
        )
        .run()
        .count()
        == 8
    )
    # Add a corrupt file so that the job fails if it rereads this date partition.
    Path(harness.output, "events/capture_date=2025-04-06/broken.parquet").write_text(
        "not Parquet"
    )
    assert (
        sorted(
            row.calls
            for row in harness.deliver(make_capture("ping", 2)).run().collect()
        )
        == [1] * 4 + [2] * 4
    )


def test_unstarted_container_times_out_and_is_corrected_by_late_start(spark, tmp_path):
    def run_and_collect(*rows):
        return sorted(
            collect_rows(
                harness.deliver(*rows).run().select("container_id", "timed_out")
            )
        )

    harness = StreamHarness(spark, tmp_path, streams.stream_start_latency)
    clock_skewed_ping = make_capture(
        "ping", 2, ts=timestamp_at(900 * HOUR), received_at=timestamp_at(1)
    )
    assert (
        run_and_collect(
            make_capture("container_create", 1, {"Id": "idle"}), clock_skewed_ping
        )
        == []
    )
    assert run_and_collect(make_capture("ping", 3, ts=timestamp_at(HOUR))) == [
        ("idle", True)
    ]
    assert outputs.read_current(spark, f"{harness.output}/waiting").isEmpty()
    late_start = make_capture(
        "container_start",
        4,
        target="idle",
        ts=timestamp_at(5),
        received_at=timestamp_at(900 * HOUR),
    )
    assert run_and_collect(late_start) == [("idle", False)]


def test_reused_name_resolves_to_latest_container_and_unresolved_keys_are_reported(
    spark, tmp_path
):
    old_id, new_id = (f"{'a' * 12}{suffix}" for suffix in ("old", "new"))
    inspections = [
        inspection(old_id, Name="/app"),
        inspection(new_id, Name="/app", Created=f"{timestamp_at(10):%Y%m%dT%H%M%S}.0Z"),
    ]
    log_events = [
        ("app", 9),
        ("/app", 10),
        (new_id, 0),
        (old_id, 11),
        (new_id[:12], 11),
    ]
    harness = StreamHarness(
        spark,
        tmp_path,
        streams.follow_container_logs,
        containers=["h1/app", f"h1/{new_id[:12]}", "h2/app"],
    )
    harness.deliver(
        *(make_capture("container_inspect", doc["Id"], doc) for doc in inspections),
        *(
            make_capture(
                "container_logs",
                key,
                key,
                target=key,
                ts=timestamp_at(ts),
                channel="stdout",
            )
            for key, ts in log_events
        ),
    )
    assert sorted(collect_rows(harness.run().select("container_id", "line"))) == [
        (new_id, "/app"),
        (new_id, new_id),
    ]
    unresolved_df = outputs.read_current(spark, f"{harness.output}/unresolved")
    assert sorted(collect_rows(unresolved_df)) == [
        ("h1", new_id[:12], "ambiguous"),
        ("h2", "app", "unknown"),
    ]


def test_keeps_late_rows_and_drops_duplicates(spark, tmp_path):
    def make_chunk(seq, event_seconds, arrival_seconds):
        return make_capture(
            "container_logs",
            "r",
            "x",
            seq=seq,
            ts=timestamp_at(event_seconds),
            received_at=timestamp_at(arrival_seconds),
            channel="stdout",
        )

    harness = StreamHarness(
        spark, tmp_path, streams.follow_logs, lateness=timedelta(minutes=1)
    )
    harness.deliver(make_chunk(0, 0, 0), make_chunk(2, 9 * HOUR, 9 * HOUR)).run()
    logs_df = harness.deliver(make_chunk(0, 0, 0), make_chunk(1, 1, 10 * HOUR)).run()
    assert sorted(row.seq for row in logs_df.collect()) == [0, 1, 2]


def test_upserts_survive_compaction_and_replay(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        lambda df: df.groupBy("key").sum("n").toDF("key", "n"),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2):
        table.upsert(
            spark.sql(
                f"SELECT explode(array('all', 'only {batch_id}')) AS key, 1L AS n"
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {
        "all": 3,
        "only 0": 1,
        "only 1": 1,
        "only 2": 1,
    }
    assert [
        len(outputs.list_versions(spark, str(generation)))
        for generation in sorted(tmp_path.iterdir())
    ] == [2, 1]
