"""Tests for the command-line interface."""

import json
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from fleetframe import catalog, cli
from fleetframe.sources import outputs, scratch
from tests.compare import assert_matches_model, assert_same_rows, collect_rows
from tests.model import traffic


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda line: cli.main(line.split())


def parse(line):
    return vars(cli.build_parser().parse_args(line.split()))


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("tail_logs", {"limit": None}),
        ("tail_logs --limit 20", {"limit": 20}),
        (
            "filter_logs --containers h1/db h2//web",
            {"containers": ["h1/db", "h2//web"], "since": None},
        ),
        ("list_images --output-dir out --no-show-all", {"show_all": False}),
        ("migrate_specs --output-dir out", {"config_rules": (), "host_rules": ()}),
        ("similar_hosts --threshold 0.8", {"threshold": 0.8}),
        (
            "filter_logs --no-stdout --since 2025-03-09T12:00",
            {"stdout": False, "since": datetime(2025, 3, 9, 12)},
        ),
        (
            "upsert_container_inventory --output-dir out --before 2025-03-09",
            {"before": date(2025, 3, 9)},
        ),
        (
            "follow_logs --output-dir out --lateness 36h",
            {"lateness": timedelta(hours=36), "end_of_input": False},
        ),
    ],
)
def test_job_parameters_map_to_cli_options(line, expected):
    assert parse(f"{line} --data-dir data").items() >= expected.items()


@pytest.mark.parametrize(
    "line",
    [
        "image_usage",
        "no_such_job --data-dir data",
        "ingest_fleet --data-dir data",
        "follow_logs --data-dir data --output-dir out --lateness soon",
        "rewrite_host_configs --data-dir data",
        "rewrite_host_configs --data-dir data --rules no-such-file.json",
    ],
)
def test_rejects_missing_or_invalid_arguments(line):
    with pytest.raises(SystemExit):
        parse(line)


def test_every_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented == [*catalog.loaders(), *catalog.jobs()]


def test_saves_result_and_removes_own_intermediate_tables(
    spark, odd, run, tmp_path, monkeypatch
):
    shared_root = tmp_path / "shared"
    monkeypatch.setattr(scratch, "_shared_root", lambda session: str(shared_root))
    other_job_df = scratch.materialize(spark.range(3))

    run(f"tail_logs --data-dir {odd.data_dir} --save {tmp_path}/tails")
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/tails")),
        traffic.tail_logs(odd, None),
    )
    assert len(list(shared_root.glob("fleetframe/*/*"))) == 1
    assert other_job_df.count() == 3


def test_loader_output_can_be_used_as_data_dir(spark, odd, run, tmp_path, capsys):
    run(
        f"read_captures --parquet-dirs {odd.data_dir}/captures.parquet --output-dir {tmp_path}/data"
    )
    assert "capture_date" in capsys.readouterr().out
    run(f"transfer_outcomes --data-dir {tmp_path}/data --output-dir {tmp_path}/out")
    assert_matches_model(
        "transfer_outcomes",
        outputs.read_current(spark, f"{tmp_path}/out/transfer_outcomes"),
        odd,
    )
    follow_command = f"follow_logs --since 2025-03-05T00:00Z --data-dir {tmp_path}/data"
    run(f"{follow_command} --output-dir {tmp_path}/live --save {tmp_path}/followed")
    assert_matches_model("follow_logs", spark.read.parquet(f"{tmp_path}/followed"), odd)


def test_loaders_read_input_paths_from_tables(spark, run, tmp_path):
    input_dir = Path(tmp_path, "files")
    input_dir.mkdir()
    (input_dir / "list.json").write_text("[1, 2]")
    locations = [("c", str(input_dir), "list.json", "utf-8")]
    table_path = f"{tmp_path}/locations"
    spark.createDataFrame(
        locations, ["context", "root", "file_name", "charset"]
    ).write.parquet(table_path)

    run(f"scan_build_contexts --roots {table_path} --output-dir {tmp_path}/out")
    run(
        f"read_response_dumps --index {table_path} --dump-dir {input_dir} --output-dir {tmp_path}/out"
    )
    assert (
        outputs.read_current(spark, f"{tmp_path}/out/manifest").first().content
        == b"[1, 2]"
    )
    assert outputs.read_current(spark, f"{tmp_path}/out/responses").first().records == 2


def test_loads_rewrite_rules_from_file(spark, odd, run, tmp_path):
    changes = {
        "restart_policy": ["on_failure", 2],
        "port_bindings": {"53/udp": [["::", 53]]},
    }
    (tmp_path / "rules.json").write_text(
        json.dumps([{"where": "rollout = 'r1'", "set": changes}])
    )
    run(
        f"rewrite_host_configs --data-dir {odd.data_dir} --rules {tmp_path}/rules.json --save {tmp_path}/out"
    )
    matched_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter("matched")
        .select("spec_id", "max_retries", "port_bindings")
    )
    expected = [
        (spec.spec_id, 2, ["53/udp=:::53"])
        for spec in odd.valid_specs
        if spec.rollout == "r1"
    ]
    assert_same_rows(collect_rows(matched_df), expected)
