"""Tests for loading capture files and dumps, scanning directory trees and packing archives."""

import hashlib
import json
import os
import tarfile
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from fleetframe import schemas
from fleetframe.operators import builds
from fleetframe.plans import builds as build_jobs
from fleetframe.sources import archives, capture_files, dumps, outputs, trees
from fleetframe.sources.tables import read_captures, read_table
from tests.builders import make_capture, write_rows
from tests.compare import assert_same_rows, collect_rows
from tests.model import traffic


def read_archive_bytes(index_df):
    return {
        row.context: Path(unquote(urlparse(row.root).path) + row.path).read_bytes()
        for row in index_df.collect()
    }


def test_capture_load_is_idempotent_and_quarantines_invalid_lines(spark, odd, tmp_path):
    rows = [vars(row) for row in odd.table("captures")]
    valid_line = json.dumps(rows[0], default=lambda ts: ts.isoformat())
    # Deliberately corrupted lines, mapped to their expected error reasons.
    invalid_lines = {
        "no JSON": "malformed_json",
        valid_line + valid_line: "malformed_json",
        "{}": "missing_field",
        json.dumps(json.loads(valid_line) | {"seq": "1"}): "wrong_type",
        json.dumps(json.loads(valid_line) | {"ts": "2025"}): "bad_timestamp",
    }
    lines = [
        json.dumps(row, default=lambda ts: ts.isoformat(), ensure_ascii=False)
        for row in rows[::2]
    ]
    (tmp_path / "json").mkdir()
    (tmp_path / "json" / "a.jsonl").write_text(
        "\n".join([*lines, *invalid_lines]), encoding="utf-8"
    )
    write_rows(
        f"{tmp_path}/parquet/a.parquet",
        "captures",
        [*rows[1::2], make_capture("ping", 1, host=None)],
    )

    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        loaded_df = capture_files.load(
            spark, output_dir, [f"{tmp_path}/json"], [f"{tmp_path}/parquet"]
        )
        assert_same_rows(
            collect_rows(loaded_df),
            [(*vars(row).values(), row.ts.date()) for row in odd.rows],
        )
        quarantined = dict(
            spark.read.parquet(f"{output_dir}/quarantine")
            .select("line", "error_reason")
            .collect()
        )
        assert (
            invalid_lines.items() <= quarantined.items()
            and spark.read.parquet(f"{output_dir}/quarantine").count()
            == len(invalid_lines) + 1
        )
    assert read_captures(spark, output_dir).columns == schemas.column_names("captures")


def test_dumps_are_decoded_with_declared_charset(spark, tmp_path):
    text = '["größe", 1]'
    cases = [
        (None, text.encode(), text, 2, None),
        ("utf-16", text.encode("utf-16"), text, 2, None),
        ("UTF-16", b"\xfe\xff" + text.encode("utf-16-be"), text, 2, None),
        ("UTF-16", text.encode("utf-16-be"), text, 2, None),
        ("UTF-16LE", b"\xff\xfe7\x00", "\ufeff7", None, "malformed_json"),
        ("UTF-16BE", b"\x007\x00", "7\ufffd", None, "malformed_json"),
        ("iso-8859-1", text.encode("latin-1"), text, 2, None),
        ("US-ASCII", '"ö"'.encode(), '"\ufffd\ufffd"', 1, None),
        ("UTF-8", b'"\xe2\x82"', '"\ufffd"', 1, None),
        ("UTF-8", b"null", "null", 1, None),
        ("UTF-8", b"[]", "[]", 0, None),
        ("UTF-8", b"", "", None, "malformed_json"),
        ("utf8", b"{}", None, None, "unknown_charset"),
        ("UTF-8", None, None, None, "unreadable_file"),
    ]
    dump_dir = tmp_path / "dumps 100%"
    dump_dir.mkdir()
    for n, (_, content, *_) in enumerate(cases):
        if content is not None:
            (dump_dir / f"_{n}.gz").write_bytes(content)
    index_df = spark.createDataFrame(
        [(n, case[0], f"_{n}.gz") for n, case in enumerate(cases)],
        "dump_id int, charset string, file_name string",
    )
    assert_same_rows(
        collect_rows(dumps.read_dumps(index_df, str(dump_dir))),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


@pytest.mark.parametrize("entries_per_walk", [1, trees.ENTRIES_PER_WALK])
def test_scan_includes_all_entries_and_preserves_paths(
    spark, tmp_path, entries_per_walk
):
    files = {
        "/.hidden": b"1",
        "/_out/x[1] %20.gz": b"22",
        "/_out/deep/er/🚢": b"",
        "/a:b": b"333",
    }
    root = tmp_path / "context one"
    for path, content in files.items():
        Path(f"{root}{path}").parent.mkdir(parents=True, exist_ok=True)
        Path(f"{root}{path}").write_bytes(content)
    (root / "empty").mkdir()
    os.chmod(root / ".hidden", 0o751)

    roots_df = spark.createDataFrame(
        [("plain", str(root)), ("uri", root.as_uri()), ("gone", f"{root}-gone")],
        "context string, root string",
    )
    manifest_df = trees.scan_trees(roots_df, entries_per_walk)
    entries = [(path, False, len(content), content) for path, content in files.items()]
    entries += [
        (path, True, 0, None)
        for path in ("/_out", "/_out/deep", "/_out/deep/er", "/empty")
    ]
    assert_same_rows(
        collect_rows(manifest_df.drop("mode")),
        [(context, *entry) for context in ("plain", "uri") for entry in entries],
    )
    assert manifest_df.filter("path = '/.hidden'").first().mode == 0o751


def test_scan_terminates_on_symlink_cycle(spark, tmp_path):
    (tmp_path / "root" / "sub").mkdir(parents=True)
    (tmp_path / "root" / "sub" / "up").symlink_to(tmp_path / "root")
    (tmp_path / "root" / "dangling").symlink_to(tmp_path / "nowhere")
    manifest_df = trees.write_manifest(
        spark.createDataFrame(
            [("c", f"{tmp_path}/root")], "context string, root string"
        ),
        f"{tmp_path}/out",
    )
    assert sorted(row.path for row in manifest_df.collect()) == ["/sub", "/sub/up"]


def test_archives_are_byte_identical_regardless_of_row_order_and_segmentation(
    spark, odd, tmp_path
):
    files_df = read_table(spark, odd.data_dir, "context_files")
    summaries_df = builds.summarize_contexts(files_df)
    unsegmented_df = archives.pack_contexts(files_df, summaries_df, f"{tmp_path}/whole")
    segmented_df = archives.pack_contexts(
        files_df.orderBy(files_df.path.desc()),
        summaries_df,
        f"{tmp_path}/segments",
        large_bytes=0,
    )
    assert read_archive_bytes(unsegmented_df) == read_archive_bytes(segmented_df)
    assert_same_rows(
        collect_rows(archives.read_members(segmented_df)),
        traffic.pack_build_contexts(odd),
    )
    rejected_df = outputs.read_current(spark, f"{tmp_path}/whole/rejected_contexts")
    assert dict(rejected_df.collect()) == {"unsafe1": "/d/../x", "unsafe2": "/x/"}


def test_build_job_packs_each_requested_context_once(spark, odd, tmp_path):
    build_jobs.build_report(spark, odd.data_dir, str(tmp_path))
    index_df = outputs.read_current(spark, f"{tmp_path}/archives")
    assert sorted(row.context for row in index_df.collect()) == [
        "a/../b",
        "plain",
        "ünï 🚢",
    ]
    archive_paths = sorted(Path(tmp_path).rglob("*.tar"))
    assert len(archive_paths) == 3

    with tmp_path.joinpath("copy").open("w+b") as archive_copy:
        archive_copy.write(read_archive_bytes(index_df)["plain"])
        archive_copy.seek(0)
        with tarfile.open(fileobj=archive_copy) as archive:
            digests = {
                member.name: hashlib.sha256(
                    archive.extractfile(member).read()
                ).hexdigest()
                for member in archive
                if member.isfile()
            }
    assert digests == {
        row[2]: row[6]
        for row in traffic.pack_build_contexts(odd)
        if row[0] == "plain" and not row[3]
    }
