import base64
import gzip
import hashlib
from pathlib import Path

import duckdb
import pytest

from fleetframe.llm import warc
from tests.llm.texts import make_df, generate_text

PAGE_SCHEMA = "page_id long, url string, html string"
DATE = "2025-03-03T00:00:00Z"


def record(name, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:{name}>\r\ncontent-length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def round_trip_pages(pages_df, folder, **options):
    streams = warc.write_gzip_streams(
        warc.build_page_records(pages_df, DATE, **options),
        f"{folder}/streams",
        file_bytes=2_000,
    )
    assert (
        warc.normalise_archives(streams, f"{folder}/members")
        .filter("error IS NOT NULL")
        .isEmpty()
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, f"{folder}/members")
    ).collect()


def test_round_trips_edge_case_pages_and_deduplicates_payloads(spark, tmp_path):
    pages = [
        (n, f"http://example.org/{n}", "<p>à la mode</p>") for n in range(30, 10, -1)
    ]
    pages += [
        (1, None, None),
        (2, "http://example.org/a b\r\nWARC-Type: x", ""),
        (3, "é", generate_text(1, 300_000)),
    ]
    pages += [*[(4, "twice", "\r\n\r\nWARC/1.1\r\n\r\n")] * 2, (None, "no id", "")]
    pages_df = make_df(
        spark, pages, PAGE_SCHEMA, clashing=["digest", "original", "record"]
    )
    records = round_trip_pages(pages_df, tmp_path)

    connection = duckdb.connect().register("pages", pages_df.toArrow())
    expected = [
        (
            f"<urn:page:{page_id or ''}>",
            record_type,
            original_id and f"<urn:page:{original_id}>",
            size,
            sha1,
        )
        for page_id, size, sha1, record_type, original_id in connection.execute(
            warc.REVISITS_SQL
        ).fetchall()
    ]
    actual = []
    for row in records:
        headers, size = row.headers, int(row.http_headers["content-length"])
        sha1 = base64.b32decode(
            headers["warc-payload-digest"].removeprefix("sha1:")
        ).hex()
        assert (
            hashlib.sha1(row.content).hexdigest() == sha1
            if headers["warc-type"] == "response"
            else not row.content
        )
        actual.append(
            (
                headers["warc-record-id"],
                headers["warc-type"],
                headers.get("warc-refers-to"),
                size,
                sha1,
            )
        )
    assert sorted(actual) == sorted(expected)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages_df = make_df(
        spark,
        [(n, "u", "tiny" if n < 2 else "large enough") for n in range(4)],
        PAGE_SCHEMA,
    )
    records = warc.build_page_records(pages_df, DATE, min_revisit_bytes=5).collect()
    assert sum(b"WARC-Type: revisit" in row.record for row in records) == 1


def test_writes_one_gzip_member_per_record_and_reports_corrupt_files(spark, tmp_path):
    records = [
        record("a", b"first"),
        record("b", b""),
        record("c", bytes(range(256)) * 9000),
    ]
    warc_bytes = b"".join(records)
    # The truncated and wrong-format files are intentionally invalid.
    files = {
        "whole": (gzip.compress(warc_bytes), 3, None),
        "mixed members": (
            gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:]),
            3,
            None,
        ),
        "empty": (b"", 0, None),
        "cut stream": (gzip.compress(warc_bytes)[:-2000], 2, "EOFError"),
        "cut record": (gzip.compress(warc_bytes[:-100]), 2, "EOFError"),
        "no warc": (gzip.compress(b"hello\n\n"), 0, "ValueError"),
        "no gzip": (warc_bytes, 0, "BadGzipFile"),
        "missing": (None, 0, "FileNotFoundError"),
    }
    for name, (content, _, _) in files.items():
        if content is not None:
            (tmp_path / name).write_bytes(content)
    paths_df = make_df(
        spark,
        [(None,), *[(str(tmp_path / name),) for name in [*files, "whole"]]],
        "path string",
    )
    report = warc.normalise_archives(paths_df, f"{tmp_path}/members").collect()
    index = warc.read_index(spark, f"{tmp_path}/members").orderBy("offset").collect()
    assert len(report) == len(files)
    for row in report:
        _, n_records, error = files[Path(row.source).name]
        assert (row.n_records, row.error and row.error.split(":")[0]) == (
            n_records,
            error,
        )
        content = (tmp_path / "members" / Path(row.archive).name).read_bytes()
        entries = [entry for entry in index if entry.archive == row.archive]
        assert [
            gzip.decompress(content[entry.offset :][: entry.length])
            for entry in entries
        ] == records[:n_records]
        assert [entry.record_id for entry in entries] == [
            "<urn:a>",
            "<urn:b>",
            "<urn:c>",
        ][:n_records]
        assert sum(entry.length for entry in entries) == len(content)
    with pytest.raises(FileExistsError):
        warc.normalise_archives(paths_df, f"{tmp_path}/members")


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip_pages(make_df(spark, [], PAGE_SCHEMA), tmp_path) == []
