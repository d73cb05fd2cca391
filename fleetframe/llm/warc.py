"""Write, normalise and read web archives in the WARC format.

A WARC file compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalise_archives`` decompresses such a file once and rewrites it with one gzip member per record and a
sidecar index of their offsets. This allows parallel random access to its records.

Executors open the files, so folders must be on shared storage. Each file is either named by the task
attempt that wrote it or renamed on completion, so task failures and retries are safe.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.llm.frames import (
    column,
    get_shuffle_partitions,
    checkpoint_and_cleanup,
    text_or_empty,
)
from fleetframe.sources import filesystem
from fleetframe.sources.files import Locator, Row, make_locator, map_rows

INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"

# DuckDB reference query for validating the output of ``build_page_records``.
REVISITS_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_sha1,
    if(page_id > original, 'revisit', 'response') AS record_type, if(page_id > original, original, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS original FROM pages)
"""

_GZIP_WBITS = 31
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 20
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of a binary column in upper-case base32, as used in WARC headers."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            F.lpad(F.conv(F.substring(digest, 10 * i + 1, 10), 16, 32), 8, "0")
            for i in range(4)
        )
        return F.translate(
            F.concat(*chunks),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return F.transform(F.array(F.sha1(payload)), hex_to_base32)[0]


def build_page_records(
    pages: DataFrame,
    date: str,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build one binary WARC ``record`` per page, with the ISO capture ``date`` and the id ``<urn:page:ID>``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a
    response record. The others become revisit records, which refer to it and keep only their HTTP headers.

    Null HTML is treated as empty and a null URL as ``about:blank``. Whitespace and control characters in a URL
    become ``%20``. Rows that share the lowest id are all responses, as are rows with a null id,
    which get an empty ID. Other columns are ignored.
    """
    payload = text_or_empty(html_col).cast("binary")
    payloads = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        payload.alias("payload"),
    )
    payloads = payloads.withColumn("digest", payload_digest(F.col("payload")))
    duplicate_digests = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), F.max("id").alias("last"))
        .filter(F.col("original") < F.col("last"))
    )

    def format_header(name: str, *parts: Column | str) -> Column:
        """Return a header line, or null if any part of its value is null."""
        return F.concat(
            F.lit(f"{name}: "),
            *(F.lit(part).cast("string") for part in parts),
            F.lit("\r\n"),
        )

    is_revisit = F.coalesce(F.col("id") > F.col("original"), F.lit(False))
    http_header_block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\n"),
        format_header("Content-Type", "text/html; charset=utf-8"),
        format_header("Content-Length", F.length("payload")),
        F.lit("\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    header_block = F.concat_ws(
        "",
        F.lit("WARC/1.1\r\n"),
        format_header("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        format_header(
            "WARC-Record-ID",
            "<urn:page:",
            F.coalesce(F.col("id").cast("string"), F.lit("")),
            ">",
        ),
        format_header("WARC-Date", date),
        format_header(
            "WARC-Target-URI",
            F.regexp_replace(
                F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7f]", "%20"
            ),
        ),
        format_header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        format_header("WARC-Profile", F.when(is_revisit, _REVISIT_PROFILE)),
        format_header(
            "WARC-Refers-To", "<urn:page:", F.when(is_revisit, F.col("original")), ">"
        ),
        format_header("Content-Type", "application/http; msgtype=response"),
        format_header("Content-Length", F.length(http_header_block) + F.length(body)),
        F.lit("\r\n"),
        http_header_block,
    )
    record = F.concat(header_block.cast("binary"), body, F.lit(_RECORD_TERMINATOR))
    return payloads.join(
        checkpoint_and_cleanup(duplicate_digests), "digest", "left"
    ).select(record.alias("record"))


def write_gzip_streams(
    records: DataFrame, folder: str, file_bytes: int = 1 << 30, level: int = 1
) -> DataFrame:
    """Write records to single-stream gzip files and return a DataFrame with the ``path`` of each.

    A file is closed once it holds ``file_bytes`` of records. Use only the returned paths,
    since failed task attempts may leave orphaned files.
    """
    folder = _create_output_folder(records.sparkSession, folder)

    def write_partition(rows: Iterator[Row]) -> Iterator[Row]:
        locate = make_locator()
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            size = 0
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            with _open_atomic(locate, path) as output:
                for row in chain([first_row], rows):
                    output.write(compressor.compress(row["record"]))
                    size += len(row["record"])
                    if size >= file_bytes:
                        break
                output.write(compressor.flush())
            yield {"path": path}

    return checkpoint_and_cleanup(
        map_rows(records.select("record"), write_partition, "path string")
    )


def normalise_archives(archives: DataFrame, folder: str, level: int = 3) -> DataFrame:
    """Rewrite each gzipped WARC file (``path``) into a new ``folder``, with one gzip member per record and an index.

    Returns one row per file with its ``source``, the new ``archive``, ``n_records`` and any ``error``.
    Each file is streamed once by a single task, which buffers one compressed record at a time. Headers and
    content blocks are preserved byte for byte, regardless of the source's gzip member boundaries.

    For a missing, truncated or corrupt file, records before the failure are kept and ``error`` gives the cause.
    Null paths are ignored, duplicate paths are processed once, and an empty file produces an empty archive.
    """
    folder = _create_output_folder(archives.sparkSession, folder)

    def rewrite_partition(rows: Iterator[Row]) -> Iterator[Row]:
        locate = make_locator()
        for row in rows:
            yield _rewrite_archive(locate, row["path"], folder, level)

    paths = checkpoint_and_cleanup(archives.select("path").dropna().distinct())
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    return checkpoint_and_cleanup(
        map_rows(
            partitioned_paths,
            rewrite_partition,
            "source string, archive string, n_records long, error string",
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a normalised folder's indexes: the ``archive``, ``offset``, ``length``, type, id and URL of each record."""
    entries = (
        spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.idx").json(folder)
    )
    archive = F.concat(F.lit(filesystem.qualify_path(spark, folder) + "/"), "file")
    return entries.select(archive.alias("archive"), *entries.drop("file").columns)


def read_records(index: DataFrame) -> DataFrame:
    """Fetch each distinct record referenced by rows from ``read_index``. Filter the index first to limit I/O.

    Each record has its ``archive`` and ``offset``, ``headers`` and ``http_headers`` maps with lower-case keys,
    and ``content``: the payload for an HTTP message, otherwise the whole content block. Records that start
    in the same 1 MiB range of a file are fetched in a single read.
    """

    def read_partition(rows: Iterator[Row]) -> Iterator[Row]:
        locate = make_locator()
        for row in rows:
            first = row["members"][0]
            last = row["members"][-1]
            fs, path = locate(row["archive"])
            with fs.open_input_file(path) as archive:
                data = memoryview(
                    archive.read_at(
                        last["offset"] + last["length"] - first["offset"],
                        first["offset"],
                    )
                )
            for member in row["members"]:
                record = zlib.decompress(
                    data[member["offset"] - first["offset"] :][: member["length"]],
                    _GZIP_WBITS,
                )
                yield {
                    "archive": row["archive"],
                    "offset": member["offset"],
                    **_parse_record(record),
                }

    read_ranges = (
        index.select(
            "archive",
            F.floor(F.col("offset") / _READ_BYTES).alias("read"),
            "offset",
            "length",
        )
        .repartition(get_shuffle_partitions(index.sparkSession), "archive", "read")
        .groupBy("archive", "read")
        .agg(F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("members"))
    )
    headers_schema = "headers map<string, string>, http_headers map<string, string>"
    return map_rows(
        read_ranges,
        read_partition,
        f"archive string, offset long, {headers_schema}, content binary",
    )


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    if filesystem.exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already. Archives are written to a new folder."
        )
    filesystem.make_folder(spark, folder)
    return filesystem.qualify_path(spark, folder)


@contextmanager
def _open_atomic(locate: Locator, location: str) -> Iterator[BinaryIO]:
    """Open a temporary file for writing and rename it to ``location`` on success."""
    fs, path = locate(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as output:
        yield output
    fs.move(temp_path, path)


def _rewrite_archive(locate: Locator, source: str, folder: str, level: int) -> Row:
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:32]}.warc.gz"
    fs, path = locate(source)
    offset, n_records, error = 0, 0, None
    with _open_atomic(locate, f"{folder}/{name}.idx") as index, _open_atomic(
        locate, f"{folder}/{name}"
    ) as archive:
        try:
            with fs.open_input_stream(path, compression=None) as raw, gzip.GzipFile(
                fileobj=raw
            ) as stream:
                for headers, member in _iter_gzip_members(stream, level):
                    entry = {"file": name, "offset": offset, "length": len(member)}
                    entry["record_type"], entry["record_id"] = headers.get(
                        "warc-type"
                    ), headers.get("warc-record-id")
                    entry["url"] = headers.get("warc-target-uri")
                    archive.write(member)
                    index.write(json.dumps(entry).encode() + b"\n")
                    offset, n_records = offset + len(member), n_records + 1
        except (
            FileNotFoundError,
            EOFError,
            ValueError,
            gzip.BadGzipFile,
            zlib.error,
        ) as exc:
            error = f"{type(exc).__name__}: {exc}"
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "n_records": n_records,
        "error": error,
    }


def _iter_gzip_members(
    stream: BinaryIO, level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (headers, gzip member) for each record. Content blocks are delimited only by Content-Length."""
    while header_block := _read_header_block(stream):
        headers = _fields(header_block)
        length = headers.get("content-length", "")
        if not header_block.startswith(b"WARC/") or not length.isdecimal():
            raise ValueError("Expected a WARC record with a Content-Length.")
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        remaining = int(length)
        member_chunks = [compressor.compress(header_block)]
        while remaining:
            chunk = stream.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise EOFError("The file ends within a record.")
            member_chunks.append(compressor.compress(chunk))
            remaining -= len(chunk)
        yield headers, b"".join(
            [
                *member_chunks,
                compressor.compress(_RECORD_TERMINATOR),
                compressor.flush(),
            ]
        )


def _read_header_block(stream: BinaryIO) -> bytes:
    """Skip leading blank lines, then read up to and including the next blank line. Return empty bytes at EOF."""
    header_block = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line not in (b"\r\n", b"\n"):
            header_block += line
        elif header_block:
            return header_block + line
        if len(header_block) >= _MAX_HEADER_BYTES:
            raise ValueError("The headers of a record do not end.")
    if header_block:
        raise EOFError("The file ends within the headers of a record.")
    return header_block


def _fields(header_block: bytes) -> dict[str, str]:
    """Unfold and parse the headers after the first line, keyed by lower-case name. Duplicates keep the last value."""
    lines = (
        header_block.decode(errors="replace")
        .replace("\r\n", "\n")
        .replace("\n ", " ")
        .replace("\n\t", " ")
        .split("\n")
    )
    return {
        name.lower(): value.strip()
        for name, colon, value in (line.partition(":") for line in lines[1:])
        if colon
    }


def _parse_record(record: bytes) -> Row:
    header_block, content = _split_header_and_body(record[: -len(_RECORD_TERMINATOR)])
    headers = _fields(header_block)
    http_header_block = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, content = _split_header_and_body(content)
    return {
        "headers": headers,
        "http_headers": _fields(http_header_block),
        "content": content,
    }


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    header_block, *rest = re.split(rb"\n\r?\n", message, maxsplit=1)
    return header_block, b"".join(rest)
