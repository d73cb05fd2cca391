"""Pack build contexts into reproducible tar archives and read them back.

Members are sorted by path and have no owner or timestamp metadata, so the same rows always produce
identical bytes. They are streamed to storage, so a context is never fully loaded into memory.
"""

from __future__ import annotations

import hashlib
import shutil
import tarfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe.sources import filesystem, outputs
from fleetframe.sources.files import Row, make_locator, map_rows
from fleetframe.sources.scratch import materialize, new_folder

FILE_MODE, DIRECTORY_MODE = 0o644, 0o755
# Contexts whose ``delivered_bytes`` exceeds this threshold are sorted and encoded across multiple tasks.
LARGE_CONTEXT_BYTES = 256 << 20

_ARCHIVES_SCHEMA = "context string, root string, path string"
_SEGMENTS_SCHEMA = "context string, first_path string, segment string"
_MEMBERS_SCHEMA = (
    "context string, pos int, name string, is_dir boolean, mode int, size bigint, sha256 string, "
    "owner string, uid int, gid int, mtime bigint"
)
_END_OF_ARCHIVE = bytes(2 * tarfile.BLOCKSIZE)


def pack_contexts(
    context_files: DataFrame,
    summaries: DataFrame,
    output_dir: str,
    large_bytes: int = LARGE_CONTEXT_BYTES,
) -> DataFrame:
    """Write an archive for each context that has no unsafe paths, and return the archive locations.

    ``summaries`` is the materialized result of ``builds.summarize_contexts``. The returned (context, root, path)
    rows are written to the ``archives`` table in ``output_dir``, and unsafe contexts to ``rejected_contexts``.
    """
    spark = context_files.sparkSession
    folder = filesystem.qualify_path(spark, f"{output_dir}/tar/{uuid.uuid4().hex}")
    is_unsafe = F.col("unsafe_path").isNotNull()
    is_large = F.col("delivered_bytes") > large_bytes
    outputs.publish(
        summaries.filter(is_unsafe).select("context", "unsafe_path"),
        f"{output_dir}/rejected_contexts",
    )

    default_mode = F.when(F.col("is_dir"), DIRECTORY_MODE).otherwise(FILE_MODE)
    members = context_files.select(
        "context",
        "path",
        "is_dir",
        F.coalesce("mode", default_mode).alias("mode"),
        "content",
    )
    small_members = members.join(
        summaries.filter(is_unsafe | is_large), "context", "left_anti"
    )
    sorted_members = small_members.repartition("context").sortWithinPartitions(
        "context", "path"
    )
    archives = map_rows(
        sorted_members, partial(_write_archives, folder=folder), _ARCHIVES_SCHEMA
    )

    large_contexts = summaries.filter(is_large & ~is_unsafe)
    if large_contexts.isEmpty():
        return outputs.publish(archives, f"{output_dir}/archives")
    staging = new_folder(spark, "tar-segments")
    large_members = members.join(large_contexts, "context", "left_semi")
    large_archives = _pack_in_segments(
        large_members, filesystem.qualify_path(spark, staging), folder
    )
    published_archives = outputs.publish(
        archives.union(large_archives), f"{output_dir}/archives"
    )
    filesystem.remove_run_owned_folder(spark, staging)
    return published_archives


def read_members(archives: DataFrame) -> DataFrame:
    """Return one row per archive member, with its header fields and the SHA-256 of its content."""
    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    return map_rows(
        archives.repartition(num_partitions, "context"), _read_members, _MEMBERS_SCHEMA
    )


def _pack_in_segments(members: DataFrame, staging: str, folder: str) -> DataFrame:
    """Encode path ranges as tar segments in parallel, then concatenate each context's segments in one task."""
    sorted_members = (
        members.distinct()
        .repartitionByRange("context", "path")
        .sortWithinPartitions("context", "path")
    )
    segments = materialize(
        map_rows(
            sorted_members, partial(_write_segments, folder=staging), _SEGMENTS_SCHEMA
        )
    )
    segments_by_context = segments.groupBy("context").agg(
        F.sort_array(F.collect_list(F.struct("first_path", "segment")))[
            "segment"
        ].alias("segments")
    )
    num_partitions = members.sparkSession.sparkContext.defaultParallelism
    return map_rows(
        segments_by_context.repartition(num_partitions),
        partial(_concat_segments, staging=staging, folder=folder),
        _ARCHIVES_SCHEMA,
    )


def _write_archives(members: Iterator[Row], folder: str) -> Iterator[Row]:
    storage, root = make_locator()(folder)
    for context, rows in groupby(members, itemgetter("context")):
        path = _archive_path(context)
        with _open_atomic(storage, root, path) as archive:
            _write_members(archive, rows)
            archive.write(_END_OF_ARCHIVE)
        yield {"context": context, "root": folder, "path": path}


def _write_segments(members: Iterator[Row], folder: str) -> Iterator[Row]:
    storage, root = make_locator()(folder)
    for context, rows in groupby(members, itemgetter("context")):
        path = f"/{uuid.uuid4().hex}"
        with _open_atomic(storage, root, path) as segment:
            first_path = _write_members(segment, rows)
        yield {"context": context, "first_path": first_path, "segment": path}


def _concat_segments(
    contexts: Iterator[Row], staging: str, folder: str
) -> Iterator[Row]:
    locate = make_locator()
    source_storage, source_root = locate(staging)
    for row in contexts:
        path = _archive_path(row["context"])
        with _open_atomic(*locate(folder), path) as archive:
            for segment in row["segments"]:
                with source_storage.open_input_stream(source_root + segment) as stream:
                    shutil.copyfileobj(stream, archive, 8 << 20)
            archive.write(_END_OF_ARCHIVE)
        yield {"context": row["context"], "root": folder, "path": path}


def _write_members(stream: BinaryIO, rows: Iterator[Row]) -> str | None:
    """Write sorted rows as tar members, deduplicated by path, and return the first path."""
    first_path = None
    for path, path_rows in groupby(rows, itemgetter("path")):
        row = next(path_rows)
        content = b"" if row["is_dir"] else row["content"] or b""
        header = tarfile.TarInfo(path[1:])
        header.type = tarfile.DIRTYPE if row["is_dir"] else tarfile.REGTYPE
        header.mode, header.size = row["mode"], len(content)
        stream.write(header.tobuf(tarfile.PAX_FORMAT, "utf-8"))
        stream.write(content)
        stream.write(bytes(-len(content) % tarfile.BLOCKSIZE))
        first_path = first_path or path
    return first_path


def _read_members(archives: Iterator[Row]) -> Iterator[Row]:
    locate = make_locator()
    for row in archives:
        storage, root = locate(row["root"])
        with (
            storage.open_input_stream(root + row["path"]) as stream,
            tarfile.open(fileobj=stream, mode="r|", encoding="utf-8") as archive,
        ):
            for pos, member in enumerate(archive):
                content = archive.extractfile(member)
                digest = (
                    hashlib.file_digest(content, "sha256").hexdigest()
                    if content
                    else None
                )
                yield {
                    "context": row["context"],
                    "pos": pos,
                    "name": member.name,
                    "is_dir": member.isdir(),
                    "mode": member.mode,
                    "size": member.size,
                    "sha256": digest,
                    "owner": member.uname,
                    "uid": member.uid,
                    "gid": member.gid,
                    "mtime": int(member.mtime),
                }


def _archive_path(context: str) -> str:
    """Build a readable, filesystem-safe and unique archive path for any context name."""
    return f"/{quote(context, safe='')[:100]}-{hashlib.sha256(context.encode()).hexdigest()[:16]}.tar"


@contextmanager
def _open_atomic(storage: fs.FileSystem, root: str, path: str) -> Iterator[BinaryIO]:
    """Write to a per-attempt temp file, then rename it, so failed or retried tasks leave no partial file at ``path``."""
    storage.create_dir(root)
    temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
    with storage.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    storage.move(temp_path, root + path)
