"""Recursively scan build-context folders into a single manifest of files and directories."""

from __future__ import annotations

import os
import stat
from collections import deque
from collections.abc import Iterator
from functools import partial, reduce
from pathlib import PurePosixPath

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetframe import schemas
from fleetframe.sources import outputs
from fleetframe.sources.files import Row, make_locator, map_rows, with_contents
from fleetframe.sources.scratch import materialize

ENTRIES_PER_WALK = 50_000
BYTES_PER_TASK = 128 << 20

_ENTRY_SCHEMA = (
    "context string, root string, path string, is_dir boolean, size bigint, mode int, "
    "unvisited boolean, error_reason string"
)
_ERROR_REASONS = {
    FileNotFoundError: "not_found",
    NotADirectoryError: "not_a_directory",
    PermissionError: "forbidden",
}


def write_manifest(roots: DataFrame, output_dir: str) -> DataFrame:
    """Scan the directory trees into the ``manifest`` table, including file contents, and return its listing.

    Roots and directories that cannot be listed are written to the ``unlisted`` table with an ``error_reason``.
    """
    entries = list_entries(roots)
    unlisted_df = entries.dropna(subset="error_reason").select(
        "context", "root", "path", "error_reason"
    )
    outputs.publish(unlisted_df, f"{output_dir}/unlisted")
    manifest_df = outputs.publish(
        _read_file_contents(entries), f"{output_dir}/manifest"
    )
    return manifest_df.select(
        "context", "path", "is_dir", "size", F.sha2("content", 256).alias("sha256")
    )


def scan_trees(roots: DataFrame, entries_per_walk: int = ENTRIES_PER_WALK) -> DataFrame:
    """Return all files and directories under each (context, root), with the ``context_files`` schema.

    File reads are spread evenly across tasks, regardless of context. ``mode`` is null where the
    file system has no permission bits. Use ``list_entries`` to find paths that could not be listed.
    """
    return _read_file_contents(list_entries(roots, entries_per_walk))


def _read_file_contents(entries: DataFrame) -> DataFrame:
    entries = entries.filter(F.col("error_reason").isNull())
    total_bytes = entries.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(
        entries.sparkSession.sparkContext.defaultParallelism,
        total_bytes // BYTES_PER_TASK,
    )
    files_df = with_contents(entries.repartition(num_partitions, "context", "path"))
    sized_df = files_df.withColumn(
        "size", F.coalesce(F.octet_length("content"), "size")
    )
    return sized_df.select(*schemas.column_names("context_files"))


def list_entries(
    roots: DataFrame, entries_per_walk: int = ENTRIES_PER_WALK
) -> DataFrame:
    """List the directory trees in parallel on the executors.

    After ``entries_per_walk`` entries, a walk returns its unvisited directories, and the next pass
    redistributes them across all tasks. Small trees take one pass, and no single task lists a huge tree.
    A root or directory that cannot be listed produces a row with an ``error_reason``.
    """
    num_partitions = roots.sparkSession.sparkContext.defaultParallelism
    pending_df = roots.select("context", "root", F.lit("").alias("path")).distinct()
    listings = []
    while not listings or not pending_df.isEmpty():
        walk = partial(_walk, limit=entries_per_walk)
        listing_df = materialize(
            map_rows(
                pending_df.repartition(num_partitions, "context", "path"),
                walk,
                _ENTRY_SCHEMA,
            )
        )
        listings.append(listing_df.filter(~F.col("unvisited")).drop("unvisited"))
        pending_df = listing_df.filter("unvisited").select("context", "root", "path")
    return reduce(DataFrame.union, listings)


def _walk(starts: Iterator[Row], limit: int) -> Iterator[Row]:
    locate = make_locator()
    for start in starts:
        try:
            filesystem, root = locate(start["root"] or "")
        except ValueError:
            yield {**start, "unvisited": False, "error_reason": "invalid_root"}
            continue
        is_local = isinstance(filesystem, fs.LocalFileSystem)
        directories = deque([start["path"]])
        entry_count = 0
        while directories and entry_count < limit:
            directory = directories.popleft()
            try:
                listing = filesystem.get_file_info(fs.FileSelector(root + directory))
            except tuple(_ERROR_REASONS) as error:
                yield {
                    **start,
                    "path": directory,
                    "unvisited": False,
                    "error_reason": _ERROR_REASONS[type(error)],
                }
                continue
            for info in listing:
                is_dir = info.type == fs.FileType.Directory
                if not (is_dir or info.is_file):
                    continue
                path = f"{directory}/{info.base_name}"
                mode = stat.S_IMODE(os.stat(info.path).st_mode) if is_local else None
                yield {
                    **start,
                    "path": path,
                    "is_dir": is_dir,
                    "size": info.size or 0,
                    "mode": mode,
                    "unvisited": False,
                }
                entry_count += 1
                if is_dir and not (is_local and _is_symlink_cycle(root, path)):
                    directories.append(path)
        for directory in directories:
            yield {**start, "path": directory, "unvisited": True}


def _is_symlink_cycle(root: str, path: str) -> bool:
    """Return whether a directory is a symlink to one of its ancestors in the walk."""
    ancestors = (f"{root}{parent}" for parent in PurePosixPath(path).parents)
    return os.path.islink(root + path) and any(
        os.path.samefile(root + path, ancestor) for ancestor in ancestors
    )
