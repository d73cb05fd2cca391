"""File and folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class RunOwnedFolder(str):
    """A path generated by ``new_run_owned_folder`` in this run. Only paths of this type can be deleted."""

    def __truediv__(self, name: str) -> RunOwnedFolder:
        return RunOwnedFolder(f"{self}/{name}")


def new_run_owned_folder(prefix: str) -> RunOwnedFolder:
    """Return a unique path: ``prefix`` followed by a random UUID."""
    return RunOwnedFolder(f"{prefix}{uuid.uuid4().hex}")


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve(spark, location)
    return filesystem.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI that resolves identically on every executor."""
    filesystem, path = _resolve(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve(spark, location)
    filesystem.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve(spark, location)
    filesystem.create(path, False).close()


def list_names(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the direct children of ``parent``, or an empty list if it does not exist."""
    filesystem, path = _resolve(spark, parent)
    statuses = filesystem.listStatus(path) if filesystem.exists(path) else []
    return sorted(status.getPath().getName() for status in statuses)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str, prefix: str = ""
) -> list[str]:
    """Return the names of the direct subfolders of ``parent`` that start with ``prefix`` and contain ``file_name``."""
    filesystem, pattern = _resolve(
        spark, f"{escape_glob(parent)}/{prefix}*/{file_name}"
    )
    return [
        status.getPath().getParent().getName()
        for status in filesystem.globStatus(pattern) or []
    ]


def escape_glob(location: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", location)


def commit_files(spark: SparkSession, location: RunOwnedFolder, target: str) -> None:
    """Move the files of a run-owned folder into ``target``, like an output committer. Nothing is overwritten."""
    if not isinstance(location, RunOwnedFolder):
        raise TypeError(f"{location} was not made by this run, so it is not moved.")
    (filesystem, source), (_, destination) = _resolve(spark, location), _resolve(
        spark, target
    )

    def move(source, destination) -> None:
        if filesystem.isDirectory(destination):
            for status in filesystem.listStatus(source):
                move(
                    status.getPath(),
                    destination.suffix(f"/{status.getPath().getName()}"),
                )
        elif not filesystem.rename(source, destination):
            raise OSError(f"Cannot move {source} to {destination}")

    filesystem.mkdirs(destination)
    if filesystem.exists(source):
        move(source, destination)


def remove_run_owned_folder(spark: SparkSession, location: RunOwnedFolder) -> None:
    """Recursively delete a run-owned folder. Plain paths from callers, config or data are rejected."""
    if not isinstance(location, RunOwnedFolder):
        raise TypeError(f"{location} was not made by this run, so it is not removed.")
    filesystem, path = _resolve(spark, location)
    filesystem.delete(path, True)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
