"""Access individual files from the executors.

Spark's built-in file sources silently skip empty files and names that start with a dot or an
underscore, and they list folders on a single machine. These helpers take a DataFrame of paths instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

Row = dict[str, Any]
Locator = Callable[[str], tuple[fs.FileSystem, str]]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def make_locator() -> Locator:
    """Return a memoized function that resolves a URI or local path to (file system, path)."""

    @lru_cache(maxsize=256)
    def locate(location: str) -> tuple[fs.FileSystem, str]:
        if location.startswith("/"):
            return fs.LocalFileSystem(), location.rstrip("/")
        filesystem, path = fs.FileSystem.from_uri(
            location.replace("s3a://", "s3://", 1)
        )
        return filesystem, path.rstrip("/")

    return locate


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[Row]], Iterator[Row]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each partition's rows through ``func``, in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(row)
            buffered_bytes += len(row.get("content") or b"")
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def with_contents(files_df: DataFrame) -> DataFrame:
    """Add a ``content`` column with the bytes of the file at each row's ``root`` + ``path``.

    It is null for rows marked ``is_dir``, and when the file is missing or permission is denied. Other
    errors fail the task so that Spark retries it.
    """

    def read_files(rows: Iterator[Row]) -> Iterator[Row]:
        locate = make_locator()
        for row in rows:
            filesystem, root = locate(row["root"])
            try:
                if not row.get("is_dir"):
                    with filesystem.open_input_stream(
                        root + row["path"], compression=None
                    ) as stream:
                        row["content"] = stream.read()
            except (FileNotFoundError, PermissionError):
                row["content"] = None
            yield row

    return map_rows(
        files_df,
        read_files,
        StructType([*files_df.schema, StructField("content", BinaryType())]),
    )
