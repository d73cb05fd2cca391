"""File ingestion jobs. These read from explicit source paths instead of a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetframe.sources import capture_files, dumps, outputs, trees


def read_captures(
    spark: SparkSession,
    output_dir: str,
    *,
    json_dirs: Sequence[str] = (),
    parquet_dirs: Sequence[str] = (),
) -> DataFrame:
    """Load JSON Lines and Parquet capture files into one validated, deduplicated table.

    Other jobs can then use ``output_dir`` as their data directory.
    """
    return capture_files.load(spark, output_dir, json_dirs, parquet_dirs)


def read_response_dumps(
    spark: SparkSession, index: str, dump_dir: str, output_dir: str
) -> DataFrame:
    """Load response dumps (one per file) into the ``responses`` table, decoding each with its charset.

    ``index`` is a Parquet table with a ``file_name`` and ``charset`` per file; its other columns are preserved.
    """
    return outputs.publish(
        dumps.read_dumps(spark.read.parquet(index), dump_dir), f"{output_dir}/responses"
    )


def scan_build_contexts(spark: SparkSession, roots: str, output_dir: str) -> DataFrame:
    """Recursively scan build context directories into the ``manifest`` table, including file contents.

    ``roots`` is a Parquet table of (context, root). Roots that cannot be listed are reported in ``unlisted``.
    """
    return trees.write_manifest(spark.read.parquet(roots), output_dir)
