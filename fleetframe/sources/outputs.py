"""Write outputs so that a job can be interrupted at any point and safely rerun.

Nothing is overwritten or deleted. A *versioned* output gets a new subfolder per write, which becomes
visible once it has a commit marker; readers never see partial results, and a failed rerun leaves the
previous version intact. An *append-only* table is plain Parquet to which only missing rows are added.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.times import to_utc_date
from fleetframe.sources import filesystem, portions

DAY_COLUMN = "capture_date"
_COMMIT_MARKER = "_COMMITTED"
_DAY_MICROS = 86_400_000_000


def commit(
    df: DataFrame, output: str, label: str, file_format: str = "parquet"
) -> filesystem.RunOwnedFolder:
    """Write ``df`` as the version ``label`` of an output and return its folder."""
    folder = filesystem.new_run_owned_folder(f"{output}/{label}.")
    df.write.format(file_format).save(folder)
    filesystem.touch(df.sparkSession, f"{folder}/{_COMMIT_MARKER}")
    return folder


def list_versions(spark: SparkSession, output: str) -> dict[str, str]:
    """Return the folders of an output's committed versions, keyed and sorted by label."""
    names = filesystem.list_folders_containing(spark, output, _COMMIT_MARKER)
    return dict(sorted((name.rpartition(".")[0], f"{output}/{name}") for name in names))


def get_next_version_label(spark: SparkSession, output: str) -> str:
    return format_sequence_label(
        max(map(int, list_versions(spark, output)), default=0) + 1
    )


def format_sequence_label(number: int) -> str:
    return f"{number:010d}"


def publish(df: DataFrame, output: str) -> DataFrame:
    """Write ``df`` as the current version of a table and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        commit(df, output, get_next_version_label(spark, output))
    )


def publish_json(df: DataFrame, output: str) -> DataFrame:
    """Like ``publish``, but write JSON Lines with the ``body`` column embedded as raw JSON."""
    spark = df.sparkSession
    metadata_json = F.to_json(
        F.struct(*df.drop("body").columns), {"ignoreNullFields": "false"}
    )
    lines_df = df.select(
        F.concat(
            F.regexp_replace(metadata_json, r"\}\z", ',"body":'), "body", F.lit("}")
        )
    )
    return spark.read.schema(df.schema).json(
        commit(lines_df, output, get_next_version_label(spark, output), "text")
    )


def publish_files(
    spark: SparkSession, files: filesystem.RunOwnedFolder, output: str
) -> None:
    """Publish files staged by this run as the current version of a table, without rewriting them."""
    folder = filesystem.new_run_owned_folder(
        f"{output}/{get_next_version_label(spark, output)}."
    )
    filesystem.commit_files(spark, files, folder)
    filesystem.touch(spark, f"{folder}/{_COMMIT_MARKER}")


def read_current(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version of an output."""
    folders = list(list_versions(spark, output).values())
    if not folders:
        raise FileNotFoundError(f"No complete version in {output}")
    return spark.read.format(file_format).load(folders[-1])


def read_or_empty(df: DataFrame, table_path: str) -> DataFrame:
    """Read an append-only table with the schema of ``df``, or return an empty DataFrame if it does not exist."""
    spark = df.sparkSession
    if not filesystem.exists(spark, table_path):
        return spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema)
        )
    return spark.read.schema(df.schema).parquet(table_path).select(*df.columns)


def find_missing_rows(
    df: DataFrame,
    table_path: str,
    key: Sequence[str],
    periods: DailyTimeRanges | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` is not yet in the table.

    If the table is partitioned by ``capture_date``, the scan is pruned to the time ranges of ``df``.
    Computing those takes an extra pass over ``df``, unless ``periods`` is given or the table is new.
    """
    if not filesystem.exists(df.sparkSession, table_path):
        return df
    existing_df = read_or_empty(df, table_path)
    if DAY_COLUMN in df.columns:
        existing_df = existing_df.filter((periods or DailyTimeRanges.of(df)).times())
    return df.join(existing_df, list(key), "left_anti").select(*df.columns)


def append_missing(
    df: DataFrame, table_path: str, key: Sequence[str], cluster_by: Sequence[str] = ()
) -> DataFrame:
    """Append the rows that are not yet in the table, and return the table. ``key`` must be unique in ``df``.

    Each file is sorted by ``cluster_by``, then ``key``, to enable data skipping for filters on those columns.
    """
    append(find_missing_rows(df, table_path, key), table_path, [*cluster_by, *key])
    return read_or_empty(df, table_path)


def deduplicate_and_append(
    df: DataFrame,
    table_path: str,
    key: Sequence[str],
    cluster_by: Sequence[str] = (),
    periods: DailyTimeRanges | None = None,
) -> DataFrame:
    """Like ``append_missing``, for bulk loads of flat rows that have a ``capture_date`` and may contain duplicates.

    A single shuffle deduplicates the rows and clusters them by day. Sizing it takes an extra pass over ``df``.
    """
    new_df = portions.distinct(
        find_missing_rows(df, table_path, key, periods),
        [F.col(DAY_COLUMN)],
        key,
        part_of=df,
    )
    new_df.sortWithinPartitions(DAY_COLUMN, *cluster_by, *key).write.mode(
        "append"
    ).partitionBy(DAY_COLUMN).parquet(table_path)
    return read_or_empty(df, table_path)


def append(
    df: DataFrame,
    table_path: str,
    sort_by: Sequence[str],
    partition_by: str = DAY_COLUMN,
) -> None:
    """Append ``df`` to a table, sorted by ``sort_by`` and partitioned by ``partition_by`` if it has that column."""
    partition_cols = [partition_by] if partition_by in df.columns else []
    # Rebalance to write few files per partition and to split partitions that are too large for one task.
    clustered_df = df.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, *sort_by
    )
    clustered_df.write.mode("append").partitionBy(*partition_cols).parquet(table_path)


def with_capture_date(df: DataFrame, timestamp_col: str = "ts") -> DataFrame:
    return df.withColumn(DAY_COLUMN, to_utc_date(timestamp_col))


@dataclass(frozen=True)
class DailyTimeRanges:
    """The minimum and maximum timestamp of a set of rows per day, in epoch microseconds.

    There is only one range per date partition written. A single overall range could span the entire
    history as soon as one host's clock is wrong.
    """

    bounds: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame) -> DailyTimeRanges:
        micros = F.unix_micros("ts")
        daily_bounds = (
            df.groupBy(to_utc_date("ts")).agg(F.min(micros), F.max(micros)).collect()
        )
        return cls(tuple(sorted((start, end) for _, start, end in daily_bounds)))

    def widened(self, margin: timedelta) -> DailyTimeRanges:
        micros = margin // timedelta(microseconds=1)
        return DailyTimeRanges(
            tuple((start - micros, end + micros) for start, end in self.bounds)
        )

    def days(self) -> Column:
        """Return a predicate matching each ``capture_date`` that overlaps a range."""
        days = {
            day
            for start, end in self.bounds
            for day in range(start // _DAY_MICROS, end // _DAY_MICROS + 1)
        }
        return F.unix_date(DAY_COLUMN).isin(sorted(days))

    def times(self) -> Column:
        """Return a predicate matching each ``ts`` within a range. It allows partition pruning and file skipping."""
        return self.days() & _build_range_filter(self.bounds)


def _build_range_filter(bounds: Sequence[tuple[int, int]]) -> Column:
    """OR the range predicates as a balanced tree, so the expression stays shallow even for years of daily ranges."""
    if len(bounds) > 1:
        return _build_range_filter(bounds[: len(bounds) // 2]) | _build_range_filter(
            bounds[len(bounds) // 2 :]
        )
    return (
        F.col("ts").between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds[0]))
        if bounds
        else F.lit(False)
    )
