"""Decode captures once into typed Parquet tables, so downstream jobs do not need to parse JSON.

A folder contains one table per record type, plus ``logs`` and ``quarantine``, all partitioned by day.
The ``lists`` table tracks every container and image list response, since an empty list produces no records.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.functions.calls import is_ok
from fleetframe.functions.times import to_utc_date
from fleetframe.operators import decode, logs, quarantine
from fleetframe.operators.ordered import get_last_per_group
from fleetframe.schemas import CAPTURES, RECORD_KEY, ROW_KEY
from fleetframe.sources import filesystem, outputs, portions
from fleetframe.sources.filesystem import RunOwnedFolder
from fleetframe.sources.scratch import run_concurrently, staged, temporary

# Target table for each operation's responses.
TABLE_BY_OP = {
    "container_list": "containers",
    "container_inspect": "inspections",
    "container_create": "create_responses",
    "container_logs": "logs",
    "image_list": "images",
    "image_get": "images",
    "image_pull": "transfer_messages",
    "image_push": "transfer_messages",
    "image_build": "build_messages",
    "image_remove": "removal_messages",
}

_TRANSPORT_COLUMNS = ("http_status", "chunked", "is_last", "channel", "received_at")


def load(
    captures: DataFrame, folder: str, unreadable_df: DataFrame | None = None
) -> DataFrame:
    """Append new records to the tables in ``folder``, and the rejects in ``unreadable_df`` to its quarantine.

    Returns the counts of stored accepted records, rejected records and distinct hosts per table and day.
    Only the days present in ``captures`` are read and counted, so load cost does not grow with history.
    Each row is shuffled once, and each record is decoded and written once.
    """
    spark = captures.sparkSession
    extra_rejects = (
        []
        if unreadable_df is None
        else [unreadable_df.filter(F.col("op").isin(*TABLE_BY_OP))]
    )
    periods = outputs.DailyTimeRanges.of(
        reduce(
            DataFrame.union,
            (df.select("ts") for df in (captures.filter(is_ok()), *extra_rejects)),
        )
    )

    def append_records(name: str, records: DataFrame) -> DataFrame:
        key = [column for column in RECORD_KEY if column in records.columns]
        return outputs.append_missing(
            outputs.with_capture_date(records), f"{folder}/{name}", key
        )

    def append_logs() -> DataFrame:
        chunks = outputs.with_capture_date(_log_chunks(captures))
        return outputs.deduplicate_and_append(
            chunks, f"{folder}/logs", ROW_KEY, periods=periods
        )

    with by_op(captures) as rows, staging_in(spark, folder) as staging:

        def load_table(name: str) -> tuple[DataFrame, list[DataFrame]]:
            if name == "logs":
                return _with_table_name(append_logs(), name), []
            records = outputs.with_capture_date(decode_table_records(rows, name))
            table_path = f"{folder}/{name}"
            valid_folder, invalid_df = write_split_by_validity(
                outputs.find_missing_rows(records, table_path, RECORD_KEY, periods),
                staging / name,
            )
            filesystem.commit_files(spark, valid_folder, table_path)
            rejects_df = quarantine.rejected(
                invalid_df, filter_rows_for_table(rows, name)
            )
            return _with_table_name(outputs.read_or_empty(records, table_path), name), [
                rejects_df
            ]

        tables, rejects = zip(
            *run_concurrently(spark, load_table, [*decode.RECORD_TABLES, "logs"])
        )
        table_name = F.create_map(
            *(F.lit(name) for entry in TABLE_BY_OP.items() for name in entry)
        )[F.col("op")]
        all_rejects_df = reduce(DataFrame.unionByName, sum(rejects, extra_rejects))
        quarantine_df = append_records(
            "quarantine", all_rejects_df.withColumn("table_name", table_name)
        )
        # Write this table last, so readers only see a list after its elements are stored.
        append_records("lists", _select_list_responses(rows))

    accepted_dfs = [_to_ledger_rows(table, valid=True) for table in tables]
    audit_df = reduce(
        DataFrame.union, accepted_dfs, _to_ledger_rows(quarantine_df, valid=False)
    ).filter(periods.days())
    return audit_df.groupBy("table_name", outputs.DAY_COLUMN).agg(
        F.count_if("valid").alias("accepted"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_distinct("host").alias("hosts"),
    )


@contextmanager
def by_op(captures: DataFrame) -> Iterator[DataFrame]:
    """Deduplicate the rows to decode and stage them partitioned by op, so each decoder scans only its own ops.

    Rows are clustered by day. Within the block, each task reads at most one staged file, because
    ``write_split_by_validity`` sorts all of a task's records.
    """
    deduplicated_df = portions.distinct(
        captures.filter(is_ok(*decode.DECODED_OPS)),
        [F.col("op"), to_utc_date("ts")],
        ROW_KEY,
    )
    with staged(
        deduplicated_df.sortWithinPartitions("op", "ts", *ROW_KEY), "op"
    ) as rows:
        with portions.read_apart(rows.sparkSession):
            yield rows


@contextmanager
def staging_in(spark: SparkSession, folder: str) -> Iterator[RunOwnedFolder]:
    """Yield a temporary staging folder inside ``folder``, so files can be moved into its tables without copying."""
    with temporary(
        spark, filesystem.new_run_owned_folder(f"{folder}/staging-")
    ) as staging:
        yield staging


def write_split_by_validity(
    records: DataFrame, folder: RunOwnedFolder
) -> tuple[RunOwnedFolder, DataFrame]:
    """Write decoded records in one pass. Returns the folder of valid records and a DataFrame of invalid ones.

    Both share a schema, so valid records also have the rejection detail columns, set to null.
    """
    valid = decode.is_valid()
    reject_cols = set(records.columns) - set(
        quarantine.get_valid_records(records).columns
    )
    output_df = records.withColumns(
        {name: F.when(~valid, F.col(name)) for name in reject_cols}
    )
    date_cols = [outputs.DAY_COLUMN] if outputs.DAY_COLUMN in records.columns else []
    output_df.withColumn("valid", valid).write.partitionBy("valid", *date_cols).parquet(
        folder
    )
    return folder / "valid=true", outputs.read_or_empty(
        output_df, folder / "valid=false"
    )


def filter_rows_for_table(rows: DataFrame, name: str) -> DataFrame:
    """Return the capture rows whose op maps to the table ``name``."""
    return rows.filter(
        F.col("op").isin([op for op, table in TABLE_BY_OP.items() if table == name])
    )


def decode_table_records(rows: DataFrame, name: str) -> DataFrame:
    """Decode valid and invalid records for one of ``decode.RECORD_TABLES``, dropping data that is not stored."""
    return quarantine.clear_valid_bodies(decode.RECORD_TABLES[name](rows)).drop(
        *_TRANSPORT_COLUMNS
    )


def is_load_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a load into ``folder`` has finished."""
    return filesystem.exists(spark, f"{folder}/lists")


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a record table, ``logs`` or ``lists``. The schema comes from the decoder, so the table may be empty."""
    empty_df = spark.createDataFrame([], CAPTURES)
    if name in decode.RECORD_TABLES:
        schema_df = quarantine.get_valid_records(decode_table_records(empty_df, name))
    else:
        schema_df = {"logs": _log_chunks, "lists": _select_list_responses}[name](
            empty_df
        )
    return spark.read.schema(outputs.with_capture_date(schema_df).schema).parquet(
        f"{folder}/{name}"
    )


def read_latest_list_records(
    spark: SparkSession, folder: str, name: str, op: str
) -> DataFrame:
    """Read a table's records from each host's latest ``op`` list response."""
    latest_lists_df = get_last_per_group(
        read(spark, folder, "lists").filter(F.col("op") == op), ["host"]
    )
    return read(spark, folder, name).join(
        latest_lists_df, [outputs.DAY_COLUMN, *ROW_KEY], "left_semi"
    )


def _log_chunks(rows: DataFrame) -> DataFrame:
    return logs.delivered_chunks(rows).withColumn("target", F.col("container"))


def _select_list_responses(rows: DataFrame) -> DataFrame:
    return rows.filter(is_ok("container_list", "image_list")).select(
        *ROW_KEY, "op", "ts"
    )


def _with_table_name(records: DataFrame, name: str) -> DataFrame:
    return records.withColumn("table_name", F.lit(name))


def _to_ledger_rows(records: DataFrame, valid: bool) -> DataFrame:
    return records.select(
        "table_name", outputs.DAY_COLUMN, "host", F.lit(valid).alias("valid")
    )
