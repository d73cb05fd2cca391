"""Streaming source for captures, with per-job limits and checkpointing.

Files may arrive out of order and host clocks may be skewed, so no job uses an event-time watermark
to drop late rows. Job state is stored in tables partitioned by day, and each batch reads only the
time ranges that its own rows affect.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe import schemas
from fleetframe.sources import filesystem, outputs
from fleetframe.sources.scratch import materialize, removed_afterwards


@dataclass(frozen=True)
class CaptureStream:
    """Source, output and trigger settings for a streaming job. Rerun with the same ``output`` to resume.

    If ``lateness`` is set, duplicates read within that duration of each other are dropped using the
    state store, which avoids a lookup in stored partitions. That lookup still catches later duplicates,
    so the setting never affects results. It cannot be enabled or disabled for an existing checkpoint.

    If ``interval`` is set, the job runs until stopped. Otherwise it processes the available files,
    at most ``max_files_per_batch`` at a time, and returns. In that mode, ``end_of_input`` signals that
    no more files will arrive, which flushes all pending results.
    """

    spark: SparkSession
    source: str
    output: str
    lateness: timedelta | None = None
    max_files_per_batch: int | None = None
    interval: timedelta | None = None
    end_of_input: bool = False

    def rows(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.CAPTURES)
        # By default Spark ignores a file that is a week older than the newest, such as one restored from a backup.
        reader = reader.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        location = self.source
        if filesystem.is_file(self.spark, location):
            # The file source requires a directory or glob, so wrap a single file name in a glob pattern.
            folder, _, name = filesystem.escape_glob(location).rpartition("/")
            location = f"{folder or '.'}/{{{name}}}"
        return reader.parquet(location).select(*schemas.column_names("captures"))

    def run(self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``write_batch`` with each micro-batch and its id. ``df`` must include the capture row key.

        ``write_batch`` must be idempotent, because the last batch may be replayed after a restart.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with removed_afterwards(batch.sparkSession):
                # Streaming state only advances if the batch is fully consumed.
                write_batch(materialize(batch) if self.lateness else batch, batch_id)

        if self.lateness:
            watermarked = df.withColumn("read_at", F.now()).withWatermark(
                "read_at", as_interval(self.lateness)
            )
            df = watermarked.dropDuplicatesWithinWatermark(list(schemas.ROW_KEY)).drop(
                "read_at"
            )
        trigger = (
            {"processingTime": as_interval(self.interval)}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        writer.trigger(**trigger).start().awaitTermination()

    def table(self, name: str, schema: str) -> DataFrame:
        """Read one of this job's date-partitioned tables. The result is empty until a batch writes to it."""
        empty_df = self.spark.createDataFrame(
            [], f"{schema}, {outputs.DAY_COLUMN} date"
        )
        return outputs.read_or_empty(empty_df, f"{self.output}/{name}")

    def append_once(self, df: DataFrame, name: str) -> DataFrame:
        """Stream ``df`` into a deduplicated table. ``df`` must include the capture row key and ``ts``."""
        dated_df = outputs.with_capture_date(df)
        table = f"{self.output}/{name}"
        self.run(
            dated_df,
            lambda batch, _: outputs.append_missing(
                batch.distinct(), table, schemas.ROW_KEY
            ),
        )
        return outputs.read_or_empty(dated_df, table).drop(outputs.DAY_COLUMN)


def as_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
