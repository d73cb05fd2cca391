"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the optimizer
accurate size statistics. Results read these tables lazily, so they remain under ``<spark.checkpoint.dir>/fleetframe``
unless both the job and the code that consumes its result are wrapped in ``removed_afterwards``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetframe.sources import filesystem

_RUN_FOLDER_SETTING = "spark.fleetframe.runFolder"

Item = TypeVar("Item")
Result = TypeVar("Result")


def new_folder(spark: SparkSession, label: str) -> filesystem.RunOwnedFolder:
    """Return a unique scratch path that all executors can access."""
    run_folder = (
        spark.conf.get(_RUN_FOLDER_SETTING, None)
        or f"{_scratch_root(spark)}/{spark.sparkContext.applicationId}"
    )
    return filesystem.new_run_owned_folder(f"{run_folder}/{label}-")


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Write the session's intermediate tables to a new folder that is deleted on exit."""
    previous_folder = spark.conf.get(_RUN_FOLDER_SETTING, "")
    with temporary(
        spark, filesystem.new_run_owned_folder(f"{_scratch_root(spark)}/run-")
    ) as folder:
        spark.conf.set(_RUN_FOLDER_SETTING, folder)
        try:
            yield
        finally:
            spark.conf.set(_RUN_FOLDER_SETTING, previous_folder)


@contextmanager
def temporary(
    spark: SparkSession, folder: filesystem.RunOwnedFolder
) -> Iterator[filesystem.RunOwnedFolder]:
    """Yield a run-owned folder and delete it on exit."""
    try:
        yield folder
    finally:
        filesystem.remove_run_owned_folder(spark, folder)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so it can be reused without recomputation."""
    return _write_and_read_back(df, new_folder(df.sparkSession, "table"), *partition_by)


@contextmanager
def staged(df: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit."""
    with temporary(df.sparkSession, new_folder(df.sparkSession, "table")) as folder:
        yield _write_and_read_back(df, folder, *partition_by)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` while it is written to several outputs, and unpersist it on exit.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Submit the Spark jobs for a few independent outputs concurrently, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    metric: Column,
    has_converged: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Apply ``step`` until the aggregate ``metric`` of the state is 0, null or stops changing.

    The optional ``has_converged`` check avoids a final iteration that would only confirm that nothing changes.
    """
    spark = state.sparkSession
    folder, previous_value = None, None
    while True:
        previous_folder = folder
        folder = new_folder(spark, "iteration")
        observation = Observation()
        state = _write_and_read_back(
            state.observe(observation, metric.alias("value")), folder
        )
        if previous_folder:
            filesystem.remove_run_owned_folder(spark, previous_folder)
        value = observation.get["value"]
        if (
            not value
            or value == previous_value
            or (has_converged and has_converged(state))
        ):
            return state
        state, previous_value = step(state), value


def iterate_pending_rows(
    state: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    is_resolved: Column,
) -> DataFrame:
    """Replace the pending rows with ``step(pending, resolved)`` until no more are resolved, and return all rows.

    Each resolved row is written only once, so the few rows that need many iterations do not force rewrites of the rest.
    """
    spark = state.sparkSession
    resolved_folders, pending_folder = [], None
    while True:
        previous_folder = pending_folder
        folder = new_folder(spark, "iteration")
        observation = Observation()
        observed_df = state.observe(
            observation,
            F.count_if(is_resolved).alias("settled"),
            F.count_if(~is_resolved).alias("open"),
        )
        observed_df.withColumn("final", is_resolved).write.partitionBy("final").parquet(
            folder
        )
        if previous_folder:
            filesystem.remove_run_owned_folder(spark, previous_folder)
        pending_folder = folder / "final=false"
        counts = observation.get
        read = spark.read.schema(state.schema).parquet
        if counts["settled"]:
            resolved_folders.append(folder / "final=true")
        if not counts["open"]:
            return read(*resolved_folders or [folder])
        if previous_folder and not counts["settled"]:
            return read(*resolved_folders, pending_folder)
        pending_df = read(pending_folder)
        state = step(
            pending_df,
            read(*resolved_folders) if resolved_folders else pending_df.limit(0),
        )


def _write_and_read_back(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/fleetframe"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetframe-"))
    return sc.getCheckpointDir()
