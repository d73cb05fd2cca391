"""Usage of the host paths mounted by containers, including shared paths and orphaned volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions.arrays import build_struct
from fleetframe.operators.current import CONTAINER_KEY


def summarize_usage(inspections: DataFrame, containers: DataFrame) -> DataFrame:
    """Return one row per host path mounted in a current inspection.

    ``kind`` is ``bind`` if any container on the host requested the path as a bind mount, otherwise
    ``volume`` (created by the engine). ``claims`` counts the path's ``containers`` that the host still
    lists, and ``owner_id`` is set if there is exactly one. A volume without claims may be wasting disk
    space, and a path with multiple ``running_writers`` risks write conflicts.
    """

    def normalize_mount(entry: Column) -> Column:
        return build_struct(
            host_path=entry["host_path"],
            mounted=F.lit(True),
            bound=F.lit(False),
            rw=entry["rw"],
        )

    def normalize_bind(entry: Column) -> Column:
        return build_struct(
            host_path=entry["host_path"],
            mounted=F.lit(False),
            bound=F.lit(True),
            rw=F.lit(False),
        )

    path_refs = F.concat(
        F.transform("mounts", normalize_mount),
        F.transform("host_config.binds", normalize_bind),
    )
    per_container = (
        inspections.join(
            containers.select(*CONTAINER_KEY, "up"), list(CONTAINER_KEY), "left"
        )
        .select(*CONTAINER_KEY, "up", F.inline(path_refs))
        .groupBy(*CONTAINER_KEY, "up", "host_path")
        .agg(
            *(F.bool_or(column).alias(column) for column in ("mounted", "bound", "rw"))
        )
    )
    is_claim = F.col("mounted") & F.col("up").isNotNull()
    per_path = per_container.groupBy("host", "host_path").agg(
        F.when(F.bool_or("bound"), "bind").otherwise("volume").alias("kind"),
        F.count_if("mounted").alias("containers"),
        F.count_if(is_claim).alias("claims"),
        F.count_if(F.col("up") & F.col("rw")).alias("running_writers"),
        F.when(
            F.count_if(is_claim) == 1, F.max(F.when(is_claim, F.col("container_id")))
        ).alias("owner_id"),
    )
    return per_path.filter(F.col("containers") > 0)
