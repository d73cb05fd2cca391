"""Jobs for containers: listings, lookups, settings, history and dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetframe.operators import (
    audit,
    changes,
    containers,
    current,
    decode,
    dependencies,
    lookups,
    quarantine,
    removals,
    volumes,
)
from fleetframe.plans import inputs
from fleetframe.sources import outputs
from fleetframe.sources.scratch import cached, materialize
from fleetframe.sources.tables import read_captures


def list_containers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    show_all: bool | None = None,
) -> DataFrame:
    """List each host's containers: all if ``show_all`` is true, only running ones if false, both listings by default.

    Writes the ``containers`` table, and routes invalid elements of the latest lists to ``quarantine``.
    """
    output_path = inputs.resolve_output_folder(spark, output_dir)
    latest_lists = current.newest_lists(
        read_captures(spark, data_dir), "container_list"
    )
    with cached(
        quarantine.clear_valid_bodies(decode.containers(latest_lists))
    ) as decoded:
        outputs.publish(quarantine.rejected(decoded), f"{output_path}/quarantine")
        latest_containers = current.get_latest_containers(
            quarantine.get_valid_records(decoded)
        )
        listings = latest_containers.withColumn(
            "show_all",
            F.explode(F.lit([False, True] if show_all is None else [show_all])),
        )
        filtered_listings = containers.list_containers(listings, F.col("show_all"))
        return outputs.publish(filtered_listings, f"{output_path}/containers")


def resolve_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up inspections for the containers in ``lookup_keys`` by full id, name or short id."""
    keys = inputs.lookup_keys(spark, data_dir, "container")
    return lookups.resolve_containers(
        keys,
        inputs.load_current_inspections(spark, data_dir).filter(
            inputs.build_host_filter(keys)
        ),
    )


def container_ports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed, exposed, configured and live port with its host bindings."""
    return containers.explode_ports(
        inputs.load_current_containers(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
    )


def group_port_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the bindings of each listed container port into a list."""
    return containers.grouped_port_bindings(
        inputs.load_current_containers(spark, data_dir)
    )


def container_env(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's effective environment variables."""
    return containers.extract_env_vars(inputs.load_current_inspections(spark, data_dir))


def container_binds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bind mounts requested by each container."""
    return containers.extract_binds(inputs.load_current_inspections(spark, data_dir))


def container_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volumes actually mounted in each container and whether they are writable."""
    return containers.extract_mounts(inputs.load_current_inspections(spark, data_dir))


def container_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between containers as an edge list."""
    return containers.links(_materialize_dependency_fields(spark, data_dir))


def container_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every privileged flag, capability change and mapped device in the fleet."""
    return containers.extract_privileges(
        inputs.load_current_inspections(spark, data_dir)
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a searchable index of container, image, config and node labels."""
    return containers.build_label_index(
        inputs.load_current_containers(spark, data_dir),
        inputs.load_current_images(spark, data_dir),
        inputs.load_current_inspections(spark, data_dir),
    )


def container_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's creation, start and finish times, and its exit status."""
    return containers.compute_runtimes(inputs.load_current_inspections(spark, data_dir))


def restart_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the container count and maximum retry limit per host and restart policy."""
    return containers.summarize_restart_policies(
        inputs.load_current_inspections(spark, data_dir)
    )


def node_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the resource limits of running containers with each cluster node's memory and CPU capacity."""
    return containers.compute_node_allocation(
        inputs.load_current_inspections(spark, data_dir)
    )


def exposure_audit(
    spark: SparkSession, data_dir: str, *, team_label: str = audit.TEAM_LABEL
) -> DataFrame:
    """Find running containers with elevated host access, and report their network exposure."""
    return audit.audit_exposure(
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
        team_label,
    )


def container_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each container's state history, with validity intervals, to ``container_history``."""
    history = containers.build_state_history(
        inputs.load_all_inspections(spark, data_dir)
    )
    return outputs.publish(
        history, f"{inputs.resolve_output_folder(spark, output_dir)}/container_history"
    )


def container_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect containers that were added, removed, started or stopped between a host's consecutive list snapshots."""
    snapshots, elements = inputs.load_list_history(
        spark, data_dir, "container_list", "container_id", "image", "status"
    )
    return changes.detect_container_changes(snapshots, elements)


def volume_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mounts per host path to identify orphaned volumes and paths with multiple writers."""
    return volumes.summarize_usage(
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
    )


def plan_container_removals(
    spark: SparkSession,
    data_dir: str,
    *,
    force: bool = False,
    remove_volumes: bool = False,
) -> DataFrame:
    """Check whether the containers in ``removal_requests`` can be removed, and report their dependents.

    ``force`` and ``remove_volumes`` are the defaults for requests that do not set them.
    """
    return removals.of_containers(
        inputs.removal_requests(
            spark, data_dir, "container", forced=force, remove_volumes=remove_volumes
        ),
        inputs.load_current_inspections(spark, data_dir),
        inputs.load_current_containers(spark, data_dir),
    )


def link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group containers into connected components by links and shared volumes."""
    return dependencies.groups(_materialize_dependency_fields(spark, data_dir))


def link_start_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topologically sort containers into start waves, and report those blocked by dependency cycles."""
    return dependencies.compute_start_order(
        _materialize_dependency_fields(spark, data_dir)
    )


def inherited_mounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the host paths that containers access through transitively inherited volumes."""
    return dependencies.inherited_mounts(
        _materialize_dependency_fields(spark, data_dir)
    )


def _materialize_dependency_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        dependencies.select_dependency_fields(
            inputs.load_current_inspections(spark, data_dir)
        )
    )
