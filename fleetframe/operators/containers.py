"""Container listings and long-format tables of container configuration.

``containers``, ``images`` and ``inspections`` come from ``operators.current``. Nested arrays
are exploded within each partition, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import ports
from fleetframe.functions.arrays import build_struct
from fleetframe.functions.settings import effective_env
from fleetframe.functions.text import bare
from fleetframe.functions.times import millis_between
from fleetframe.operators.current import CONTAINER_KEY, get_latest_by_name
from fleetframe.operators.ordered import OrderedGroups
from fleetframe.operators.skew import hot_join
from fleetframe.schemas import CAPTURE_ORDER


def list_containers(
    containers: DataFrame, show_all: Column | bool = False
) -> DataFrame:
    """List containers that are up, including paused ones, or all containers where ``show_all`` is true."""
    return containers.filter(F.lit(show_all) | F.col("up")).select(
        F.lit(show_all).alias("show_all"),
        *CONTAINER_KEY,
        "image",
        "command",
        "status",
        "names",
        "created",
        ports.format_port_map("ports").alias("ports"),
        F.col("ts").alias("listed_at"),
    )


def explode_ports(containers: DataFrame, inspections: DataFrame) -> DataFrame:
    """Return one row per binding or unbound port across listed, exposed, configured and live ports."""

    def build_unbound_port(port: Column) -> Column:
        empty_bindings = F.array().cast("array<struct<host_ip:string,host_port:int>>")
        return build_struct(
            port=port["port"], protocol=port["protocol"], bindings=empty_bindings
        )

    ports_by_origin = _unpivot(
        "origin",
        exposed=build_struct(
            ports=F.transform("config.exposed_ports", build_unbound_port)
        ),
        configured=build_struct(ports=F.col("host_config.port_bindings")),
        live=build_struct(ports=F.col("network.ports")),
    )
    listed_ports = containers.select(
        *CONTAINER_KEY, F.lit("listed").alias("origin"), "ports"
    )
    inspected_ports = inspections.select(*CONTAINER_KEY, ports_by_origin).select(
        *CONTAINER_KEY, "origin", "value.ports"
    )
    return listed_ports.unionByName(inspected_ports).select(
        *CONTAINER_KEY, "origin", F.inline(ports.flatten_port_map("ports"))
    )


def grouped_port_bindings(containers: DataFrame) -> DataFrame:
    """Return one row per listed port with its ``IP:port`` bindings in reverse listing order."""
    return containers.select(*CONTAINER_KEY, F.inline("ports")).select(
        *CONTAINER_KEY,
        "port",
        "protocol",
        F.transform("bindings", ports.binding_text).alias("bindings"),
        F.size("bindings").alias("binding_count"),
    )


def extract_env_vars(inspections: DataFrame) -> DataFrame:
    """Return the effective environment variables; ``entries`` counts how many times each was set."""
    return inspections.select(*CONTAINER_KEY, F.inline(effective_env("config.env")))


def extract_binds(inspections: DataFrame) -> DataFrame:
    """Return the bind mounts configured for each container."""
    binds = inspections.select(
        *CONTAINER_KEY, F.posexplode("host_config.binds").alias("pos", "bind")
    )
    return binds.select(*CONTAINER_KEY, "pos", "bind.*")


def extract_mounts(inspections: DataFrame) -> DataFrame:
    """Return the volumes actually mounted and whether they are writable."""
    return inspections.select(*CONTAINER_KEY, F.inline("mounts"))


def links(inspections: DataFrame) -> DataFrame:
    """Return one edge per link, with the target container's id if its name resolves."""
    edges = inspections.select(
        *CONTAINER_KEY, F.posexplode("host_config.links").alias("pos", "link")
    ).select(
        *CONTAINER_KEY, "pos", bare("link.name").alias("target_name"), "link.alias"
    )
    targets = get_latest_by_name(inspections).select(
        "host",
        F.col("bare_name").alias("target_name"),
        F.col("container_id").alias("target_id"),
    )
    return hot_join(edges, targets, ["host", "target_name"], "left").select(
        *edges.columns, "target_id"
    )


def extract_privileges(inspections: DataFrame) -> DataFrame:
    """Return one row per privileged flag, added or dropped capability, and mapped device."""
    null_string = F.lit(None).cast("string")

    def build_grant(item: Column) -> Column:
        return build_struct(
            item=item, container_path=null_string, permissions=null_string
        )

    def build_device_grant(device: Column) -> Column:
        return build_struct(
            item=device["path_on_host"],
            container_path=device["path_in_container"],
            permissions=device["cgroup_permissions"],
        )

    grants_by_kind = _unpivot(
        "kind",
        privileged=F.when(
            F.col("host_config.privileged"), F.array(build_grant(null_string))
        ),
        cap_add=F.transform("host_config.capabilities.add", build_grant),
        cap_drop=F.transform("host_config.capabilities.drop", build_grant),
        device=F.transform("host_config.devices", build_device_grant),
    )
    return (
        inspections.select(*CONTAINER_KEY, "state.running", grants_by_kind)
        .select("*", F.posexplode("value").alias("pos", "grant"))
        .select(*CONTAINER_KEY, "kind", "pos", "grant.*", "running")
    )


def build_label_index(
    containers: DataFrame, images: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Combine the distinct labels of containers, images, configs and cluster nodes into one table."""

    def explode_labels(df: DataFrame, **cols_by_kind: tuple[str, str]) -> DataFrame:
        entities = {
            kind: build_struct(id=F.col(id_col), labels=F.col(labels_col))
            for kind, (id_col, labels_col) in cols_by_kind.items()
        }
        return df.select("host", _unpivot("entity_kind", **entities)).select(
            "host",
            "entity_kind",
            F.col("value.id").alias("entity_id"),
            F.explode("value.labels").alias("label_key", "label_value"),
        )

    # Only node labels need deduplication, because a node appears in the inspection of each of its containers.
    inspection_labels = explode_labels(
        inspections,
        config=("container_id", "config.labels"),
        node=("node.id", "node.labels"),
    )
    return (
        explode_labels(containers, container=("container_id", "labels"))
        .unionByName(explode_labels(images, image=("image_id", "labels")))
        .unionByName(inspection_labels.distinct())
    )


def compute_runtimes(inspections: DataFrame) -> DataFrame:
    """Compute start delay and run time per container; run time is null if the finish precedes the last start."""
    has_finished = ~F.col("running") & (F.col("finished_at") >= F.col("started_at"))
    return inspections.select(*CONTAINER_KEY, "created", "state.*").select(
        *CONTAINER_KEY,
        "created",
        "started_at",
        "finished_at",
        millis_between("created", "started_at").alias("start_delay_ms"),
        F.when(has_finished, millis_between("started_at", "finished_at")).alias(
            "run_ms"
        ),
        "running",
        "exit_code",
    )


def summarize_restart_policies(inspections: DataFrame) -> DataFrame:
    return inspections.groupBy(
        "host", F.col("host_config.restart_policy.kind").alias("restart_policy")
    ).agg(
        F.count("*").alias("containers"),
        F.count_if("state.running").alias("running"),
        F.max("host_config.restart_policy.max_retries").alias("max_retries"),
    )


def compute_node_allocation(inspections: DataFrame) -> DataFrame:
    """Sum the resource limits of running containers per cluster node, alongside its memory and CPU capacity."""
    is_running = F.col("state.running")
    capture_order = F.struct(*CAPTURE_ORDER)
    memory_limit = F.col("host_config.limits.memory")
    cpu_shares = F.col("host_config.limits.cpu_shares")
    nodes = (
        inspections.filter(F.col("node.id").isNotNull())
        .groupBy("host", F.col("node.id").alias("node_id"))
        .agg(
            *(
                F.max_by(f"node.{name}", capture_order).alias(f"node_{name}")
                for name in ("name", "memory", "cpus")
            ),
            F.count_if(is_running).alias("running"),
            F.try_sum(F.when(is_running, memory_limit).otherwise(0)).alias(
                "memory_limit"
            ),
            F.try_sum(F.when(is_running, cpu_shares).otherwise(0)).alias("cpu_shares"),
            F.count_if(is_running & (memory_limit == 0)).alias("memory_unset"),
            F.count_if(is_running & (cpu_shares == 0)).alias("cpu_unset"),
        )
    )
    return nodes.withColumn("memory_ratio", F.try_divide("memory_limit", "node_memory"))


def build_state_history(all_inspections: DataFrame) -> DataFrame:
    """Build an SCD Type 2 state history for each container from all its valid inspections.

    A new version starts whenever the state, exit code or start time changes.
    """
    phase = (
        F.when(F.col("state.restarting"), "restarting")
        .when(F.col("state.paused"), "paused")
        .when(F.col("state.running"), "running")
        .when(F.col("state.finished_at").isNotNull(), "exited")
        .otherwise("created")
    )
    tracked_state = F.struct(
        phase.alias("state"), "state.exit_code", "state.started_at"
    ).alias("seen")
    observations = all_inspections.select(
        *CONTAINER_KEY, *CAPTURE_ORDER, tracked_state
    ).distinct()

    has_changed = ~F.col("seen").eqNullSafe(F.col("seen_before"))
    timeline = (
        OrderedGroups.by_range(observations, CONTAINER_KEY, CAPTURE_ORDER)
        .looking_back(latest={"seen_before": F.col("seen")})
        .looking_back(sums={"version_before": has_changed.cast("int")})
    )
    # A record that starts a version is also assigned to the previous version to set its valid_to.
    previous_version = F.col("version_before")
    versioned_rows = timeline.rows.withColumn(
        "version",
        F.explode(
            F.sequence(previous_version, previous_version + has_changed.cast("int"))
        ),
    )
    closes_version = has_changed & (F.col("version") == previous_version)
    versions = (
        versioned_rows.filter(F.col("version") > 0)
        .groupBy(*CONTAINER_KEY, F.col("version").cast("int").alias("version"))
        .agg(
            F.min(F.when(~closes_version, F.col("seen"))).alias("seen"),
            F.min(F.when(~closes_version, F.col("ts"))).alias("valid_from"),
            F.min(F.when(closes_version, F.col("ts"))).alias("valid_to"),
            F.count_if(~closes_version).alias("observations"),
        )
    )
    return versions.select(
        *CONTAINER_KEY, "version", "seen.*", "valid_from", "valid_to", "observations"
    )


def _unpivot(label_col: str, **values: Column) -> Column:
    """Return a generator column that emits one (label, value) row per keyword argument."""
    return F.inline(
        F.array(
            *(
                build_struct(**{label_col: F.lit(name)}, value=value)
                for name, value in values.items()
            )
        )
    )
