"""Expected output rows for the container, image and rollout jobs."""

from collections import Counter
from datetime import timedelta
from itertools import combinations, count

from tests.model.documents import canonicalize_image, effective_env, format_ports
from tests.model.fleet import (
    strip_leading_slash,
    first_matching_level,
    group_by,
    millis_between,
    order,
    row_key,
    get_repo_tags,
)
from tests.model.records import POLICY_KINDS


def _keyed_docs(current):
    return [(key, record.doc) for key, record in current.items()]


def _is_up(container):
    return container["Status"].startswith("Up")


def _running_inspections(fleet):
    return [
        (key, doc)
        for key, doc in _keyed_docs(fleet.inspections)
        if doc["State"]["Running"] and key in fleet.containers
    ]


def _lookup_result(matched_by, matches):
    return (
        ["not_found", "found", "ambiguous"][min(len(matches), 2)],
        matched_by,
        len(matches),
    )


def list_containers(fleet):
    for key, record in fleet.containers.items():
        doc = record.doc
        for show_all in {True, not _is_up(doc)}:
            yield show_all, *key, doc["Image"], doc["Command"], doc["Status"], doc[
                "Names"
            ], doc["Created"], format_ports(doc["Ports"]), record.ts


def resolve_containers(fleet):
    for row in fleet.table("lookup_keys"):
        if row.kind == "container":
            matched_by, matches = fleet.find_containers(row.host, row.lookup_key)
            details = [
                (
                    doc["Id"],
                    doc["Config"]["Image"],
                    doc["State"]["Running"],
                    doc["NetworkSettings"]["IPAddress"],
                )
                for doc in matches
            ]
            yield row.lookup_id, *_lookup_result(matched_by, matches), *(
                details[0] if len(matches) == 1 else [None] * 4
            )


def container_ports(fleet):
    port_sources = [
        (key, "listed", container["Ports"])
        for key, container in _keyed_docs(fleet.containers)
    ]
    for key, inspection in _keyed_docs(fleet.inspections):
        port_sources += [
            (key, "exposed", inspection["Config"]["ExposedPorts"]),
            (key, "configured", inspection["HostConfig"]["PortBindings"]),
            (key, "live", inspection["NetworkSettings"]["Ports"]),
        ]
    for key, origin, ports in port_sources:
        for port, bindings in ports.items():
            for binding in bindings or [(None, None)]:
                yield *key, origin, *port, *binding


def group_port_bindings(fleet):
    for key, container in _keyed_docs(fleet.containers):
        for port, bindings in container["Ports"].items():
            yield *key, *port, [
                f"{ip}:{public_port}" for ip, public_port in bindings
            ], len(bindings)


def container_env(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        entry_counts = Counter(
            entry.partition("=")[0] for entry in inspection["Config"]["Env"]
        )
        for name, value in effective_env(inspection["Config"]["Env"]).items():
            yield *key, name, value, entry_counts[name]


def container_binds(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        for pos, bind in enumerate(inspection["HostConfig"]["Binds"]):
            yield *key, pos, *bind.split(":")[:2], bind.count(":") == 1


def container_mounts(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        for path, host_path in inspection["Volumes"].items():
            yield *key, path, host_path, inspection["VolumesRW"][path]


def container_links(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        for pos, link in enumerate(inspection["HostConfig"]["Links"]):
            name, _, alias = link.partition(":")
            yield *key, pos, strip_leading_slash(name), alias or None, fleet.leads_to(
                key[0], name
            )


def container_privileges(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        host_config = inspection["HostConfig"]
        entries_by_kind = {
            "privileged": [(None, None, None)] * host_config["Privileged"],
            "cap_add": [
                (capability, None, None) for capability in host_config["CapAdd"]
            ],
            "cap_drop": [
                (capability, None, None) for capability in host_config["CapDrop"]
            ],
            "device": [device.values() for device in host_config["Devices"]],
        }
        for kind, entries in entries_by_kind.items():
            for pos, entry in enumerate(entries):
                yield *key, kind, pos, *entry, inspection["State"]["Running"]


def label_index(fleet):
    owners = [
        (host, "container", doc["Id"], doc)
        for (host, _), doc in _keyed_docs(fleet.containers)
    ]
    owners += [
        (host, "image", doc["Id"], doc) for (host, _), doc in _keyed_docs(fleet.images)
    ]
    owners += [
        (host, "config", doc["Id"], doc["Config"])
        for (host, _), doc in _keyed_docs(fleet.inspections)
    ]
    owners += [
        (host, "node", doc["Node"]["ID"], doc["Node"])
        for (host, _), doc in _keyed_docs(fleet.inspections)
        if doc["Node"]
    ]
    return {
        (*owner, *label) for *owner, doc in owners for label in doc["Labels"].items()
    }


def container_runtimes(fleet):
    for key, inspection in _keyed_docs(fleet.inspections):
        state = inspection["State"]
        started_at = state["StartedAt"]
        finished_at = state["FinishedAt"]
        run_ms = millis_between(started_at, finished_at)
        run_ms = None if state["Running"] or (run_ms or 0) < 0 else run_ms
        yield *key, inspection["Created"], started_at, finished_at, millis_between(
            inspection["Created"], started_at
        ), run_ms, state["Running"], state["ExitCode"]


def restart_policy_summary(fleet):
    by_policy = group_by(
        fleet.inspections.values(),
        lambda r: (r.host, POLICY_KINDS[r.doc["HostConfig"]["RestartPolicy"]["Name"]]),
    )
    for key, records in by_policy.items():
        retry_limits = [
            r.doc["HostConfig"]["RestartPolicy"].get("MaximumRetryCount")
            for r in records
        ]
        yield *key, len(records), sum(r.doc["State"]["Running"] for r in records), (
            max(retry_limits) if key[1] == "on_failure" else None
        )


def node_allocation(fleet):
    records_with_node = [r for r in fleet.inspections.values() if r.doc["Node"]]
    for key, records in group_by(
        records_with_node, lambda r: (r.host, r.doc["Node"]["ID"])
    ).items():
        node = max(records, key=order).doc["Node"]
        running_configs = [
            r.doc["HostConfig"] for r in records if r.doc["State"]["Running"]
        ]
        memory, cpu_shares = (
            [config[name] for config in running_configs]
            for name in ("Memory", "CpuShares")
        )
        memory_ratio = sum(memory) / node["Memory"] if node["Memory"] else None
        yield *key, node["Name"], node["Memory"], node["Cpus"], len(
            running_configs
        ), sum(memory), sum(cpu_shares), memory.count(0), cpu_shares.count(
            0
        ), memory_ratio


def exposure_audit(fleet):
    for key, inspection in _running_inspections(fleet):
        host_config = inspection["HostConfig"]
        checks = {
            "added_capability": host_config["CapAdd"],
            "device": host_config["Devices"],
            "host_network": host_config["NetworkMode"] == "host",
            "privileged": host_config["Privileged"],
            "writable_bind": any(bind.count(":") == 1 for bind in host_config["Binds"]),
        }
        findings = [name for name, flagged in checks.items() if flagged]
        ports = inspection["NetworkSettings"]["Ports"].items()
        open_ports = {
            (public_port, port[1])
            for port, bindings in ports
            for ip, public_port in bindings
            if ip in ("", "0.0.0.0", "::")
        }
        if findings:
            team = inspection["Config"]["Labels"].get("org.example.team")
            yield *key, inspection["Config"]["Image"], team, findings, len(
                open_ports
            ), bool(open_ports) or checks["host_network"]


def container_history(fleet):
    def get_tracked_state(record):
        state = record.doc["State"]
        phases = [
            name.lower() for name in ("Restarting", "Paused", "Running") if state[name]
        ]
        return (
            (phases + ["exited" if state["FinishedAt"] else "created"])[0],
            state["ExitCode"],
            state["StartedAt"],
        )

    for key, records in group_by(
        fleet.valid("container_inspect"), lambda r: (r.host, r.doc["Id"])
    ).items():
        versions = []
        for record in records:
            if not versions or get_tracked_state(record) != get_tracked_state(
                versions[-1][0]
            ):
                versions.append([])
            versions[-1].append(record)
        end_times = [version[0].ts for version in versions[1:]] + [None]
        for version_number, (version, valid_to) in enumerate(
            zip(versions, end_times), start=1
        ):
            yield *key, version_number, *get_tracked_state(version[0]), version[
                0
            ].ts, valid_to, len(version)


def _iter_state_transitions(fleet, op, build_state):
    """Yield (snapshot row, previous state, current state) for each snapshot after a host's first.

    A snapshot with invalid records is merged into the previous state, so only a fully valid one removes entries.
    """
    records_by_row = group_by(fleet.records(op), row_key)
    for snapshots in group_by(fleet.ok_rows(op), lambda row: row.host).values():
        current = {}
        for row in snapshots:
            records = records_by_row[row_key(row)]
            previous = current
            current = build_state([r for r in records if r.doc])
            if any(r.reason for r in records):
                current = previous | current
            if row is not snapshots[0]:
                yield row, previous, current


def container_changes(fleet):
    for row, previous, current in _iter_state_transitions(
        fleet, "container_list", lambda records: {r.doc["Id"]: r.doc for r in records}
    ):
        for key, container in (previous | current).items():
            if key not in previous or key not in current:
                change = "appeared" if key in current else "vanished"
            elif _is_up(previous[key]) != _is_up(container):
                change = "started" if _is_up(container) else "stopped"
            else:
                continue
            yield *row_key(row), key, change, container["Image"], row.ts


def tag_changes(fleet):
    def map_tags_to_image_ids(records):
        deduplicated = sorted(
            {r.doc["Id"]: r for r in records}.values(), key=lambda r: r.pos
        )
        return {tag: r.doc["Id"] for r in deduplicated for tag in get_repo_tags(r.doc)}

    for row, previous, current in _iter_state_transitions(
        fleet, "image_list", map_tags_to_image_ids
    ):
        for tag in previous | current:
            if previous.get(tag) != current.get(tag):
                change = (
                    "appeared"
                    if tag not in previous
                    else "moved" if tag in current else "vanished"
                )
                yield *row_key(row), tag, change, previous.get(tag), current.get(
                    tag
                ), row.ts


def volume_usage(fleet):
    bind_paths = {
        (host, host_path) for host, _, _, host_path, _, _ in container_binds(fleet)
    }
    for (host, host_path), mounts in group_by(
        container_mounts(fleet), lambda row: (row[0], row[3])
    ).items():
        container_ids = {row[1] for row in mounts}
        listed_ids = [
            container_id
            for container_id in container_ids
            if (host, container_id) in fleet.containers
        ]
        running_ids = [
            container_id
            for container_id in listed_ids
            if _is_up(fleet.containers[host, container_id].doc)
        ]
        writer_ids = {
            container_id
            for _, container_id, _, _, rw in mounts
            if rw and container_id in running_ids
        }
        kind = "bind" if (host, host_path) in bind_paths else "volume"
        yield host, host_path, kind, len(container_ids), len(listed_ids), len(
            writer_ids
        ), (listed_ids[0] if len(listed_ids) == 1 else None)


def plan_container_removals(fleet, force=False):
    exclusive_volume_counts = Counter(
        (row[0], row[-1]) for row in volume_usage(fleet) if row[2] == "volume"
    )
    dependent_counts = Counter()
    for (host, container_id), inspection in _keyed_docs(fleet.inspections):
        if (host, container_id) in fleet.containers:
            refs = (
                inspection["HostConfig"]["Links"]
                + inspection["HostConfig"]["VolumesFrom"]
            )
            dependent_counts.update(
                {(host, fleet.leads_to(host, ref.split(":")[0])) for ref in refs}
                - {(host, container_id)}
            )
    for row in fleet.table("removal_requests"):
        if row.kind == "container":
            matched_by, matches = fleet.find_containers(row.host, row.removal_key)
            if len(matches) != 1:
                yield row.removal_id, row.host, None, _lookup_result(
                    matched_by, matches
                )[0], 0, 0, 0
            elif (key := (row.host, matches[0]["Id"])) not in fleet.containers:
                yield row.removal_id, *key, "unlisted", 0, 0, 0
            elif _is_up(fleet.containers[key].doc) and not _value_or_default(
                row.forced, force
            ):
                yield row.removal_id, *key, "running", dependent_counts[
                    key
                ], exclusive_volume_counts[key], 0
            else:
                removed_volume_count = (
                    exclusive_volume_counts[key] if row.remove_volumes else 0
                )
                yield row.removal_id, *key, "removed", dependent_counts[
                    key
                ], exclusive_volume_counts[key], removed_volume_count


def _value_or_default(value, default):
    return default if value is None else value


def plan_image_removals(fleet, force=False, prune=True):
    images = dict(_keyed_docs(fleet.images))
    child_counts = Counter(
        (host, doc["ParentId"]) for (host, _), doc in images.items() if doc["ParentId"]
    )
    listed_keys = fleet.containers.keys() & fleet.inspections.keys()
    containers_by_image = group_by(
        listed_keys, lambda key: (key[0], fleet.inspections[key].doc["Image"])
    )

    def plan_removal(host, matched_by, image, force, prune):
        key, tag_count = (host, image["Id"]), len(get_repo_tags(image))
        if tag_count > 1 and matched_by == "name":
            return "untagged", 1, 0, 0
        if any(
            not force or _is_up(fleet.containers[container_key].doc)
            for container_key in containers_by_image[key]
        ):
            return "in_use", 0, 0, 0
        if tag_count > 1 and not force:
            return "several_names", 0, 0, 0
        if child_counts[key]:
            return "has_children", 0, 0, 0
        deleted = [image]
        while (
            prune
            and deleted[-1]["ParentId"]
            and (key := (host, deleted[-1]["ParentId"])) in images
        ):
            if (
                get_repo_tags(images[key])
                or containers_by_image[key]
                or child_counts[key] > 1
            ):
                break
            deleted.append(images[key])
        return (
            "deleted",
            tag_count,
            len(deleted),
            sum(layer["Size"] for layer in deleted),
        )

    for row in fleet.table("removal_requests"):
        if row.kind == "image":
            matched_by, matches = fleet.find_images(row.host, row.removal_key)
            if len(matches) == 1:
                options = _value_or_default(row.forced, force), _value_or_default(
                    row.prune, prune
                )
                yield row.removal_id, row.host, matches[0]["Id"], *plan_removal(
                    row.host, matched_by, matches[0], *options
                )
            else:
                yield row.removal_id, row.host, None, _lookup_result(
                    matched_by, matches
                )[0], 0, 0, 0


def log_volume_by_image(fleet):
    enriched_chunks = []
    for (host, key), chunks in group_by(
        fleet.chunks, lambda chunk: (chunk.host, chunk.container)
    ).items():
        _, matches = fleet.find_containers(host, key)
        image, container_key = (
            (matches[0]["Config"]["Image"], (host, matches[0]["Id"]))
            if len(matches) == 1
            else (None, None)
        )
        enriched_chunks += [(image, container_key, chunk) for chunk in chunks]
    for image, rows in group_by(enriched_chunks, lambda row: row[0]).items():
        _, container_keys, chunks = zip(*rows)
        stderr_count = sum(c.channel == "stderr" for c in chunks)
        total_bytes = sum(len(c.text.encode()) for c in chunks)
        yield image, len(set(container_keys) - {None}), len(
            chunks
        ), stderr_count, total_bytes


def upsert_container_inventory(fleet):
    for key, records in group_by(
        fleet.valid("container_list"), lambda r: (r.host, r.doc["Id"])
    ).items():
        latest = records[-1]
        snapshot_count = len({row_key(record) for record in records})
        yield *key, latest.doc["Image"], latest.doc["Status"], records[
            0
        ].ts, latest.ts, snapshot_count, key in fleet.containers


def stream_container_state(fleet):
    removals = group_by(
        fleet.ok_rows("container_remove"), lambda row: (row.host, row.target)
    )
    for key, record in fleet.inspections.items():
        doc = record.doc
        removed_at = min((row.ts for row in removals[key]), default=None)
        yield *key, strip_leading_slash(doc["Name"]), doc["Config"]["Image"], doc[
            "State"
        ]["Running"], doc["State"]["ExitCode"], record.ts, removed_at


def stream_start_latency(fleet):
    starts = group_by(
        fleet.ok_rows("container_start"), lambda row: (row.host, row.target)
    )
    for r in fleet.valid("container_create"):
        starts_in_window = [
            row.ts
            for row in starts[r.host, r.doc["Id"]]
            if r.ts <= row.ts <= r.ts + timedelta(minutes=10)
        ]
        started_at = min(starts_in_window, default=None)
        yield *row_key(r), r.doc["Id"], r.ts, started_at, millis_between(
            r.ts, started_at
        ), started_at is None


def _referenced_containers(inspection):
    host_config = inspection["HostConfig"]
    return {
        strip_leading_slash(ref.partition(":")[0])
        for ref in host_config["Links"] + host_config["VolumesFrom"]
    }


def _build_dependency_graph(fleet):
    return {
        key: {
            (key[0], target)
            for name in _referenced_containers(doc)
            if (target := fleet.leads_to(key[0], "/" + name)) is not None
        }
        for key, doc in _keyed_docs(fleet.inspections)
    }


def bfs_distances(start, adjacency):
    """Return the hop count from `start` to each reachable node, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def link_groups(fleet):
    undirected_graph = {
        key: set(dependencies)
        for key, dependencies in _build_dependency_graph(fleet).items()
    }
    for key, dependencies in _build_dependency_graph(fleet).items():
        for dependency in dependencies:
            undirected_graph[dependency].add(key)
    for key in undirected_graph:
        component = bfs_distances(key, undirected_graph)
        yield *key, min(component)[1], len(component)


def link_start_order(fleet):
    graph, levels = _build_dependency_graph(fleet), {}
    for level in count():
        ready = [
            key
            for key, dependencies in graph.items()
            if key not in levels and dependencies <= levels.keys()
        ]
        if not ready:
            break
        levels |= dict.fromkeys(ready, level)
    for key, inspection in _keyed_docs(fleet.inspections):
        unresolved_count = sum(
            fleet.leads_to(key[0], "/" + name) is None
            for name in _referenced_containers(inspection)
        )
        yield *key, len(graph[key]), unresolved_count, levels.get(
            key
        ), key not in levels


def inherited_mounts(fleet):
    def build_volumes_from_graph(predicate):
        return {
            key: [
                (key[0], fleet.leads_to(key[0], ref.partition(":")[0]))
                for ref in doc["HostConfig"]["VolumesFrom"]
                if predicate(ref)
            ]
            for key, doc in _keyed_docs(fleet.inspections)
        }

    full_graph = build_volumes_from_graph(lambda ref: True)
    writable_graph = build_volumes_from_graph(lambda ref: not ref.endswith(":ro"))
    for key in fleet.inspections:
        writable_sources = bfs_distances(key, writable_graph)
        for source, hops in bfs_distances(key, full_graph).items():
            if hops and source in fleet.inspections:
                inspection = fleet.inspections[source].doc
                for path, host_path in inspection["Volumes"].items():
                    yield *key, source[1], path, host_path, hops, inspection[
                        "VolumesRW"
                    ][path] and source in writable_sources


def list_images(fleet):
    parent_keys = {
        (host, doc["ParentId"])
        for (host, _), doc in _keyed_docs(fleet.images)
        if doc["ParentId"] != doc["Id"]
    }
    for key, doc in _keyed_docs(fleet.images):
        for show_all in {True, not get_repo_tags(doc) and key in parent_keys}:
            yield show_all, *key, doc["ParentId"], get_repo_tags(doc), doc[
                "Created"
            ], doc["Size"], doc["VirtualSize"]


def image_tag_index(fleet):
    for key, image in _keyed_docs(fleet.images):
        for repo_tag in get_repo_tags(image) or ["<none>:<none>"]:
            yield *key, repo_tag, image["Id"][:12], *repo_tag.rsplit(
                ":", 1
            ), not get_repo_tags(image)


def resolve_images(fleet):
    for row in fleet.table("lookup_keys"):
        if row.kind == "image":
            matched_by, matches = fleet.find_images(row.host, row.lookup_key)
            unique_match = matches[0] if len(matches) == 1 else {}
            yield row.lookup_id, *_lookup_result(matched_by, matches), unique_match.get(
                "Id"
            ), unique_match.get("Created"), unique_match.get("VirtualSize")


def match_registry_logins(fleet):
    for row in fleet.table("image_refs"):
        if image := canonicalize_image(row.image_ref):
            yield row.ref_id, image, *fleet.login_for(row.host, image)


def plan_retags(fleet):
    for row in fleet.table("retag_requests"):
        _, matches = fleet.find_images(row.host, row.source_ref)
        image_id = matches[0]["Id"] if len(matches) == 1 else None
        target = canonicalize_image(row.target_ref)
        tagged_image_ids = set(fleet.tag_holders.get((row.host, target), []))
        outcomes = {
            "invalid_target": not target,
            "image_not_found": not matches,
            "ambiguous": len(matches) > 1,
            "conflict": tagged_image_ids - {image_id} and not row.forced,
            "moved": tagged_image_ids - {image_id},
            "unchanged": image_id in tagged_image_ids,
            "tagged": True,
        }
        yield row.retag_id, image_id, *(
            target.rsplit(":", 1) if target else (None, None)
        ), first_matching_level(**outcomes)[0]


def image_usage(fleet):
    for image, records in group_by(
        fleet.containers.values(), lambda r: r.doc["Image"]
    ).items():
        binding_count = sum(
            len(bindings) for r in records for bindings in r.doc["Ports"].values()
        )
        yield image, len(records), sum(_is_up(r.doc) for r in records), len(
            {r.host for r in records}
        ), binding_count


def tag_drift(fleet):
    tag_image_pairs = [
        (tag, image)
        for _, image in _keyed_docs(fleet.images)
        for tag in get_repo_tags(image)
    ]
    for tag, pairs in group_by(tag_image_pairs, lambda pair: pair[0]).items():
        images_by_id = group_by(
            (image for _, image in pairs), lambda image: image["Id"]
        )
        latest_id = max((image["Created"], image["Id"]) for _, image in pairs)[1]
        for image_id, copies in images_by_id.items() if len(images_by_id) > 1 else ():
            yield tag, image_id, len(copies), max(
                image["Created"] for image in copies
            ), image_id == latest_id, len(copies) / len(pairs)


def stale_containers(fleet):
    for key, inspection in _running_inspections(fleet):
        tagged_image_ids = fleet.tag_holders.get(
            (key[0], inspection["Config"]["Image"]), []
        )
        if inspection["Image"] not in tagged_image_ids:
            yield *key, inspection["Config"]["Image"], inspection["Image"], min(
                tagged_image_ids, default=None
            ), ("tag_moved" if tagged_image_ids else "tag_missing")


def _image_lineage(fleet, key):
    """Return an image followed by its ancestors, stopping at a missing parent or a cycle."""
    lineage = {}
    while key in fleet.images and key not in lineage:
        lineage[key] = fleet.images[key].doc
        key = key[0], lineage[key]["ParentId"]
    return list(lineage.values())


def image_ancestry(fleet):
    for key in fleet.images:
        lineage = _image_lineage(fleet, key)
        next_parent_id = lineage[-1]["ParentId"]
        if (key[0], next_parent_id) in fleet.images:
            yield *key, "cyclic", None, None, None, None
        else:
            base_id = next(
                (image["Id"] for image in lineage[1:] if get_repo_tags(image)), None
            )
            yield *key, "broken" if next_parent_id else "rooted", lineage[-1][
                "Id"
            ], len(lineage) - 1, sum(image["Size"] for image in lineage), base_id


def image_prune_plan(fleet):
    in_use = {
        (key[0], doc["Image"])
        for key, doc in _keyed_docs(fleet.inspections)
        if key in fleet.containers
    }
    remaining = dict(_keyed_docs(fleet.images))
    for iteration in count(1):
        referenced_keys = in_use | {
            (host, image["ParentId"]) for (host, _), image in remaining.items()
        }
        prunable_keys = [
            key
            for key, image in remaining.items()
            if not get_repo_tags(image) and key not in referenced_keys
        ]
        if not prunable_keys:
            return
        for key in prunable_keys:
            yield *key, iteration, remaining.pop(key)["Size"]


def host_disk_usage(fleet):
    prunable = group_by(image_prune_plan(fleet), lambda row: row[0])
    for host, records in group_by(
        fleet.images.values(), lambda record: record.host
    ).items():
        stored_bytes = sum(r.doc["Size"] for r in records)
        freed_bytes = sum(row[-1] for row in prunable[host])
        virtual_bytes = sum(
            r.doc["VirtualSize"] for r in records if get_repo_tags(r.doc)
        )
        yield host, len(records), stored_bytes, virtual_bytes, len(
            prunable[host]
        ), freed_bytes, (freed_bytes / stored_bytes if stored_bytes else None)


def base_image_impact(fleet):
    running_counts = Counter(
        (key[0], doc["Image"])
        for key, doc in _keyed_docs(fleet.inspections)
        if doc["State"]["Running"]
    )
    by_ancestor = group_by(
        (
            (doc["Id"], key)
            for key in fleet.images
            for doc in _image_lineage(fleet, key)
        ),
        lambda pair: pair[0],
    )
    for image_id, copies in group_by(
        fleet.images.values(), lambda r: r.doc["Id"]
    ).items():
        tags = [tag for record in copies for tag in get_repo_tags(record.doc)]
        affected_keys = [key for _, key in by_ancestor[image_id]]
        if tags:
            derived_ids = {affected_id for _, affected_id in affected_keys} - {image_id}
            hosts = {key[0] for key in affected_keys if running_counts[key]}
            yield image_id, min(tags), len(copies), len(derived_ids), sum(
                running_counts[key] for key in affected_keys
            ), len(hosts)


def similar_hosts(fleet):
    tags_by_host = {
        host: {tag for _, tag in keys}
        for host, keys in group_by(fleet.tag_holders, lambda key: key[0]).items()
    }
    for host_a, host_b in combinations(sorted(tags_by_host), 2):
        shared_count = len(tags_by_host[host_a] & tags_by_host[host_b])
        if 2 * shared_count >= len(tags_by_host[host_a] | tags_by_host[host_b]):
            yield host_a, host_b, shared_count, shared_count / len(
                tags_by_host[host_a] | tags_by_host[host_b]
            )


def missing_images(fleet):
    host_counts_by_tag = Counter(tag for _, tag in fleet.tag_holders)
    for key, specs in group_by(
        fleet.valid_specs, lambda spec: (spec.host, spec.cfg["Image"])
    ).items():
        if key not in fleet.tag_holders:
            yield *key, len(specs), len(
                {spec.rollout for spec in specs}
            ), host_counts_by_tag[key[1]]


def prepare_rollout(fleet):
    for spec in fleet.specs:
        key_fields = spec.spec_id, spec.rollout, spec.host
        if spec.reason:
            yield *key_fields, "rejected", None, None, None, spec.reason
        elif (spec.host, spec.cfg["Image"]) in fleet.tag_holders:
            yield *key_fields, "run", spec.cfg["Image"], None, None, None
        else:
            yield *key_fields, "pull_then_run", spec.cfg["Image"], *fleet.login_for(
                spec.host, spec.cfg["Image"]
            )[2:4], None


def rollout_port_conflicts(fleet):
    def get_host_bindings(ports):
        return {
            (port[1], public_port, ip or "0.0.0.0")
            for port, bindings in ports.items()
            for ip, public_port in bindings
        }

    def has_conflict(binding, ports):
        return any(
            binding[:2] == other[:2]
            and (binding[2] == other[2] or "0.0.0.0" in (binding[2], other[2]))
            for other in get_host_bindings(ports)
        )

    running_by_host = group_by(
        (r for r in fleet.containers.values() if _is_up(r.doc)), lambda r: r.host
    )
    for (host, rollout), specs in group_by(
        fleet.valid_specs, lambda spec: (spec.host, spec.rollout)
    ).items():
        for spec in specs:
            for binding in get_host_bindings(spec.hc["PortBindings"]):
                container_conflicts = sum(
                    has_conflict(binding, r.doc["Ports"]) for r in running_by_host[host]
                )
                spec_conflicts = sum(
                    has_conflict(binding, other.hc["PortBindings"])
                    for other in specs
                    if other is not spec
                )
                if container_conflicts or spec_conflicts:
                    yield spec.spec_id, *binding, host, rollout, container_conflicts, spec_conflicts


def spec_drift(fleet):
    def extract_settings(config, host_config):
        return {
            "binds": set(host_config["Binds"]),
            "command": config["Cmd"],
            "env": effective_env(config["Env"]),
            "image": config["Image"],
            "memory": host_config["Memory"],
            "ports": set(format_ports(host_config["PortBindings"])),
            "privileged": host_config["Privileged"],
            "restart_policy": host_config["RestartPolicy"],
        }

    for spec in fleet.valid_specs:
        if spec.container_name is None:
            continue
        container_id = fleet.leads_to(spec.host, spec.container_name)
        if container_id is None:
            yield spec.spec_id, None, "absent", []
            continue
        inspection = fleet.inspections[spec.host, container_id].doc
        actual = extract_settings(inspection["Config"], inspection["HostConfig"])
        differences = [
            name
            for name, value in extract_settings(spec.cfg, spec.hc).items()
            if value != actual[name]
        ]
        yield spec.spec_id, container_id, (
            "drifted" if differences else "in_sync"
        ), differences
