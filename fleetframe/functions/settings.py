"""Parse and format container settings: environment variables, bind mounts, links and restart policies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.arrays import group_entries, build_struct

# Restart policies keyed by their JSON name.
RESTART_POLICIES = {"": "never", "always": "always", "on-failure": "on_failure"}


def effective_env(env: Column | str) -> Column:
    """Return one (env_key, env_value, entries) struct per key, sorted by key and keeping the last value.

    Each entry is split on its first ``=``; an entry without one has an empty value.
    """

    def parse_entry(entry: Column) -> Column:
        return build_struct(
            key=F.substring_index(entry, "=", 1),
            value=F.regexp_replace(entry, r"\A[^=]*=?", ""),
        )

    def keep_last_value(group: Column) -> Column:
        values = group["values"]
        return build_struct(
            env_key=group["key"],
            env_value=F.element_at(values, -1),
            entries=F.size(values),
        )

    return F.transform(group_entries(F.transform(env, parse_entry)), keep_last_value)


def is_bind(text: Column) -> Column:
    """Check whether ``text`` matches ``host:container`` or ``host:container:ro``, ignoring trailing colons."""
    return _strip_trailing_colons(text).rlike(r"\A[^:]*:[^:]*(?::ro)?\z")


def parse_bind(text: Column) -> Column:
    parts = F.split(_strip_trailing_colons(text), ":")
    return build_struct(
        host_path=F.get(parts, 0), container_path=F.get(parts, 1), rw=F.size(parts) == 2
    )


def bind_text(bind: Column) -> Column:
    return F.concat_ws(
        ":", bind["host_path"], bind["container_path"], F.when(~bind["rw"], "ro")
    )


def is_link(text: Column) -> Column:
    """Check whether ``text`` matches ``name`` or ``name:alias``, ignoring trailing colons."""
    return _strip_trailing_colons(text).rlike(r"\A[^:]*(?::[^:]*)?\z")


def parse_link(text: Column) -> Column:
    parts = F.split(_strip_trailing_colons(text), ":")
    return build_struct(name=F.get(parts, 0), alias=F.get(parts, 1))


def link_text(link: Column) -> Column:
    return F.concat_ws(":", link["name"], link["alias"])


def restart_policy_kind(json_name: Column) -> Column:
    """Map a JSON policy name to ``never``, ``always`` or ``on_failure``, or null if it is unknown."""
    return _map_lookup(json_name, RESTART_POLICIES)


def restart_policy_name(kind: Column) -> Column:
    return _map_lookup(kind, {kind: name for name, kind in RESTART_POLICIES.items()})


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)), key
    )


def _strip_trailing_colons(text: Column) -> Column:
    return F.rtrim(text, F.lit(":"))
