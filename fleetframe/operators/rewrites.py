"""Replace fields of decoded container configs and host configs in bulk.

A condition is a Column or a SQL expression string. A new value is a Column of the field's decoded type,
or a plain Python value in the API's format:

    rewrite_configs(specs, F.col("rollout") == "batch", env={"OPTS": "a=1"}, exposed_ports=["9100/tcp"])
    rewrite_host_configs(specs, "host_config.privileged", privileged=False, binds=["/a:/b:ro"])

Existing values are overwritten, never appended to. The ``matched`` column flags rows matched by any
rewrite so far. An invalid value is a caller error rather than bad data, so it fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetframe.functions import image_names, ports, settings
from fleetframe.functions.arrays import build_struct, sorted_distinct
from fleetframe.functions.records import DEVICE_FIELDS, LIMITS, STREAM_FLAGS

_NULL_WHEN_EMPTY = ("working_dir", "user_name", "hostname", "domain_name")


def rewrite_configs(df: DataFrame, where: Column | str, **updates: Any) -> DataFrame:
    """Set fields of ``config`` on rows that match the condition.

    Supported fields are image, entry_point, command, env (a mapping), exposed_ports, volumes,
    working_dir, user_name, hostname, domain_name, streams (the names of the enabled flags), labels and
    network_disabled. An empty working_dir, user_name, hostname or domain_name becomes null.
    """
    values = _as_columns(updates, _CONFIG_CONVERTERS)
    for name in values.keys() & _NULL_WHEN_EMPTY:
        values[name] = F.nullif(values[name], F.lit(""))
    return _rewrite(df, "config", where, values)


def rewrite_host_configs(
    df: DataFrame, where: Column | str, **updates: Any
) -> DataFrame:
    """Set fields of ``host_config`` on rows that match the condition.

    Supported fields are port_bindings (port to a list of (ip, host port)), publish_all_ports, links,
    binds, volumes_from, devices (triples), read_only_rootfs, dns, dns_search, network_mode,
    privileged, capabilities (``add`` and ``drop`` lists), limits (replaces all five; omitted limits
    are unset) and restart_policy (``never``, ``always`` or ``("on_failure", retries)``).
    """
    return _rewrite(
        df, "host_config", where, _as_columns(updates, _HOST_CONFIG_CONVERTERS)
    )


def _rewrite(
    df: DataFrame, struct_col: str, where: Column | str, values: dict[str, Column]
) -> DataFrame:
    schema = df.schema[struct_col].dataType
    _validate_names(values, schema.names)
    updated = F.col(struct_col)
    for name, value in values.items():
        updated = updated.withField(
            name, value.cast(schema[name].dataType.simpleString())
        )
    is_match = F.coalesce(
        F.expr(where) if isinstance(where, str) else where, F.lit(False)
    )
    return df.withColumns(
        {
            struct_col: F.when(is_match, updated).otherwise(F.col(struct_col)),
            "matched": (
                is_match | F.col("matched") if "matched" in df.columns else is_match
            ),
        }
    )


def _as_columns(
    updates: dict[str, Any], converters: dict[str, Callable[[Any], Column]]
) -> dict[str, Column]:
    return {
        key: value if isinstance(value, Column) else converters.get(key, F.lit)(value)
        for key, value in updates.items()
    }


def _validate_names(names: Iterable[str], allowed: Iterable[str]) -> None:
    unknown = set(names) - set(allowed)
    if unknown:
        raise ValueError(
            f"Unknown: {', '.join(sorted(unknown))}. Known: {', '.join(allowed)}."
        )


def _parse_or_raise(
    text: str, is_valid: Callable[[Column], Column], parse: Callable[[Column], Column]
) -> Column:
    value = F.lit(text)
    return F.when(is_valid(value), parse(value)).otherwise(
        F.raise_error(F.lit(f"Invalid new value: {text}"))
    )


def _parse_image(name: str) -> Column:
    return _parse_or_raise(
        name,
        lambda value: image_names.error_reason(value).isNull(),
        image_names.canonical,
    )


def _parse_port(text: str) -> Column:
    return _parse_or_raise(text, ports.is_port, ports.parse_port)


def _build_stream_flags(flags: Iterable[str]) -> Column:
    flags = set(flags)
    _validate_names(flags, STREAM_FLAGS)
    return build_struct(**{name: F.lit(name in flags) for name in STREAM_FLAGS})


def _build_port_bindings(bound: Mapping[str, list[tuple[str, int]]]) -> Column:
    def build_bindings(pairs: list[tuple[str, int]]) -> Column:
        return F.array(
            *(
                build_struct(host_ip=F.lit(ip), host_port=F.lit(port))
                for ip, port in pairs
            )
        )

    entries = [
        build_struct(key=_parse_port(port), value=build_bindings(pairs))
        for port, pairs in bound.items()
    ]
    return ports.to_port_map(F.array(*entries)) if entries else F.array()


def _build_capabilities(lists: Mapping[str, list[str]]) -> Column:
    _validate_names(lists, ("add", "drop"))
    return build_struct(
        add=F.lit(lists.get("add", [])), drop=F.lit(lists.get("drop", []))
    )


def _build_limits(limits: Mapping[str, Any]) -> Column:
    _validate_names(limits, (*LIMITS, "cpuset"))
    return build_struct(
        **{name: F.lit(limits.get(name, 0)) for name in LIMITS},
        cpuset=F.lit(limits.get("cpuset")),
    )


def _build_restart_policy(policy: str | tuple[str, int]) -> Column:
    kind, retries = (policy, None) if isinstance(policy, str) else policy
    _validate_names([kind], settings.RESTART_POLICIES.values())
    if (kind == "on_failure") != (retries is not None):
        raise ValueError("on_failure, and only on_failure, takes a retry count.")
    return build_struct(kind=F.lit(kind), max_retries=F.lit(retries))


_CONFIG_CONVERTERS: dict[str, Callable[[Any], Column]] = {
    "image": _parse_image,
    "env": lambda variables: F.lit(
        [f"{key}={value}" for key, value in variables.items()]
    ),
    "exposed_ports": lambda values: sorted_distinct(F.array(*map(_parse_port, values))),
    "volumes": lambda paths: F.lit(sorted(set(paths))),
    "streams": _build_stream_flags,
    "labels": lambda labels: F.create_map(
        *(F.lit(text) for pair in labels.items() for text in pair)
    ),
}
_HOST_CONFIG_CONVERTERS: dict[str, Callable[[Any], Column]] = {
    "port_bindings": _build_port_bindings,
    "links": lambda links: F.array(
        *(
            _parse_or_raise(link, settings.is_link, settings.parse_link)
            for link in links
        )
    ),
    "binds": lambda binds: F.array(
        *(
            _parse_or_raise(bind, settings.is_bind, settings.parse_bind)
            for bind in binds
        )
    ),
    "devices": lambda devices: F.array(
        *(
            build_struct(**dict(zip(DEVICE_FIELDS, map(F.lit, device), strict=True)))
            for device in devices
        )
    ),
    "capabilities": _build_capabilities,
    "limits": _build_limits,
    "restart_policy": _build_restart_policy,
}
