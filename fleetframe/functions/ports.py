"""Parse, validate and format ports and their host bindings.

The API represents ports as an array of rows, a map from ``80/tcp`` to bindings, or a set. The
first two decode to a *port map*: an array of (port, protocol, bindings) sorted by port, where each
binding is (host_ip, host_port). Unlike a Spark map, it supports comparison and grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from fleetframe.functions.arrays import group_entries, build_struct, sorted_distinct
from fleetframe.functions.strict_json import VARIANT, INT, TEXT, JsonPath, shape

PROTOCOLS = ("tcp", "udp")
ALL_INTERFACES = "0.0.0.0"

PORT_ROWS_SCHEMA = ArrayType(
    shape({"PrivatePort": INT, "Type": TEXT}, {"PublicPort": INT, "IP": TEXT})
)
PORT_KEYS_SCHEMA = MapType(TEXT, VARIANT)
_BINDING_SCHEMA = shape({"HostIp": TEXT, "HostPort": TEXT})


def is_port(text: Column) -> Column:
    """Check whether a string consists of digits that fit in an int, followed by ``/tcp`` or ``/udp``."""
    return _is_int(
        F.regexp_extract(text, rf"\A([0-9]+)/(?:{'|'.join(PROTOCOLS)})\z", 1)
    )


def parse_port(text: Column) -> Column:
    return build_struct(
        port=F.substring_index(text, "/", 1).try_cast("int"),
        protocol=F.substring_index(text, "/", -1),
    )


def port_text(port: Column) -> Column:
    return F.concat_ws("/", port["port"].cast("string"), port["protocol"])


def binding_text(binding: Column) -> Column:
    return F.concat_ws(":", binding["host_ip"], binding["host_port"].cast("string"))


def has_invalid_port_key(ports: JsonPath) -> Column:
    return F.exists(F.map_keys(ports.members()), lambda key: ~is_port(key))


def has_invalid_port(ports: JsonPath) -> Column:
    """Check whether a port-to-bindings map has an invalid key or host port."""

    def has_invalid_host_port(bindings: Column) -> Column:
        return F.exists(
            _read_raw_bindings(JsonPath(bindings)),
            lambda binding: ~_is_int(binding["HostPort"]),
        )

    return has_invalid_port_key(ports) | F.exists(
        F.map_values(ports.members()), has_invalid_host_port
    )


def read_port_set(ports: JsonPath) -> Column:
    return sorted_distinct(
        F.transform(F.map_keys(ports.read_or_default(PORT_KEYS_SCHEMA)), parse_port)
    )


def read_port_map(ports: JsonPath) -> Column:
    def parse_binding(raw_binding: Column) -> Column:
        return build_struct(
            host_ip=raw_binding["HostIp"],
            host_port=raw_binding["HostPort"].try_cast("int"),
        )

    def parse_entry(entry: Column) -> Column:
        bindings = F.transform(
            _read_raw_bindings(JsonPath(entry["value"])), parse_binding
        )
        return build_struct(key=parse_port(entry["key"]), value=bindings)

    return to_port_map(
        F.transform(F.map_entries(ports.read_or_default(PORT_KEYS_SCHEMA)), parse_entry)
    )


def read_port_rows(rows: JsonPath) -> Column:
    """Group a container's flat port rows into a port map, with bindings in reverse input order.

    A row counts as a binding only if it has both a public port and an IP. Unsupported protocols are dropped.
    """

    def to_entry(row: Column) -> Column:
        is_bound = row["PublicPort"].isNotNull() & row["IP"].isNotNull()
        binding = build_struct(host_ip=row["IP"], host_port=row["PublicPort"])
        return build_struct(
            key=build_struct(port=row["PrivatePort"], protocol=row["Type"]),
            value=F.when(is_bound, F.array(binding)).otherwise(F.array()),
        )

    supported_rows = F.filter(
        rows.read_or_default(PORT_ROWS_SCHEMA), lambda row: row["Type"].isin(*PROTOCOLS)
    )
    return to_port_map(F.transform(F.reverse(supported_rows), to_entry))


def to_port_map(entries: Column) -> Column:
    """Build a port map from an array of (key: port, value: bindings), merging duplicate ports."""

    def merge_bindings(group: Column) -> Column:
        port = group["key"]
        return build_struct(
            port=port["port"],
            protocol=port["protocol"],
            bindings=F.flatten(group["values"]),
        )

    return F.transform(group_entries(entries), merge_bindings)


def flatten_port_map(port_map: Column | str) -> Column:
    """Flatten a port map to one (port, protocol, host_ip, host_port) struct per binding or unbound port."""

    def flatten_port(port: Column) -> Column:
        def build_row(binding: Column) -> Column:
            return build_struct(
                port=port["port"],
                protocol=port["protocol"],
                host_ip=binding["host_ip"],
                host_port=binding["host_port"],
            )

        bindings = port["bindings"]
        return F.transform(
            F.when(F.size(bindings) > 0, bindings).otherwise(F.array(F.lit(None))),
            build_row,
        )

    return F.flatten(F.transform(port_map, flatten_port))


def format_port_map(port_map: Column | str) -> Column:
    """Format a port map as sorted strings: ``80/tcp=0.0.0.0:8080`` per binding and ``80/tcp`` per unbound port."""

    def format_row(row: Column) -> Column:
        return F.concat_ws(
            "=", port_text(row), F.when(row["host_port"].isNotNull(), binding_text(row))
        )

    return F.sort_array(F.transform(flatten_port_map(port_map), format_row))


def _is_int(text: Column) -> Column:
    return F.regexp_extract(text, r"\A[0-9]+\z", 0).try_cast("int").isNotNull()


def _read_raw_bindings(value: JsonPath) -> Column:
    """Read a port's raw bindings, returning an empty array if the value is not an array of bindings."""

    def is_invalid_binding(element: JsonPath) -> Column:
        return (
            element["HostIp"].read_exactly(TEXT).isNull()
            | element["HostPort"].read_exactly(TEXT).isNull()
        )

    return F.when(
        ~value.any_element(is_invalid_binding), value.read(ArrayType(_BINDING_SCHEMA))
    ).otherwise(F.array())
