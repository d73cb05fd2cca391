"""Array helpers that operate within a single row and require no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def group_entries(entries: Column) -> Column:
    """Group an array of (key, value) into an array of (key, values), sorted by key.

    Value order is preserved. Sort-based grouping keeps this fast for records with thousands of entries.
    """
    indexed = F.transform(
        entries,
        lambda entry, i: build_struct(key=entry["key"], pos=i, value=entry["value"]),
    )

    def group_sorted(sorted_entries: Column) -> Column:
        def find_boundaries(offset: int) -> Column:
            def index_if_boundary(entry: Column, i: Column) -> Column:
                return F.when(
                    ~entry["key"].eqNullSafe(F.get(sorted_entries, i + offset)["key"]),
                    i,
                )

            return F.array_compact(F.transform(sorted_entries, index_if_boundary))

        def build_group(start: Column, end: Column) -> Column:
            values = F.transform(
                F.sequence(start, end), lambda i: F.get(sorted_entries, i)["value"]
            )
            return build_struct(key=F.get(sorted_entries, start)["key"], values=values)

        return F.zip_with(find_boundaries(-1), find_boundaries(1), build_group)

    # The single-element array binds the sorted entries to a lambda variable, so the sort runs only once.
    return F.transform(F.array(F.sort_array(indexed)), group_sorted)[0]


def true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the sorted names of the conditions that evaluate to true."""
    return F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )


def sorted_distinct(values: Column) -> Column:
    return F.sort_array(F.array_distinct(values))


def format_map_entries(mapping: Column | str) -> Column:
    """Format a map as a sorted array of ``key=value`` strings."""
    formatted = F.transform(
        F.map_entries(mapping),
        lambda entry: F.concat_ws("=", entry["key"], entry["value"]),
    )
    return F.sort_array(formatted)
