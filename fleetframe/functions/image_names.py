"""Parse and validate image names: ``[registry/][namespace/]repository[:tag]``.

The first component is a registry only if it contains a dot or a colon or is ``localhost``. The canonical
form always has a tag; no default registry or namespace is added, and case is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetframe.functions.reasons import Check, first_error_reason

DEFAULT_TAG = "latest"
NONE_PLACEHOLDER = "<none>"
UNTAGGED = f"{NONE_PLACEHOLDER}:{NONE_PLACEHOLDER}"

_REGISTRY_PATTERN = r"[^/.:]*+[.:][^/]*+|localhost"
# Capture groups: registry, namespace with trailing slash, repository, tag with leading colon.
_IMAGE_NAME_PATTERN = rf"(?s)\A(?:({_REGISTRY_PATTERN})/)?+([^/]*+/)?+([^:]*+)(.*)"
_REGISTRY_PREFIX_PATTERN = rf"\A(?:(?:{_REGISTRY_PATTERN})/)?+"
_NAMESPACE_PREFIX_PATTERN = rf"{_REGISTRY_PREFIX_PATTERN}(?:[^/]*+/)?+"
# Patterns matching invalid names. A namespace or repository needs at least one of a-z or 0-9 and has at
# most 255 characters; a tag is a word character followed by up to 128 word characters, dots or hyphens.
INVALID_NAME_PATTERNS = {
    "invalid_registry": rf"\A(?!(?:{_REGISTRY_PATTERN})/)[^/]*+/[^/]*+/",
    "invalid_namespace": rf"{_REGISTRY_PREFIX_PATTERN}(?:[^/a-z0-9]*+|[^/]{{256,}}+)/",
    "invalid_repository": rf"{_NAMESPACE_PREFIX_PATTERN}(?:[^:a-z0-9]*+(?::|\z)|[^:]{{256}})",
    "invalid_tag": rf"{_NAMESPACE_PREFIX_PATTERN}[^:]*+:(?!(?:\w[\w.-]{{0,128}}+|{NONE_PLACEHOLDER})\z)",
}


def _extract_part(name: Column, group: int) -> Column:
    return F.regexp_extract(name, _IMAGE_NAME_PATTERN, group)


def checks(name: Column) -> list[Check]:
    """Return the validation checks for a non-null image name."""
    return [
        (reason, name.rlike(pattern))
        for reason, pattern in INVALID_NAME_PATTERNS.items()
    ]


def error_reason(name: Column) -> Column:
    return first_error_reason([("missing_field", name.isNull()), *checks(name)])


def canonical(name: Column) -> Column:
    """Return the canonical form of an already validated name."""
    has_tag = F.substring_index(name, "/", -1).contains(":")
    return F.concat(name, F.when(has_tag, "").otherwise(f":{DEFAULT_TAG}"))


def try_canonicalize(name: Column) -> Column:
    """Return the canonical form, or null if the name is invalid."""
    return F.when(error_reason(name).isNull(), canonical(name))


def registry(image: Column) -> Column:
    return F.nullif(_extract_part(image, 1), F.lit(""))


def extract_namespace(image: Column) -> Column:
    return F.nullif(F.rtrim(_extract_part(image, 2), F.lit("/")), F.lit(""))


def repository(image: Column) -> Column:
    return _extract_part(image, 3)


def extract_tag(image: Column) -> Column:
    """Extract the tag from a canonical name."""
    return F.substring_index(image, ":", -1)


def strip_tag(image: Column) -> Column:
    """Remove the tag from a canonical name."""
    return F.regexp_replace(image, r":[^:]*+\z", "")


def replace_registry(image: Column, new_registry: str) -> Column:
    """Return the image name with its registry set to ``new_registry``."""
    return F.concat(
        F.lit(f"{new_registry}/"),
        _extract_part(image, 2),
        _extract_part(image, 3),
        _extract_part(image, 4),
    )


def registry_label(target: Column) -> Column:
    """Return a transfer target's registry, ``(default)`` if it has none, or ``(invalid)`` for an invalid name."""
    label = F.coalesce(registry(target), F.lit("(default)"))
    return F.when(error_reason(target).isNull(), label).otherwise("(invalid)")
