"""String helpers shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHORT_ID_LENGTH = 12
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def trim_ascii(text: Column | str) -> Column:
    """Trim spaces and ASCII control characters from both ends, preserving Unicode whitespace."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def bare(name: Column | str) -> Column:
    """Strip the single leading slash that the engine adds to container names."""
    return F.regexp_replace(name, r"\A/", "")


def short_id(identifier: Column | str) -> Column:
    return F.substring(identifier, 1, SHORT_ID_LENGTH)


def extract_hostname(url: Column | str) -> Column:
    """Extract the lowercase hostname from a URL. The scheme, port and path are optional."""
    return F.lower(F.regexp_extract(url, r"\A(?:[^/:]*://)?(\[[^\]]*\]|[^/:]*)", 1))


def is_safe_path(path: Column | str) -> Column:
    """Check that a path starts at the context root and has no empty, ``.`` or ``..`` segments."""
    return F.regexp_like(path, F.lit(r"\A/")) & ~F.regexp_like(
        path, F.lit(r"/\.{0,2}(?:/|\z)")
    )
