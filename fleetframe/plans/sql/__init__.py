"""Reference implementations of the jobs as DuckDB SQL over the input tables.

This SQL is used only by tests, to verify job results. Each file is named after its job and may
reference the shared CTEs in ``terms`` as well as the input tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(job: str) -> str:
    """Build a single SQL statement from a job's query and the CTEs it depends on."""
    query = (_SQL_DIR / f"{job}.sql").read_text()
    cte_sql = ",\n".join(
        f"{name} AS (\n{cte_query})" for name, cte_query in _resolve_ctes(query).items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})" if cte_sql else query


def _resolve_ctes(query: str) -> dict[str, str]:
    """Return the CTEs that a query references, directly or transitively, in dependency order."""
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", query):
        path = _SQL_DIR / "terms" / f"{name}.sql"
        if path.exists():
            cte_query = path.read_text()
            ctes |= _resolve_ctes(cte_query) | {name: cte_query}
    return ctes
