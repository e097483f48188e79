"""Independent DuckDB SQL reference implementations of the queries, over the same tables.

A statement can reference another by file name, like a view. Its ``-- uses:`` line lists those dependencies.
"""

from __future__ import annotations

import re
from importlib.resources import files

SQL_FOLDER = files("firmatlas.queries") / "sql"


def _resolve_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                _resolve_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def has_statement(name: str) -> bool:
    """Return whether a SQL file exists for the named query."""
    return (SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
