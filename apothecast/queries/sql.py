"""DuckDB SQL reference implementations of the queries, used to verify their results independently.

Each ``<name>.sql`` file is stored next to the query of the same name. An optional first line, ``-- uses: a, b``,
declares dependencies on other SQL files that it reads as tables.
"""

from __future__ import annotations

import re
from pathlib import Path


def duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    if uses_match := re.match(r"-- uses: (.+)", sql):
        for dependency in uses_match[1].split(", "):
            if dependency not in ctes:
                _collect_ctes(dependency, ctes)
    ctes[name] = sql
