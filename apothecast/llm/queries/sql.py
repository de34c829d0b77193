"""DuckDB SQL reference implementations of the corpus queries, used to verify their results independently."""

from __future__ import annotations

from pathlib import Path


def read_corpus_sql(name: str) -> str:
    """Read the SQL statement from ``<name>.sql`` in this package's directory."""
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
