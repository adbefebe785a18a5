"""Brute-force (all-pairs) reference implementations of selected queries in DuckDB SQL."""

from __future__ import annotations

from pathlib import Path


def get_query_sql(query_name: str) -> str:
    """Return the reference SQL for the named query function."""
    return (Path(__file__).with_name("sql") / f"{query_name}.sql").read_text()
