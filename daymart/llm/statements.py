"""Reference DuckDB SQL for some corpus queries, used by the tests to verify their results."""

from __future__ import annotations

from pathlib import Path


def read_sql(name: str) -> str:
    """Read the named query's SQL file from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
