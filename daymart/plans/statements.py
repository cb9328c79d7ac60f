"""Load the DuckDB reference SQL that defines each named query's result over the input tables.

The statements favor clarity over performance, and tests validate the queries against them. Each is
stored next to its query. A ``$name`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_statement(name: str) -> str:
    """Return the fully expanded SQL for a named query or shared subquery."""
    [path] = Path(__file__).parent.glob(f"*/{name}.sql")
    return expand_references(path.read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace each ``$name`` placeholder with the named statement as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
