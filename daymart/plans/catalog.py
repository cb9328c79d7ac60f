"""Named query discovery for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "serving",
    "loading",
    "marts",
    "quality",
    "health",
    "diagnostics",
    "restatements",
    "decisions",
    "commutes",
    "insights",
    "air",
    "streams",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Map names to public functions defined in the ``queries`` modules of ``QUERY_PACKAGES``."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
