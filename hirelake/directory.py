"""Query discovery for the CLI and for checks that run every query."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

REPORT_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "tracking",
    "reports",
    "matching",
    "models",
)
ALL_PACKAGES = (*REPORT_PACKAGES, "jobs", "streaming")


def discover_queries(*packages: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"hirelake.{package}.queries") for package in packages]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.getmodule(query) is module and not name.startswith("_")
    }
