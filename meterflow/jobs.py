"""Job discovery, and loading of the reference SQL that defines each job's expected result."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from meterflow import plans, streaming

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameters are (spark, data_dir), keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


@cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the DuckDB queries stored alongside the jobs, keyed by file stem."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def read_sql(path: Path) -> str:
    """Read a query that expects the input tables as views, inlining each {{name}} placeholder as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{expected_sql(match[1])})",
        path.read_text(encoding="utf-8"),
    )


def expected_sql(name: str) -> str:
    """Return the reference query with the given name."""
    return read_sql(sql_files()[name])
