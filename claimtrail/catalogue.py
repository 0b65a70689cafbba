"""Registry of the built-in queries and the reference SQL that defines their expected results.

Every package has a `queries` module of functions that take a session and a data directory. Where a result can be
specified exactly, `sql/<name>.sql` in the same package does so in the DuckDB dialect, favouring clarity over
scalability. The tests compare each query against its reference SQL.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "operators",
    "quality",
    "reports",
    "models",
    "streaming",
    "sources",
    "functions",
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"claimtrail.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statement(name: str) -> str | None:
    """Load the reference SQL for `name`, or return None if there is none. It reads views named after the input tables.

    Each `{{other_name}}` placeholder is expanded recursively into a subquery containing that statement.
    """
    for package in PACKAGES:
        sql_file = files("claimtrail") / package / "sql" / f"{name}.sql"
        if sql_file.is_file():
            template = sql_file.read_text(encoding="utf-8")
            return re.sub(
                r"\{\{(\w+)\}\}",
                lambda match: f"(\n{load_sql_statement(match[1])})",
                template,
            )
    return None
