"""Discover the predefined queries and build the DuckDB SQL that validates them."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from pkgutil import walk_packages

from pyspark.sql import DataFrame

ROOT = Path(__file__).parent


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in the query subpackages, keyed by name."""
    module_infos = walk_packages([str(ROOT)], f"{__package__}.")
    modules = [
        import_module(info.name)
        for info in module_infos
        if info.name.rpartition(".")[0] != __package__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@cache
def sql_files() -> dict[str, Path]:
    return {path.stem: path for path in ROOT.glob("*/*.sql")}


def load_sql_steps(name: str) -> dict[str, str]:
    """Load ``<name>.sql`` and its transitive ``-- uses:`` dependencies, with dependencies first."""
    sql = sql_files()[name].read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.*)$", sql, re.MULTILINE)
    steps = {}
    for dependency in uses_match[1].split(", ") if uses_match else ():
        steps |= load_sql_steps(dependency)
    return steps | {name: sql}


def build_validation_sql(name: str) -> str:
    """Build a self-contained DuckDB statement that computes a query's expected result from the input tables."""
    steps = load_sql_steps(name)
    main_query = f"SELECT * FROM (\n{steps.pop(name)})"
    ctes = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps.items()
    )
    return f"WITH {ctes}\n{main_query}" if ctes else main_query
