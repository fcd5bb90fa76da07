"""Predefined queries. Each takes a SparkSession and the folder containing the tables, and returns a DataFrame.

Queries write any output to a new folder under ``spark.checkpoint.dir``. To choose the folder and the
settings, call the job in :mod:`filmroom.plans` or use the command line.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(name: str) -> str:
    """Return DuckDB SQL that independently computes a query's expected result, over views named after the tables.

    Each ``{fragment}`` placeholder is replaced with the contents of ``sql/shared/fragment.sql``.
    """
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: expected_sql(f"shared/{match[1]}"), template
    ).strip()
