"""Registry of queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    cleaning,
    climate,
    columns,
    deliveries,
    imputation,
    jobs,
    quality,
    rollups,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    deliveries,
    columns,
    cleaning,
    rollups,
    quality,
    jobs,
    imputation,
    climate,
    streams,
)
_SQL_FOLDER = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the DuckDB reference SQL for each query, keyed by query name."""
    return {
        name: with_shared_tables(sql)
        for name, sql in _load_sql_statements(_SQL_FOLDER).items()
    }


def with_shared_tables(sql: str) -> str:
    """Prepend the ``sql/shared`` definitions that ``sql`` depends on as CTEs."""
    shared_sql = _load_sql_statements(_SQL_FOLDER / "shared")
    ctes: dict[str, str] = {}

    def add_dependencies(statement: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
            if name in shared_sql and name not in ctes:
                add_dependencies(shared_sql[name])
                ctes[name] = f"{name} AS (\n{shared_sql[name]})"

    add_dependencies(sql)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{sql})" if ctes else sql


def _load_sql_statements(folder) -> dict[str, str]:
    paths = sorted(
        (path for path in folder.iterdir() if path.name.endswith(".sql")), key=str
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
