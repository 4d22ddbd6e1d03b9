"""Registry of the built-in queries, with equivalent reference SQL for most of them."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stackwatch.queries import alarms, live, modelling, recordings, traffic

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = resources.files("stackwatch.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (recordings, alarms, modelling, traffic, live)
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def equivalent_sql(name: str) -> str:
    """Build a query's equivalent DuckDB SQL over the standard tables, for verifying its result on small datasets.

    A SQL file can declare dependencies on other files in a line starting with ``-- uses:``. Each becomes a CTE.
    """
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text()
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        statements.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
