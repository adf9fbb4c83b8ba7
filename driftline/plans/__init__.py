"""The jobs, by subject.

In each subject's package, `queries` runs its jobs over a folder of recorded feeds, and `sql/`
states in plain DuckDB SQL what those that can be put that way must return.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """The public functions of every subject's `queries` module, by name."""
    modules = (
        import_module(f"{__name__}.{subject.name}.queries")
        for subject in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def expected_sql(query: Query) -> str | None:
    """DuckDB SQL with the same result as one of `all_queries`, if there is any.

    A file may use the result of another in the same folder by naming it in double braces.
    """
    if not (package := query.__module__.rpartition(".")[0]):
        return None
    folder = resources.files(package) / "sql"

    def load(name: str) -> str:
        text = (folder / f"{name}.sql").read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda use: f"(\n{load(use[1])})", text)

    return (
        load(query.__name__) if (folder / f"{query.__name__}.sql").is_file() else None
    )
