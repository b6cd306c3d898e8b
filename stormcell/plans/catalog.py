"""Registry of the predefined queries by name, with access to their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from stormcell.plans.events import queries as events
from stormcell.plans.rain import queries as rain
from stormcell.plans.register import queries as register
from stormcell.plans.risk import queries as risk
from stormcell.plans.streams import queries as streams
from stormcell.plans.topic import queries as topic

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (register, rain, risk, topic, events, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB SQL over the data directory's tables, or None if it has none."""
    if not (package := inspect.getmodule(query).__package__):
        return None
    sql_file = files(package) / f"{query.__name__}.sql"
    return _expand_sql_includes(sql_file) if sql_file.is_file() else None


def _expand_sql_includes(sql_file: Traversable) -> str:
    """Read a SQL file, recursively replacing each ``{{name}}`` with the contents of ``shared_sql/name.sql``."""
    shared_dir = files(__package__) / "shared_sql"
    sql = sql_file.read_text("utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_includes(shared_dir / f"{match[1]}.sql"),
        sql,
    )
