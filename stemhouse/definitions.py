"""Reference SQL for the queries, stored alongside their code to cross-check results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it cannot be expressed in SQL.

    Reads `<name>.sql` next to the query's module, falling back to its `<NAME>_SQL` constant.
    """
    inline_sql = getattr(
        inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None
    )
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else inline_sql
