"""Load the reference SQL (DuckDB dialect) that defines each query's expected result.

``sql/<query>.sql`` is resolved relative to the query's module. A ``{{name}}`` placeholder expands to the
statement in ``name.sql`` in the same directory, so shared logic is defined only once.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def get_query_sql(query: Callable) -> str | None:
    """Return the expanded SQL for a query function, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_sql_template(path.with_stem(match[1]))})",
        template,
    )
