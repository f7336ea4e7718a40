"""Reference SQL queries that define each job's expected result.

Each query is stored next to the job's module as ``JOB.sql``. Queries run in DuckDB against
the landed tables and are not designed to scale. Tests compare each job's output with its
reference query. Use ``${name}`` to include another query as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def list_query_names() -> set[str]:
    """Return the names of all reference queries."""
    return set(_files())


def get_query_sql(name: str) -> str:
    """Return a query's SQL with subquery placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return _SUBQUERY.sub(lambda match: f"(\n{get_query_sql(match[1])})", template)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
