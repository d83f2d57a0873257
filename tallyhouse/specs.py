"""DuckDB SQL specifications of the named queries, used by the tests to validate the Spark jobs.

A query's specification is ``sql/<name>.sql`` next to its module. A ``{{name}}`` placeholder expands to the
shared subquery ``plans/sql/shared/<name>.sql``. The jobs themselves never run this SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"


def load_spec_sql(query: Callable) -> str | None:
    """Load the reference SQL for ``query``, or return None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_includes(path) if path.exists() else None


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_sql_includes(_SHARED_SQL_DIR / f'{match[1]}.sql')})",
        sql,
    )
