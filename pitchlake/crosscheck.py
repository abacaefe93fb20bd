"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

Each file lives in its package's ``sql`` directory and reads snapshot tables by name. The SQL
favors clear correctness over performance. ``{{name}}`` inlines another file in parentheses.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL file."""
    return name in _SQL_FILES


def render_sql(name: str) -> str:
    """Return the named query's SQL with all placeholders expanded recursively."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
