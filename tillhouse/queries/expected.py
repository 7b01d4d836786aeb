"""DuckDB reference SQL that defines the expected query results independently of Spark.

Each file in ``sql/`` is named after what it computes and runs against views named after the datasets.
A ``{{name}}`` placeholder includes another file as a subquery, so each rule is defined only once.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the named query."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_expected_sql(name: str) -> str:
    """Return the fully rendered SQL for a query. ``{{name source}}`` applies one file to the result of another."""
    return _render_sql_template(name, None)


def _render_sql_template(name: str, source_sql: str | None) -> str:
    def render_subquery(match: re.Match[str]) -> str:
        statement = None
        for part in reversed(match[1].split()):
            statement = (
                source_sql
                if part == "source"
                else _render_sql_template(part, statement)
            )
        return f"({statement})"

    return re.sub(
        r"\{\{([\w ]+)\}\}",
        render_subquery,
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8"),
    )
