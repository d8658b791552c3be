"""DuckDB reference queries that define each job's expected output.

The ``.sql`` files next to the jobs are written for clarity, not for scale, and share no code with
the jobs. They reference the input tables by name. ``$name`` is a placeholder for the query in
``name.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether the named query exists. Approximate and open-ended outputs have none."""
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named query and expand its references to other queries."""
    return expand_query_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_query_references(query: str) -> str:
    """Replace each ``$name`` placeholder with the named query as a parenthesized subquery."""
    template = Template(query)
    subqueries = {
        name: f"(\n{load_expected_sql(name)})" for name in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)
