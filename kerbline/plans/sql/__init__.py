"""DuckDB reference SQL that the tests use to compute each named query's expected result.

Each ``NAME.sql`` corresponds to the query of that name and expects the tables as views. The SQL
favours simplicity over mirroring the Spark plans. A ``$fragment`` placeholder expands to the
common table expressions in ``shared/fragment.sql``.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def cross_check_sql() -> dict[str, str]:
    """Return the reference SQL keyed by query name, with all fragments expanded."""
    sql_dir = files(__name__)
    fragments = _read_statements(sql_dir / "shared")

    def expand_fragments(sql: str) -> str:
        template = Template(sql)
        placeholders = template.get_identifiers()
        return template.substitute(
            {name: expand_fragments(fragments[name]) for name in placeholders}
        )

    return {
        name: expand_fragments(sql) for name, sql in _read_statements(sql_dir).items()
    }


def _read_statements(sql_dir: Traversable) -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8").strip()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
