"""Query plans over a folder of input tables, and the end-to-end jobs.

Many queries have a DuckDB statement beside them in `sql/<name>.sql` that
states the same result over the same tables (registered as views under
their table names); the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    """The DuckDB statement for query `name`."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def sql_names() -> list[str]:
    """Names of the queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
