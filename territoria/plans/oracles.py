"""Reference SQL (DuckDB dialect) stating the result of some queries over the
raw tables; the tests compare each query with its SQL."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, one file per query under ``plans/sql``."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
