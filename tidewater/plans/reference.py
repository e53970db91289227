"""Reference SQL: what some jobs return, stated as plain SQL over the tables.

Each ``sql/<job>.sql`` file is written for an embedded SQL engine (DuckDB
syntax) with every table registered as a view under its own name.  The test
suite runs them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
