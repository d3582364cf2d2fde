"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each ``sql/<job>.sql`` file reads the stored tables registered as views
under their own names.  The tests run every statement next to the Spark
job of the same name and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> its reference SQL statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
