"""Reference SQL for the jobs, written for DuckDB over the raw tables.

Each ``sql/<job>.sql`` states in plain SQL what the job of the same name
returns, with the raw tables registered as views under their own names
(``raw_orders`` and so on).  ``sql/base.sql`` holds the staging models and
marts as common table expressions; a job file continues it with more CTEs
(starting with a comma) or with its final ``SELECT``.  The tests run both
engines on the same tables and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BASE = "base"


def reference_queries() -> dict[str, str]:
    """{job name: complete DuckDB query}."""
    base = (SQL_DIR / f"{BASE}.sql").read_text()
    return {
        path.stem: f"{base}\n{path.read_text()}"
        for path in sorted(SQL_DIR.glob("*.sql"))
        if path.stem != BASE
    }
