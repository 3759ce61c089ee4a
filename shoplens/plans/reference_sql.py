"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is plain SQL over the catalog tables registered
as views under their own names (DuckDB dialect).  The test suite runs it
beside the Spark job and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
