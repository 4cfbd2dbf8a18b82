"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each file in ``sql/`` is named for the job it checks and reads the tables as
views under their own names.  The tests run both sides and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
