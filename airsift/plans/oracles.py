"""Reference SQL for DuckDB, one file per query in ``sql/``, named for what it computes.

These state the queries' results independently of Spark and are used to test
them: DuckDB runs each file over the same Parquet tables registered as views.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
