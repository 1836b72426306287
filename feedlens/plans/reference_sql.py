"""Reference SQL that states what each exactly-defined query returns.

One file per query in the ``sql`` folder beside this module, written for DuckDB
over views named after the stored tables (so the posts table keeps its stored
``created_dat`` column there). They are independent restatements used to check
the Spark jobs, not part of how the jobs run.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()
