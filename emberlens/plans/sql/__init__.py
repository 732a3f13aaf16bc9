"""Reference SQL (DuckDB dialect) stating what each job returns.

Each file is named after the job it describes and reads the Parquet tables
registered as views under their own names.  Tests run the SQL in DuckDB and
compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """Text of the reference SQL for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
