"""DuckDB statements that state what some jobs return, for checking them.

Each ``sql/<name>.sql`` file reads the input tables as views of the same
names and returns the job's rows.  They are kept next to the jobs so a change
to a job's meaning is made in both places.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
