"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file computes the result of the query of the same name
over the input tables registered as views under their own names. The files
in ``unstamped/`` do the same for queries that also return a run timestamp,
leaving that column out. The tests compare the Spark jobs with these
statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


# Columns each run fills with its own clock; left out of the statements below.
RUN_STAMPS = ("ingested_at", "checked_at")


def unstamped_sql(name: str) -> str:
    """SQL stating a query's result apart from its run timestamps."""
    return (_HERE / "unstamped" / f"{name}.sql").read_text(encoding="utf-8")


def available_unstamped() -> list[str]:
    return sorted(p.stem for p in (_HERE / "unstamped").glob("*.sql"))
