"""Reference SQL that states the result of some reports over the input tables.

Each ``sql/<name>.sql`` file is standard SQL over the input tables (as
views under their own names) that computes what the report of the same
name computes. The tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Report name → SQL text, for every reference statement shipped."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def stamped_statements() -> dict[str, str]:
    """Reference SQL of jobs whose output carries a stamp of the run's instant.

    The instant differs between engines and runs, so these statements leave
    the stamp column out and are compared on every other column.
    """
    return {p.stem: p.read_text() for p in sorted((SQL_DIR / "stamped").glob("*.sql"))}


# Stamp column of the jobs in ``stamped_statements``.
STAMP_COLUMNS = {"refresh_gold": "gold_updated_at", "unify_places": "gold_updated_at"}


def stamp_column(name: str) -> str:
    return STAMP_COLUMNS.get(name, "loaded_at")
