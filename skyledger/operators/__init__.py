"""Operators: reports, pricing, booking operations, audits, cascades and layouts.

Some jobs have a reference statement in DuckDB SQL beside this package
(``<job>.sql``) that states independently what the job returns with its
standing arguments; the test suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    """The reference SQL for job ``name``, or None when it has none."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
