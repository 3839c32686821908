"""Reference SQL of queries, for DuckDB over views named after the tables.

Each ``<query>.sql`` file beside this module states what the query returns. A file may
use a shared relation by writing ``__name__``: it is replaced by the parenthesised text of
``name.sql`` (for example ``__clean_sales__``), so the cleaning rules are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"

_REF = re.compile(r"__([a-z_]+?)__")


def _expand(name: str, seen=()) -> str:
    if name in seen:
        raise ValueError(f"circular SQL reference through {name}")
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        path = SQL_DIR / f"_{name}.sql"
    text = path.read_text()
    return _REF.sub(lambda m: "(" + _expand(m.group(1), seen + (name,)) + ")", text)


def oracle_sql(name: str) -> str:
    """The expanded SQL of one query."""
    return _expand(name)


def oracle_queries() -> dict[str, str]:
    """Expanded SQL of every query that has a file (shared relations start with '_')."""
    return {p.stem: _expand(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
