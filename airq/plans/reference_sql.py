"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``sql/<name>.sql`` states in plain SQL what the job of the same name
returns, over views named like the landed tables.  A first line
``-- needs: a, b`` lists the pieces it builds on; :func:`compose` turns a
piece and everything it needs, directly or not, into one self-contained
query.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def needs(name: str) -> list[str]:
    first = load(name).splitlines()[0]
    if not first.startswith("-- needs:"):
        return []
    return [n.strip() for n in first.removeprefix("-- needs:").split(",") if n.strip()]


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _ordered_needs(name: str, seen: list[str]) -> list[str]:
    for dep in needs(name):
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)
    return seen


def compose(name: str) -> str:
    """One query for ``name`` with its needs as common table expressions, each after its own needs."""
    parts = [f"{dep} AS (\n{load(dep)}\n)" for dep in _ordered_needs(name, [])]
    body = f"SELECT * FROM (\n{load(name)}\n) AS result"
    return f"WITH {',\n'.join(parts)}\n{body}" if parts else body
