"""Reference implementations of the queries in DuckDB SQL, used to verify results independently.

Each ``sql/<name>.sql`` file next to a ``queries`` module contains one ``SELECT``. It can read the
input tables and reference any other such file by name. A ``{{name}}`` placeholder expands to the
full statement, so it can run against input tables redefined by an enclosing ``WITH``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the names of all statements, including queries and their shared intermediate steps."""
    return sorted(_load_sql_files())


def statement(name: str) -> str:
    """Build a self-contained SQL statement that depends only on the input tables."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_sql_files()[step]})" for step in _steps(name)
    )
    ctes = re.sub(r"\{\{(\w+)}}", lambda match: statement(match[1]), ctes)
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order, followed by ``name``."""
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    dependencies = [
        step
        for source in sources
        if source in _load_sql_files()
        for step in _steps(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}
