"""Reference SQL definitions of job results, in the DuckDB dialect.

A job has a ``<job>.sql`` file next to its module if its result under default settings can be expressed in
SQL. These queries favour readability over scalability, and the tests compare job output against them. Each
file contains one query, and its ``-- uses:`` line lists the other definitions it depends on.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def has_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def get_sql_definition(name: str) -> str:
    """Return a definition as a single query over the input tables, with its dependencies inlined as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", _files()[current], re.MULTILINE)
        dependencies[current] = uses_match[1].split(", ") if uses_match else []
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS (\n{_files()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
