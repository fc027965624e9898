"""DuckDB SQL reference implementations, used to validate query results against an independent engine.

A ``.sql`` file can declare dependencies with a ``-- uses: a, b`` header and then reference the results
of ``a.sql`` and ``b.sql`` as tables.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_definition(name: str) -> str:
    """Build a query's SQL statement with its dependencies as CTEs. Expects views named after the raw tables."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = [
            dep
            for line in _USES_PATTERN.findall(_load_sql_files()[current])
            for dep in line.split(", ")
        ]
        pending.extend(dep for dep in graph[current] if dep not in graph)
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_load_sql_files()[cte]})"
        for cte in TopologicalSorter(graph).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
