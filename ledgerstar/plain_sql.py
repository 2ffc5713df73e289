"""Reference implementations of the jobs in DuckDB SQL, used to validate the Spark results.

Each ``.sql`` file in this package holds one query and is named for what it computes. A query may
select from another by that name, and may call the single-argument macros in ``functions/sql`` on a
column. ``render_query`` resolves these dependencies and expands the macros.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACROS_DIR = _PACKAGE_DIR / "functions" / "sql"


@cache
def _load_sql_files(rules: bool) -> dict[str, str]:
    paths = (
        path
        for path in _PACKAGE_DIR.rglob("*.sql")
        if (path.parent == _MACROS_DIR) == rules
    )
    return {
        path.stem: re.sub(
            r"(?m)^\s*--.*\n", "", path.read_text(encoding="utf-8")
        ).strip()
        for path in paths
    }


def list_query_names() -> set[str]:
    """Return the query names that ``render_query`` accepts."""
    return set(_load_sql_files(rules=False))


def render_query(name: str) -> str:
    """Render ``name`` as a self-contained query over views named after the source tables."""
    queries = _load_sql_files(rules=False)
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[current])) & set(queries)
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{queries[cte]}\n)"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return _expand_macros(f"WITH {ctes}\nSELECT * FROM {name}")


def _expand_macros(sql: str) -> str:
    macros = _load_sql_files(rules=True)
    call_pattern = re.compile(rf"\b({'|'.join(macros)})\(([\w.]+)\)")
    while call_pattern.search(sql):
        sql = call_pattern.sub(
            lambda match: f"({macros[match[1]].replace('$text', match[2])})", sql
        )
    return sql
