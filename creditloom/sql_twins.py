"""DuckDB reference queries, stored next to the jobs, that compute the same results independently.

Queries read the warehouse tables as views of the same names. A ``-- uses: a, b`` line declares
dependencies on the results of ``a.sql`` and ``b.sql``. A file named like ``scores_of.sql`` is a
template: ``scores_of_x`` renders it with ``x`` substituted for ``$rows``.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _render_statement(name: str) -> str:
    if name in _load_sql_files():
        return _load_sql_files()[name]
    template_name, table_name = name.split("_of_", 1)
    return _load_sql_files()[f"{template_name}_of"].replace("$rows", table_name)


def has_reference_sql(name: str) -> bool:
    return name in _load_sql_files()


def get_reference_sql(name: str) -> str:
    """Return the named query as a self-contained statement, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        directives = re.findall(
            r"^-- uses: (.*)$", _render_statement(cte_name), re.MULTILINE
        )
        dependencies[cte_name] = re.findall(r"\w+", " ".join(directives))
        pending += dependencies[cte_name]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_render_statement(cte_name)})"
        for cte_name in cte_order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
