"""Reference definitions of the queries, written in plain DuckDB SQL in the ``sql`` folder.

The definitions use no grids, slices or duplicate counts, so they are easy to read and independent of the
Spark jobs. The tests compare the two. A definition may select from another one by name.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates, models and recursive queries have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_standalone_sql(name: str) -> str:
    """Build a definition as a single statement over the input tables, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (_SQL_DIR / f"{current}.sql").read_text(encoding="utf-8")
        sources = re.findall(r"\b(?:from|join) (\w+_\w+)", sql_by_name[current])
        dependencies[current] = list(filter(has_plain_sql, sources))
        pending += [
            source for source in dependencies[current] if source not in sql_by_name
        ]
    ctes = (
        f"{cte_name} as (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "with " + ",\n".join(ctes) + f"\nselect * from {name}"
