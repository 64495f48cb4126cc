"""Reference SQL implementations of the queries, in DuckDB's dialect.

They favour clarity over performance and are used to validate the Spark plans on small datasets. Each
file in ``sql/`` is a single ``SELECT`` that may reference the input tables and the other files by name.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted((Path(__file__).parent / "sql").glob("*.sql"))
}


def has_sql_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over the input tables, inlining the query's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
