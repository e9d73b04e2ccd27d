"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package's ``sql`` folder specifies its queries' expected results in simple, unoptimized SQL, and the
tests validate the Spark code against them. A definition is a single SELECT over the input tables and
other definitions, which it references as tables. A first line of the form ``-- With hits as: <name>``
overrides the ``hits`` table with another definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def definition_names() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_SQL_FILES)


def build_standalone_sql(name: str) -> str:
    """Build a single statement over the input tables by including a definition's dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if (
            hits_override := re.match(r"-- With hits as: (\w+)", sql)
        ) and "hits" not in ctes:
            add_cte(hits_override[1])
            ctes["hits"] = f"SELECT * FROM {hits_override[1]}\n"
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{dependency} AS (\n{sql})" for dependency, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
