"""Reference SQL definitions of the queries, used by the tests to validate the Spark jobs.

Each package stores its definitions in its `sql` folder. They use the DuckDB dialect and select from views named after
the source tables. Two comment directives are supported:

    -- uses: dim_customers, fact_orders          other definitions that this one depends on
    -- returns: revenue DOUBLE, orders BIGINT    output types, for columns that stay exact until the final cast
"""

import re
from pathlib import Path


def _read_definition(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _parse_directive(sql: str, keyword: str) -> list[str]:
    return [
        item
        for line in re.findall(rf"^-- {keyword}: (.+)$", sql, re.MULTILINE)
        for item in line.split(", ")
    ]


def build_statement(definition: str) -> str:
    """Build a single SQL statement from a definition, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, sql: str) -> None:
        for dependency in _parse_directive(sql, "uses"):
            if dependency not in ctes:
                add_cte(dependency, _read_definition(dependency))
        ctes[name] = sql

    add_cte("defined", definition)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    # Cast through VARCHAR so that a decimal converts to the nearest double.
    casts = [
        f"{name}::VARCHAR::{dtype} AS {name}"
        for name, dtype in map(str.split, _parse_directive(definition, "returns"))
    ]
    columns = f"* REPLACE ({', '.join(casts)})" if casts else "*"
    return f"WITH {cte_sql}\nSELECT {columns} FROM defined"


def sql_definition(name: str) -> str:
    """Return the complete SQL statement for the named query."""
    return build_statement(_read_definition(name))
