"""Equivalent DuckDB SQL queries for the jobs, written against views named after the input tables."""

import re
from importlib.resources import files


def _read_statement(name: str) -> tuple[str, list[str]]:
    sql = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    return sql, uses_match[1].split(", ") if uses_match else []


def duckdb_sql(name: str) -> str:
    """Build the query for ``sql/<name>.sql``, recursively including its ``-- uses:`` dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql, dependencies = _read_statement(cte_name)
        for dependency in dependencies:
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
