"""Reference implementations of the queries in DuckDB SQL. Tests compare each query with its reference.

Each file is named after the relation it computes and can select from any other file by name. Files in
``shared`` define intermediate results. The SQL favours readability over performance.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, including all its dependencies as CTEs."""
    sql_files = {file.stem: file for file in _SQL_DIR.rglob("*.sql")}
    cte_bodies: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        body = sql_files[relation].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", body):
            if dependency in sql_files and dependency not in cte_bodies:
                add_cte(dependency)
        cte_bodies[relation] = body

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{body})"
        for relation, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
