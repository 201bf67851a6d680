"""Load the reference SQL definitions of the jobs, stored as .sql files next to their code.

The queries favor clarity over speed, use the DuckDB dialect, and read views named after the input
tables. They serve as specifications for analysts, and the tests compare each job with its definition.
A file declares its dependencies in lines starting with ``-- uses:``. To run a dependency on modified
inputs, it shadows the input tables and inlines the dependency with ``${name}``.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return the query in ``<name>.sql`` with all its dependencies prepended as CTEs."""
    search_dirs = (PACKAGE_DIR, *extra_dirs)
    sql_files = {
        path.stem: path
        for directory in search_dirs
        for path in directory.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def load_with_dependencies(query_name: str) -> None:
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in statements:
                    load_with_dependencies(dependency)
        statements[query_name] = re.sub(
            r"\$\{(\w+)\}",
            lambda match: load_sql_definition(match[1], *extra_dirs),
            sql,
        )

    load_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
