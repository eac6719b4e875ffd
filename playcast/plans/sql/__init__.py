"""Reference SQL, in DuckDB's dialect, that the tests use to verify the query results.

Each ``.sql`` file is one SELECT over the input tables. A ``-- uses: a, b`` line declares dependencies on
other files, whose results it can then reference by name.
"""

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a statement and its transitive dependencies, keyed by name in topological order."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            sql_by_name |= _resolve_dependencies(dependency)
    return sql_by_name | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained statement with dependencies as CTEs. It expects views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
