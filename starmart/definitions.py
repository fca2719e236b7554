"""Reference SQL definitions of job outputs, stored alongside their implementations.

Each definition specifies a job's expected output as simply as possible and is not optimized for scale. The tests
run it in DuckDB on the staging tables and compare the result with the job's output. A definition can declare
dependencies on other definitions in a ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL statement with its dependencies inlined."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend the statement's dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{name} AS (\n{query})" for name, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql}\n)"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    directives = (
        line.removeprefix(_USES_DIRECTIVE)
        for line in sql.splitlines()
        if line.startswith(_USES_DIRECTIVE)
    )
    for name in (
        name.strip() for directive in directives for name in directive.split(",")
    ):
        if name not in ctes:
            query = _SQL_FILES[name].read_text(encoding="utf-8")
            _collect_dependencies(query, ctes)
            ctes[name] = query
