"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each package stores them in its ``sql`` folder. They share no code with the Spark jobs, and the
tests compare the results of the two. A statement declares its dependencies in a ``-- uses:`` line.
It covers the first three monthly files unless it lists others in a ``-- months:`` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load a query's reference SQL as a single statement over the source tables."""
    return with_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def with_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions (CTEs)."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    if months_match := re.search(r"^-- months: (.+)$", statement, re.MULTILINE):
        dependencies["loaded_months"] = (
            f"SELECT unnest({months_match[1].split(', ')})\n"
        )
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
