"""Reference implementations of the jobs in plain DuckDB SQL, used by tests as expected results.

Each ``sql/<name>.sql`` is located next to the code it describes and contains one query. A query
may select from the landing tables and from any other definition by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.rglob("sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> set[str]:
    """Return the names of all definitions."""
    return set(_load_definitions())


def build_statement(name: str) -> str:
    """Expand a definition into a statement that depends only on the landing tables."""
    return prepend_ctes(_load_definitions()[name])


def prepend_ctes(query: str) -> str:
    """Return ``query`` with the definitions it transitively depends on prepended as CTEs."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(sql):
            if name in _load_definitions() and name not in dependencies:
                collect_dependencies(_load_definitions()[name])
                dependencies[name] = _load_definitions()[name]

    collect_dependencies(query)
    if not dependencies:
        return query
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"
