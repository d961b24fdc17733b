"""DuckDB reference SQL for validating query results on small datasets.

Each statement is stored in a ``sql`` directory next to the code it validates, and favours
readability over scalability. A ``-- uses: a, b`` line declares dependencies to include as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def _read_statement(name: str) -> str:
    for path in _PACKAGE.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise LookupError(f"there is no SQL statement named {name}")


def _resolve_dependencies(name: str) -> dict[str, str]:
    statement = _read_statement(name)
    resolved = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for dependency in line.split(","):
            resolved |= _resolve_dependencies(dependency.strip())
    return resolved | {name: statement}


def crosscheck_sql(name: str) -> str:
    """Build the named reference query over the raw tables, with its dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
