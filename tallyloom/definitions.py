"""Reference SQL definitions of the queries.

Each package has ``sql/<query>.sql`` files next to its queries. They define the expected results in DuckDB
SQL over the export's tables and share no code with the Spark implementation. The tests compare the two.
For estimates and models, the SQL instead computes the exact values they are evaluated against. Relations
shared by multiple statements are defined once, in ``warehouse/sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "warehouse" / "sql"


def definition_path(query: Callable, name: str | None = None) -> Path:
    """Return the path to a query's SQL file, or to the sibling file ``name`` if given. The file may not exist."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"


def sql_definition(query: Callable, name: str | None = None) -> str:
    """Load a reference SQL statement and prepend the shared relations it uses as CTEs."""
    statement = definition_path(query, name).read_text(encoding="utf-8")
    relations = _resolve_shared_relations(statement)
    if not relations:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_shared_relations(statement: str) -> dict[str, str]:
    """Recursively collect the shared relations a statement references, in dependency order."""
    relations: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            body = path.read_text(encoding="utf-8")
            relations |= _resolve_shared_relations(body) | {name: body}
    return relations
