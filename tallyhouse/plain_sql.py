"""Reference DuckDB SQL that defines each query's expected result for comparison in tests.

Each SQL file is named after its query and stored in the ``sql`` directory next to the query's module.
It may reference shared relations in this package's ``sql`` directory, which are prepended as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).with_name("sql")


def get_query_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement for ``query``, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    statement = path.read_text(encoding="utf-8")
    relations = _find_referenced_relations(statement)
    if not relations:
        return statement
    ctes = ",\n".join(
        f"{name} AS (\n{relation_sql})" for name, relation_sql in relations.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _find_referenced_relations(statement: str) -> dict[str, str]:
    relations: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        path = _SHARED_SQL_DIR / f"{name}.sql"
        if path.exists():
            relation_sql = path.read_text(encoding="utf-8")
            relations |= {
                **_find_referenced_relations(relation_sql),
                name: relation_sql,
            }
    return relations
