"""Reference DuckDB SQL for each query, used to validate the output of the Spark jobs.

Each spec lives in the ``sql`` directory of the package that defines its query. A
``-- uses: a, b`` line declares dependencies on other specs, which it can then query as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_spec_names() -> set[str]:
    """Return the names of all query specs and their shared dependencies."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_spec(name: str) -> str:
    """Return the SQL for spec ``name``, with its dependencies included as CTEs."""
    statements: dict[str, str] = {}
    _gather(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _gather(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _gather(dependency, statements)
    statements[name] = sql
