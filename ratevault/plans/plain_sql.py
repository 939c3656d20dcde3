"""DuckDB SQL equivalents of the built-in jobs, used to verify their results independently.

The statements define only the expected results and ignore scale and storage. They expect each input
table as a view of the same name. ``$name`` references another statement, including those in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("ratevault.plans") / "sql"


def list_sql_runs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL equivalent."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load the named SQL statement and expand its subquery references."""
    folder = _SQL_FOLDER if name in list_sql_runs() else _SQL_FOLDER / "shared"
    return expand_subqueries((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``$name`` placeholder with the referenced statement as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", statement)
