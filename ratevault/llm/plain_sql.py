"""DuckDB SQL reference implementations of some predefined queries, used to verify their results independently.

The SQL is not designed to scale and expects a ``documents`` view with one row per id.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
