"""Look up the predefined runs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratevault.plans import audits, ingestion, loads, models, reports, streams, upkeep


def discover_runs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the run modules by name, in definition order."""
    return {
        name: member
        for module in (loads, ingestion, streams, upkeep, audits, reports, models)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
