"""Named export targets, configured through Spark settings instead of code.

A target named ``dashboards`` is configured like this::

    spark.ratevault.target.dashboards.path                the output directory
    spark.ratevault.target.dashboards.option.<option>     a reader and writer option
    spark.ratevault.target.dashboards.secret.<option>     the environment variable with the option's value
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from ratevault.sources.store import Store

_TARGET_CONFIG_PREFIX = "spark.ratevault.target"


def open_target(
    spark: SparkSession, name: str, default_path: str | None = None
) -> Store:
    """Open the store configured for target ``name``. Secrets are read only from environment variables."""
    settings = _get_settings_by_prefix(
        spark.conf.getAll, f"{_TARGET_CONFIG_PREFIX}.{name}."
    )
    path = settings.get("path", default_path)
    if not path:
        raise KeyError(f"{_TARGET_CONFIG_PREFIX}.{name}.path is not set")
    secrets = {
        option: os.environ[env_var]
        for option, env_var in _get_settings_by_prefix(settings, "secret.").items()
    }
    return Store(spark, path, _get_settings_by_prefix(settings, "option.") | secrets)


def _get_settings_by_prefix(settings: dict[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in settings.items()
        if key.startswith(prefix)
    }
