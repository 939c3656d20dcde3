"""Helpers that open the input tables and output warehouse for the built-in jobs."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ratevault.model import SATELLITE
from ratevault.sources.files import ManagedFolder, SharedPath
from ratevault.sources.scratch import get_checkpoint_dir
from ratevault.sources.store import Store, Tables
from ratevault.sources.tables import InputFolder, Table
from ratevault.vault.conventions import Conventions
from ratevault.vault.corrections import read_corrected_satellite
from ratevault.vault.feeds import FEEDS
from ratevault.vault.mart import MART, SERIES, Reduction, Vault, filter_complete_quotes
from ratevault.vault.warehouse import Warehouse

# A job without a location is a trial run. A fixed load time makes it reproducible.
TRIAL_LOAD_TIME = datetime(2024, 3, 6, tzinfo=UTC)

STAGE_TABLES = tuple(feed.stage for feed in FEEDS)

_NAME_SETTING = "spark.ratevault.warehouseName"


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the current snapshot if ``data_dir`` is a warehouse; otherwise open it as an input folder."""
    snapshot = Store(spark, data_dir).snapshot()
    return snapshot if snapshot.version else InputFolder(spark, data_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return open_tables(spark, data_dir).read(table)


def read_satellite(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corrected_satellite(open_tables(spark, data_dir))


def read_vault(spark: SparkSession, data_dir: str) -> Vault:
    return Vault.of(open_tables(spark, data_dir))


def read_quotes(
    spark: SparkSession, data_dir: str, reduction: Reduction | None = None
) -> DataFrame:
    """Read quotes from a vault, or from an exported mart, which needs no join but has no keys or load dates.

    Reports that need only part of each series can pass a ``reduction``, which is applied before the join.
    """
    tables = open_tables(spark, data_dir)
    if tables.has_rows(MART) and not tables.has_rows(SATELLITE):
        quotes = filter_complete_quotes(tables.read(MART))
        return reduction(quotes, SERIES) if reduction else quotes
    vault = Vault.of(tables)
    return vault.reduced_quotes(reduction) if reduction else vault.quotes()


def default_load_time(location: str | None) -> datetime:
    """Return the current UTC time for a persistent warehouse, or ``TRIAL_LOAD_TIME`` for a trial run."""
    return datetime.now(UTC) if location else TRIAL_LOAD_TIME


def open_workspace(spark: SparkSession, location: str | None) -> Warehouse:
    """Open the warehouse at ``location``, or a temporary one on shared storage. Its name defaults to the folder name."""
    folder = location or _create_trial_folder(spark)
    name = re.sub(r"\W", "_", folder.rstrip("/").rpartition("/")[2], flags=re.ASCII)
    return Warehouse(
        spark,
        folder,
        spark.conf.get(_NAME_SETTING, name) if location else f"trial_{name}",
    )


def open_standalone_workspace(spark: SparkSession, location: str | None) -> Warehouse:
    """Open a workspace without adopting input tables. A new vault uses delimited keys to avoid collisions."""
    warehouse = open_workspace(spark, location)
    warehouse.start_vault(Conventions(key_delimiter="|"))
    return warehouse


def open_workspace_with_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[Table], location: str | None
) -> Warehouse:
    """Open a workspace and adopt ``tables`` from the input folder, unless ``data_dir`` is the warehouse itself."""
    warehouse = open_workspace(spark, location)
    input_tables = open_tables(spark, data_dir)
    if isinstance(input_tables, InputFolder):
        warehouse.adopt(input_tables, tables)
    elif str(input_tables.store.location) != str(warehouse.location):
        raise ValueError(
            f"{data_dir} is a warehouse; give it as the location too, to load it in place"
        )
    return warehouse


def _create_trial_folder(spark: SparkSession) -> str:
    """Create a temporary folder that is removed when the application exits."""
    folder = ManagedFolder(SharedPath.at(spark, f"{get_checkpoint_dir(spark)}/trials"))
    folder.remove_at_exit()
    return str(folder)
