"""A warehouse that holds staging, vault and quarantine tables in one store, with views in the catalog."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

from ratevault.concurrency import map_concurrently
from ratevault.model import SATELLITE_CORRECTIONS, VAULT_TABLES
from ratevault.operators.joins import union_all
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft, Snapshot, Store
from ratevault.sources.tables import InputFolder, Table
from ratevault.sources.targets import open_target
from ratevault.vault.conventions import CONVENTIONS, Conventions
from ratevault.vault.feeds import FEEDS, Feed
from ratevault.vault.mart import MART, Vault
from ratevault.vault.serving import MART_LOCATIONS, SERVED_TABLES, update_served_mart
from ratevault.vault.views import mart_sql, table_sql

log = logging.getLogger(__name__)


class Warehouse(Store):
    """A store at ``location`` with the schemas ``<name>_stage``, ``<name>_vault`` and ``<name>_mart``.

    Catalog objects are views over paths. Spark caches the file listing of a catalog table but lists
    a path again for each query, so these views let every session see later loads without a refresh.
    """

    def __init__(self, spark: SparkSession, location: str, name: str = "rates") -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(f"not a valid warehouse name: {name!r}")
        super().__init__(spark, location)
        self.name = name
        self.mart_view = f"{name}_mart.{MART.name}"

    @contextmanager
    def draft(
        self, label: str | None = None, as_of: Snapshot | None = None
    ) -> Iterator[Draft]:
        """Open a draft and, after it commits, propagate vault changes to the targets registered by :meth:`serve_mart`."""
        with super().draft(label, as_of) as draft:
            yield draft
        needs_sync = draft.is_repeat or any(
            table.name in draft.row_counts for table in SERVED_TABLES
        )
        if needs_sync and (snapshot := self.snapshot()).has_rows(MART_LOCATIONS):
            for target, path in snapshot.read(MART_LOCATIONS).collect():
                update_served_mart(self, open_target(self.spark, target, path))

    def start_vault(self, conventions: Conventions) -> None:
        """Initialize a new vault with the given conventions. An existing vault is left unchanged."""
        with self.draft() as draft:
            if not _has_vault(draft.before):
                draft.write(conventions.to_store(self.spark))

    def vault(self) -> Vault:
        """Return a consistent snapshot of the current vault."""
        return Vault.of(self.snapshot())

    def adopt(self, folder: InputFolder, tables: Iterable[Table]) -> None:
        """Register the given tables that have rows in ``folder``. They are read in place and never modified.

        Staging data is additive, but combining two vaults would duplicate keys. If the warehouse
        already has a vault, such as a migrated copy of the folder's, the folder's vault tables are
        skipped. For a staging table the warehouse has archived or rewritten, only new rows are copied.
        """
        with self.draft() as draft:
            has_vault = _has_vault(draft.before)
            managed_feeds_by_stage = {
                feed.stage: feed
                for feed in FEEDS
                if draft.before.has_rows(feed.absorbed.files)
            }
            for table in filter(folder.has_rows, tables):
                if table in managed_feeds_by_stage:
                    _import_stage_files(
                        draft, managed_feeds_by_stage[table], folder.paths(table)
                    )
                elif not (has_vault and table in VAULT_TABLES):
                    draft.adopt(table, *folder.paths(table))
                elif table.path_in(
                    str(folder.location)
                ) not in draft.before.adopted_paths(table):
                    log.warning(
                        "%s has a vault, so %s in %s is not used",
                        self.location,
                        table.name,
                        folder.location,
                    )

    def create_schemas(self, feeds: Sequence[Feed] = FEEDS) -> None:
        """Create the three schemas and any missing tables, and register the tables as catalog views."""
        stage_schema, vault_schema, _ = (
            self._create_schema(layer) for layer in ("stage", "vault", "mart")
        )
        schema_by_table = {feed.stage: stage_schema for feed in feeds} | dict.fromkeys(
            VAULT_TABLES, vault_schema
        )
        snapshot = self._create_tables([*schema_by_table, SATELLITE_CORRECTIONS])

        def create_view(table: Table) -> None:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {schema_by_table[table]}.{table.name} AS {table_sql(snapshot, table)}"
            )

        map_concurrently(self.spark, create_view, schema_by_table)

    def publish_mart(self) -> str:
        """Create or replace the view ``<name>_mart.exchange_rates``, newest first, and return its name."""
        snapshot = self._create_tables([*VAULT_TABLES, SATELLITE_CORRECTIONS])
        self._create_schema("mart")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.mart_view} AS {mart_sql(snapshot)}"
        )
        return self.mart_view

    def serve_mart(self, target: str) -> str:
        """Export the mart to a named target, register it for updates after each load, and return its path.

        A target with no configured path is stored under ``exports`` in the warehouse.
        """
        target_store = open_target(
            self.spark, target, default_path=f"{self.location}/exports/{target}"
        )
        with self.draft() as draft:
            location_df = MART_LOCATIONS.single_row(
                self.spark, target, str(target_store.location)
            )
            draft.write(
                {
                    MART_LOCATIONS: location_df.subtract(
                        draft.before.read(MART_LOCATIONS)
                    )
                }
            )
        update_served_mart(self, target_store)
        return str(target_store.location)

    def _create_tables(self, tables: Iterable[Table]) -> Snapshot:
        """Create the missing tables as empty Parquet folders with their declared types."""
        with self.draft() as draft:
            draft.write(
                {
                    table: table.empty(self.spark)
                    for table in tables
                    if not draft.before.was_written(table)
                }
            )
        return self.snapshot()

    def _create_schema(self, layer: str) -> str:
        """Create a schema if it is missing, and verify its location to avoid reusing another warehouse's schema."""
        schema = f"{self.name}_{layer}"
        expected_location = str(self.location / f"schemas/{layer}")
        escaped_location = expected_location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{escaped_location}'"
        )
        actual_location = unquote(self.spark.catalog.getDatabase(schema).locationUri)
        if actual_location != expected_location:
            raise ValueError(
                f"schema {schema} is in use at {actual_location}; give this warehouse another name"
            )
        return schema


def _has_vault(snapshot: Snapshot) -> bool:
    return any(map(snapshot.has_rows, (*VAULT_TABLES, CONVENTIONS)))


def _import_stage_files(draft: Draft, feed: Feed, paths: list[str]) -> None:
    incoming_df, files_df = feed.absorbed.unread(draft.before, paths)
    time_range = TimeRange.scan(incoming_df, "staged_at")
    existing_df = union_all(
        draft.before.read(table, time_range) for table in (feed.stage, feed.archive)
    )
    draft.write(
        {
            feed.stage: incoming_df.join(existing_df, "rid", "left_anti"),
            feed.absorbed.files: files_df,
        }
    )
