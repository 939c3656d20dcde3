"""Roll back to a restore point. Like any migration, this writes a new vault and leaves the old one unchanged."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratevault.functions.utc import timestamp_literal
from ratevault.model import LINK, PAIR_HUB, SATELLITE, TYPE_HUB, VAULT_TABLES
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize, scratch_scope
from ratevault.sources.store import Snapshot, Store
from ratevault.sources.tables import Table
from ratevault.vault.feeds import read_stages
from ratevault.vault.inserts import InsertCandidates
from ratevault.vault.marks import is_loadable, is_pending, with_satellite_watermarks
from ratevault.vault.mart import Vault
from ratevault.vault.migrate import write_vault

# Maps each vault table to the table that archives its rolled-back rows.
ROLLED_BACK_TABLES = {
    table: Table(f"rolled_back_{table.name}", table.columns) for table in VAULT_TABLES
}


@scratch_scope()
def roll_back(vault: Vault, target: Store, restore_point: datetime) -> Store:
    """Write the vault without rows loaded after ``restore_point``, archiving them in ``ROLLED_BACK_TABLES``.

    Link and hub rows that a retained row references are always kept, as are rows with a null load date.
    """
    is_after_restore_point = (
        col("load_date") > timestamp_literal(restore_point)
    ).eqNullSafe(True)
    retained = {SATELLITE: vault.satellite.filter(~is_after_restore_point)}
    removed = {SATELLITE: vault.satellite.filter(is_after_restore_point)}
    for table, child_table in ((LINK, SATELLITE), (PAIR_HUB, LINK), (TYPE_HUB, LINK)):
        df, key = vault.tables()[table], table.first_column
        removed[table] = materialize(
            df.filter(is_after_restore_point).join(
                retained[child_table].select(key).distinct(), key, "left_anti"
            )
        )
        retained[table] = df.join(removed[table], key, "left_anti")

    restored_vault = replace(
        vault,
        pairs=retained[PAIR_HUB],
        types=retained[TYPE_HUB],
        links=retained[LINK],
        satellite=retained[SATELLITE],
    )
    reports = {ROLLED_BACK_TABLES[table]: df for table, df in removed.items()}
    write_vault(
        target, f"roll back to {restore_point.isoformat()}", restored_vault, reports
    )
    return target


def removed_rows(snapshot: Snapshot) -> DataFrame:
    """Return the rows a rollback removed. A satellite row is ``reloadable`` if the next load reinserts its observation."""
    satellite_df = snapshot.read(SATELLITE)
    candidates = InsertCandidates(
        with_satellite_watermarks(read_stages(snapshot), satellite_df),
        is_pending(),
        col("mark"),
        fits=is_loadable(),
    )
    pending_keys_df = (
        candidates.absent_observations(satellite_df)
        .selectExpr("link_hk", "rate_timestamp", "true AS comes")
        .distinct()
    )
    removed_rates_df = lookup_join(
        snapshot.read(ROLLED_BACK_TABLES[SATELLITE]),
        pending_keys_df,
        ["link_hk", "rate_timestamp"],
        "left",
    )

    def build_table_report(table: Table) -> DataFrame:
        removed_df = (
            removed_rates_df
            if table is SATELLITE
            else snapshot.read(ROLLED_BACK_TABLES[table])
        )
        is_reloadable = (
            col("comes").isNotNull()
            if table is SATELLITE
            else lit(None).cast("boolean")
        )
        columns = (
            lit(table.name),
            table.first_column,
            "record_source",
            "load_date",
            is_reloadable,
        )
        return removed_df.select(*columns).toDF(
            "table_name", "row_key", "record_source", "load_date", "reloadable"
        )

    return union_all(map(build_table_report, VAULT_TABLES))
