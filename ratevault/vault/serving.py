"""Export the mart to a fixed path that any Parquet reader can query without this library or a server.

Each update writes a new version (the ``edition`` column) that contains only the changed days and is
committed by a single rename. Readers select the latest version of each day, so the query returned by
:func:`served_mart_sql` never changes.
"""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit, struct

from ratevault.functions.utc import timestamp_literal, utc_date
from ratevault.model import (
    INITIAL_HIGH_WATER_MARK,
    SATELLITE,
    SATELLITE_CORRECTIONS,
    VAULT_TABLES,
)
from ratevault.operators.joins import union_all
from ratevault.sources.scratch import materialize
from ratevault.sources.store import CommitConflict, Draft, Snapshot, Store
from ratevault.sources.tables import Table
from ratevault.vault.mart import MART, Vault

# The export targets registered with a warehouse, and the tables whose changes trigger an update.
MART_LOCATIONS = Table("mart_addresses", {"target": "string", "path": "string"})
SERVED_TABLES = (*VAULT_TABLES, SATELLITE_CORRECTIONS)

_VERSION_COLUMNS = {"day": "date", "edition": "bigint"}
_LINK_NAME_COLUMNS = ("link_hk", "currency_pair", "rate_type")
_SERVED_DAYS = Table("served_days", _VERSION_COLUMNS, single_writer=True)
_SERVED_RATES = Table(
    "served_rates",
    {**MART.columns, **_VERSION_COLUMNS, "link_hk": "string"},
    time=MART.time,
)
# Links served with a null currency pair or rate type, by day. If the name arrives later, that day is rewritten.
_SERVED_UNNAMED_LINKS = Table(
    "served_unnamed_links",
    {**dict.fromkeys(_LINK_NAME_COLUMNS, "string"), **_VERSION_COLUMNS},
)


def served_mart_sql(address: str) -> str:
    """Return the SQL that reads the served mart at ``address``.

    The days table comes first in the query, so no version is listed without its rates.
    """
    days_source, rates_source = (
        f"parquet.`{address.replace('`', '``')}/commits/*/{table.name}`"
        for table in (_SERVED_DAYS, _SERVED_RATES)
    )
    return f"""
        SELECT {", ".join(MART.columns)}
        FROM (SELECT day, max(edition) AS edition FROM {days_source} GROUP BY day)
        JOIN {rates_source} USING (day, edition)
    """


def read_served_mart(spark: SparkSession, address: str) -> DataFrame:
    """Read a snapshot of the served mart at ``address``. Later versions do not affect the result."""
    return spark.sql(served_mart_sql(address))


def update_served_mart(warehouse: Store, target: Store) -> None:
    """Sync the target with the warehouse, retrying if a concurrent update commits first."""
    while True:
        with suppress(CommitConflict):
            target_snapshot, warehouse_snapshot = (
                target.snapshot(),
                warehouse.snapshot(),
            )
            new_commits = _get_unpublished_commits(target_snapshot, warehouse_snapshot)
            if new_commits is None or any(map(new_commits.has_rows, SERVED_TABLES)):
                with target.draft(
                    f"{warehouse.location}@{target_snapshot.version}@{warehouse_snapshot.version}",
                    target_snapshot,
                ) as draft:
                    _write_version(draft, Vault.of(warehouse_snapshot), new_commits)
            return


def _get_unpublished_commits(
    target_snapshot: Snapshot, warehouse_snapshot: Snapshot
) -> Snapshot | None:
    """Return the warehouse commits made since the last export, as recorded in that export's commit label.

    Return None if there is no previous export or the last one came from another warehouse.
    """
    labels = [
        commit.label
        for commit in target_snapshot.commits
        if _SERVED_DAYS.name in commit.parts
    ]
    source_location, _, version = (
        labels[-1].rsplit("@", 2) if labels else (None, None, None)
    )
    return (
        warehouse_snapshot.since(int(version))
        if source_location == str(warehouse_snapshot.store.location)
        else None
    )


def _write_version(draft: Draft, vault: Vault, new_commits: Snapshot | None) -> None:
    version = lit(draft.before.version + 1)
    changed_days_df = materialize(
        _changed_days(draft.before, vault, new_commits)
        .distinct()
        .withColumn("edition", version)
    )
    # There is at most one row per calendar day, so the days are small enough to broadcast.
    changed_rates_df = vault.satellite.withColumn("day", _day()).join(
        broadcast(changed_days_df), "day"
    )
    unnamed_link_hk = expr(
        "IF(currency_pair IS NULL OR rate_type IS NULL, link_hk, NULL)"
    )
    draft.write(
        {
            _SERVED_DAYS: changed_days_df,
            _SERVED_RATES: replace(vault, satellite=changed_rates_df)
            .history()
            .withColumn("link_hk", unnamed_link_hk),
        }
    )
    draft.write(
        {
            _SERVED_UNNAMED_LINKS: _SERVED_UNNAMED_LINKS.conform(
                draft.read(_SERVED_RATES).filter("link_hk IS NOT NULL")
            ).distinct()
        }
    )


def _changed_days(
    target_snapshot: Snapshot, vault: Vault, new_commits: Snapshot | None
) -> DataFrame:
    """Return the days affected by ``new_commits``, or all days (including previously served ones) if it is None."""
    if new_commits is None:
        return vault.satellite.select(_day()).union(
            target_snapshot.read(_SERVED_DAYS).select("day")
        )
    latest_versions_df = (
        target_snapshot.read(_SERVED_DAYS)
        .groupBy("day")
        .agg(F.max("edition").alias("edition"))
    )
    served_names = struct(*_LINK_NAME_COLUMNS).alias("old")
    unnamed_links_df = (
        target_snapshot.read(_SERVED_UNNAMED_LINKS)
        .join(latest_versions_df, list(_VERSION_COLUMNS))
        .select("day", "link_hk", served_names)
    )
    updated_links_df = unnamed_links_df.join(vault.named_links(), "link_hk").filter(
        col("old") != struct(*_LINK_NAME_COLUMNS)
    )
    changed_day_dfs = (
        new_commits.read(table).select(_day())
        for table in (SATELLITE, SATELLITE_CORRECTIONS)
    )
    return union_all([updated_links_df.select("day"), *changed_day_dfs])


def _day() -> Column:
    return utc_date(
        coalesce("rate_timestamp", timestamp_literal(INITIAL_HIGH_WATER_MARK))
    ).alias("day")
