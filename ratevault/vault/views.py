"""SQL for the warehouse's views. The queries read paths directly, so they also pick up future loads."""

from __future__ import annotations

from ratevault.model import LINK, PAIR_HUB, SATELLITE, SATELLITE_CORRECTIONS, TYPE_HUB
from ratevault.operators.sizes import fits_broadcast
from ratevault.operators.skew import find_hot_group_hashes, get_salt_count
from ratevault.sources.store import Snapshot
from ratevault.sources.tables import Table
from ratevault.vault.corrections import build_corrected_satellite_sql


def table_sql(snapshot: Snapshot, table: Table) -> str:
    """Return the SQL for a staging or vault table, applying corrections if it is the satellite."""
    if table is not SATELLITE:
        return _files_sql(snapshot, table)
    return build_corrected_satellite_sql(
        *(
            f"({_files_sql(snapshot, source_table)})"
            for source_table in (SATELLITE, SATELLITE_CORRECTIONS)
        )
    )


def mart_sql(snapshot: Snapshot) -> str:
    """Return the SQL for the mart, ordered newest first.

    The final sort key spreads the rows of a skewed timestamp across multiple tasks.
    """
    return f"""
        SELECT satellite.record_source AS source, currency_pair_id AS currency_pair,
               rate_type_id AS rate_type, rate_value AS rate, rate_date, rate_timestamp
        FROM {_joined_vault_sql(snapshot)}
        ORDER BY rate_date DESC NULLS FIRST, rate_timestamp DESC NULLS FIRST, hash(exchange_rate_hk, link_hk)
    """


def _joined_vault_sql(snapshot: Snapshot) -> str:
    """Return the SQL that joins the satellite to its link and hubs.

    The satellite comes first, so its files are listed before those of the insert-only link and hubs.
    A load that commits as the query starts therefore cannot expose a rate without its business keys.

    A small link table is joined without hints, so Spark broadcasts it for as long as it stays small.
    A large one is salted on the current hot keys. Keys that become hot later rely on Spark's skew
    join optimization until the view is republished.
    """
    rates_sql, links_sql, pairs_sql, types_sql = (
        table_sql(snapshot, table) for table in (SATELLITE, LINK, PAIR_HUB, TYPE_HUB)
    )
    hub_joins_sql = f"LEFT JOIN ({pairs_sql}) USING (currency_pair_hk) LEFT JOIN ({types_sql}) USING (rate_type_hk)"
    if fits_broadcast(snapshot.read(LINK)):
        return f"({rates_sql}) satellite LEFT JOIN ({links_sql}) USING (link_hk) {hub_joins_sql}"

    hot_key_hashes = ", ".join(
        map(str, find_hot_group_hashes(snapshot.read(SATELLITE), ["link_hk"]))
    )
    salt_count_sql = (
        f"if(xxhash64(link_hk) IN ({hot_key_hashes}), {get_salt_count(snapshot.store.spark)}, 1)"
        if hot_key_hashes
        else "1"
    )
    return f"""
        (SELECT *, pmod(hash(exchange_rate_hk), {salt_count_sql}) AS salt FROM ({rates_sql})) satellite
        LEFT JOIN (
            SELECT link_hk, currency_pair_id, rate_type_id, explode(sequence(0, {salt_count_sql} - 1)) AS salt
            FROM ({links_sql}) {hub_joins_sql}
        ) USING (link_hk, salt)
    """


def _files_sql(snapshot: Snapshot, table: Table) -> str:
    # Adopted staging tables may lack fetch_id, which only ingestion needs.
    cast_exprs = [
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in table.columns.items()
        if name != "fetch_id"
    ]
    escaped_paths = (path.replace("`", "``") for path in snapshot.paths(table))
    return " UNION ALL ".join(
        f"SELECT {', '.join(cast_exprs)} FROM parquet.`{path}`"
        for path in escaped_paths
    )
