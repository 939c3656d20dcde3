"""Merge-on-read upserts on Parquet: append changed rows with a revision number and read the latest per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from ratevault.operators.joins import prefilter_by_keys
from ratevault.sources.spans import TimeRange
from ratevault.sources.store import Draft, Snapshot, Store
from ratevault.sources.tables import Table

# A log without a time column needs a full scan, so it is compacted once it has this many part directories.
MAX_LOG_PARTS = 64


class UpsertTable:
    """A keyed, single-writer table in which an update writes only the changed rows.

    Its ``log`` stores every revision. The table's time column, if it has one, must be immutable for each key.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        columns = {**table.columns, "revision": "bigint", "withdrawn": "boolean"}
        self.log = Table(table.name, columns, time=table.time, single_writer=True)

    def current(
        self,
        snapshot: Snapshot,
        time_range: TimeRange | None = None,
        towards: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key, excluding deleted keys, optionally limited to ``time_range``.

        ``towards`` is a best-effort prefilter: unmatched rows may be dropped. Its columns must be immutable per key.
        """
        df = snapshot.read(self.log, time_range)
        if towards is not None:
            df = prefilter_by_keys(df, towards)
        if sum(part.rows != 0 for part in snapshot.parts(self.log)) > 1:
            value_columns = [
                name for name in self.log.columns if name not in self.table.key
            ]
            latest = df.groupBy(*self.table.key).agg(
                max_by(struct(*value_columns), "revision").alias("newest")
            )
            df = latest.select(*self.table.key, "newest.*")
        return df.filter(~col("withdrawn")).select(*self.table.columns)

    def changes(self, draft: Draft, updates: DataFrame) -> dict[Table, DataFrame]:
        """Build the log records that upsert ``updates``, one row per key. A true ``withdrawn`` value deletes the key."""
        is_deleted = col("withdrawn") if "withdrawn" in updates.columns else lit(False)
        return {
            self.log: updates.withColumns(
                {"revision": lit(draft.before.version + 1), "withdrawn": is_deleted}
            )
        }

    def upsert(self, draft: Draft, updates: DataFrame) -> None:
        """Append ``updates`` to the log, or rewrite it with all current rows once it reaches ``MAX_LOG_PARTS``."""
        needs_compaction = len(draft.before.parts(self.log)) >= MAX_LOG_PARTS
        if needs_compaction:
            unchanged = self.current(draft.before).join(
                updates, list(self.table.key), "left_anti"
            )
            updates = self.table.conform(updates).unionByName(unchanged)
        draft.write(self.changes(draft, updates), replaces=needs_compaction)

    def compact(self, store: Store) -> None:
        """Rewrite the log with only the current rows, so that reads need no shuffle. Stop its writer first."""
        with store.draft() as draft:
            draft.write(self.changes(draft, self.current(draft.before)), replaces=True)
