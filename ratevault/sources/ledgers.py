"""Track the processed files of a growing directory so that jobs can run incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratevault.sources.scratch import materialize_with_time_range
from ratevault.sources.store import Snapshot
from ratevault.sources.tables import Table

_FILE_COLUMNS = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List the files currently under ``paths`` without opening them."""
    return spark.read.format("binaryFile").load(paths).select(*_FILE_COLUMNS)


class FileLedger:
    """Tracks which files of an adopted ``table`` an ``operation`` has processed. A rewritten file counts as new."""

    def __init__(self, table: Table, operation: str) -> None:
        self.table = table
        self.files = Table(f"{table.name}_{operation}_files", _FILE_COLUMNS)

    def unread(
        self, snapshot: Snapshot, paths: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows and the listing of unprocessed files. Commit the listing to ``files`` with the results.

        Spark prunes files by modification time, so a processed file is reread only if a new file
        predates it. Files are listed first, so none is marked as processed without having been read.
        """
        spark = snapshot.store.spark
        files = list_files(spark, paths)
        df = spark.read.schema(self.table.schema).parquet(*paths)
        if not snapshot.has_rows(self.files):
            return df, files
        new_files = files.join(
            snapshot.read(self.files), list(_FILE_COLUMNS), "left_anti"
        )
        new_files, modification_range = materialize_with_time_range(
            new_files, "modificationTime"
        )
        return (
            df.filter(modification_range.holds("_metadata.file_modification_time")),
            new_files,
        )
