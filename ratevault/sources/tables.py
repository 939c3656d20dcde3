"""Table definitions, and input directories with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from ratevault.sources.files import SharedPath

# CSV as written by SQL's COPY: quotes are doubled, an empty field is null and "" is the empty string.
# Spark distinguishes the two only if nullValue is something else, here a string that no database stores.
_DUMP_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "escape": '"',
    "nullValue": "\0",
    "mode": "FAILFAST",
}


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    Attributes:
        key: the primary key columns. With concurrent writers, only the first inserts a given key.
        time: the timestamp column used for range filters. Files are sorted by it.
        single_writer: whether new rows depend on existing ones, so that writers must not run concurrently.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    time: str | None = None
    single_writer: bool = False

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Table) and self.name == other.name

    def __hash__(self) -> int:
        return hash(self.name)

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition with the schema of ``df``."""
        return cls(name, dict(df.dtypes))

    @property
    def first_column(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, folder: str) -> str:
        """Return this table's path within an input directory."""
        return f"{folder}/{self.name}.parquet"

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame whose plan lets the optimizer eliminate joins with this table."""
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        ]
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def single_row(self, spark: SparkSession, *values) -> DataFrame:
        """Return a single-row DataFrame of ``values``, for tables that store a setting or an offset."""
        return (
            spark.range(1, numPartitions=1)
            .select(*map(lit, values))
            .toDF(*self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their types. Decimals round half away from zero."""
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            )
        )


class InputFolder:
    """A read-only directory of externally written tables, read with their declared schemas.

    Instead of Parquet, a table may be a database dump named ``<table>.csv``, with a header and one
    line per row. Dumps can be read and migrated, but not adopted or streamed.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = SharedPath.at(spark, location)
        if not self.location.exists():
            raise FileNotFoundError(f"input folder {self.location} does not exist")

    def paths(self, table: Table) -> list[str]:
        """Return the paths that cover a table's existing and future Parquet files."""
        if self.is_dump(table):
            raise ValueError(
                f"{table.name} is a CSV dump; copy it into a warehouse with consolidate_vault first"
            )
        return [table.path_in(str(self.location))]

    def is_dump(self, table: Table) -> bool:
        return self._holds(table, "csv") and not self._holds(table, "parquet")

    def has_rows(self, table: Table) -> bool:
        """Return whether the table exists in the directory. An existing table may still be empty."""
        return self._holds(table, "parquet") or self._holds(table, "csv")

    def read(self, table: Table) -> DataFrame:
        """Read a table, filling columns missing from its files with nulls."""
        if self.is_dump(table):
            return self._read_dump(table)
        return self.spark.read.schema(table.schema).parquet(
            table.path_in(str(self.location))
        )

    def _holds(self, table: Table, extension: str) -> bool:
        return (self.location / f"{table.name}.{extension}").exists()

    def _read_dump(self, table: Table) -> DataFrame:
        """Read a CSV dump, matching columns by name. The time column may also be named ``timestamp``."""
        raw_df = self.spark.read.options(**_DUMP_CSV_OPTIONS).csv(
            f"{self.location}/{table.name}.csv"
        )
        if table.time:
            raw_df = raw_df.withColumnRenamed("timestamp", table.time)
        missing_columns = (
            lit(None).alias(name)
            for name in table.columns
            if name not in raw_df.columns
        )
        return table.conform(raw_df.select("*", *missing_columns))


def write_parquet(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, Column],
    options: Mapping[str, str] | None = None,
) -> dict:
    """Write a new Parquet directory and return the values of ``metric_exprs``, computed in the same pass."""
    observation = Observation()
    if metric_exprs:
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    df.write.options(**(options or {})).parquet(path)
    return observation.get if metric_exprs else {}
