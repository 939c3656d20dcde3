"""Hash key and business date conventions for a vault.

A migration that changes either stores the new conventions with the new vault, and all subsequent loads
and checks of that vault use them.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from ratevault.functions.keys import hash_key, timestamp_text
from ratevault.functions.utc import date_in_zone
from ratevault.sources.store import Tables
from ratevault.sources.tables import Table

CONVENTIONS = Table(
    "vault_conventions", {"key_delimiter": "string", "business_zone": "string"}
)


@dataclass(frozen=True)
class Conventions:
    """Hash key and business date settings for one vault.

    Attributes:
        key_delimiter: separator between the components of a hash key. The original key format has
            none, so different names can collide, and it omits the source from the satellite key.
        business_zone: time zone used to derive the business date of quotes without an explicit date.
    """

    key_delimiter: str = ""
    business_zone: str = "UTC"

    @classmethod
    def of(cls, tables: Tables) -> Conventions:
        """Read the conventions stored with a vault, falling back to the defaults."""
        return (
            cls(*tables.read(CONVENTIONS).first())
            if tables.has_rows(CONVENTIONS)
            else cls()
        )

    def to_store(self, spark: SparkSession) -> dict[Table, DataFrame]:
        """Return the table writes that persist these conventions (empty for the defaults)."""
        return (
            {}
            if self == Conventions()
            else {CONVENTIONS: CONVENTIONS.single_row(spark, *astuple(self))}
        )

    def link_key(self, pair_col: str, source_col: str, rate_type_col: str) -> Column:
        """Build the link hash key of a series from the given columns."""
        return hash_key(
            pair_col, source_col, rate_type_col, delimiter=self.key_delimiter
        )

    def satellite_key(
        self, pair_col: str, source_col: str, rate_type_col: str, timestamp_col: str
    ) -> Column:
        """Build the satellite hash key of an observation from the given columns."""
        series_cols = (
            (pair_col, source_col, rate_type_col)
            if self.key_delimiter
            else (pair_col, rate_type_col)
        )
        return hash_key(
            *series_cols, timestamp_text(timestamp_col), delimiter=self.key_delimiter
        )

    def business_date(self, timestamp_col: str) -> Column:
        """Derive the business date for a quote without an explicit date."""
        return date_in_zone(timestamp_col, self.business_zone)
