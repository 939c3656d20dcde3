"""Detection of name variants that look alike but produce different vault keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from ratevault.functions.names import (
    CYRILLIC_HOMOGLYPHS,
    GREEK_HOMOGLYPHS,
    normalise_name,
)
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.scratch import materialize
from ratevault.vault.feeds import Stages

_HOMOGLYPHS = CYRILLIC_HOMOGLYPHS | GREEK_HOMOGLYPHS
_NAME_KINDS = ("source", "currency_pair")


def find_name_variants(history: DataFrame, stages: Stages) -> DataFrame:
    """Find source and pair names that differ from the canonical name only in case, surrounding spaces or homoglyphs.

    ``history`` is ``Vault.history()``. The canonical name (``usual_name``) is the variant with the most
    rows across the vault and the stages; ties go to the name that sorts first.
    """
    staged_names = (
        df.select("exchange_name", "currency_code").toDF(*_NAME_KINDS)
        for df in stages.values()
    )
    series_counts = (
        union_all([history.select(*_NAME_KINDS), *staged_names])
        .groupBy(*_NAME_KINDS)
        .count()
    )
    name_counts = materialize(
        series_counts.unpivot("count", list(_NAME_KINDS), "kind", "name")
        .filter("name IS NOT NULL")
        .groupBy("kind", "name")
        .agg(
            F.sum("count").alias("row_count"),
            normalise_name("name", _HOMOGLYPHS).alias("as_read"),
        )
    )
    canonical_names = name_counts.groupBy("kind", "as_read").agg(
        min_by("name", struct(-col("row_count"), "name")).alias("usual_name"),
        F.max("row_count").alias("usual_row_count"),
    )
    variants = lookup_join(name_counts, canonical_names, ["kind", "as_read"]).filter(
        "name != usual_name"
    )
    return variants.select("kind", "name", "row_count", "usual_name", "usual_row_count")
