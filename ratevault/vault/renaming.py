"""Merge series split by look-alike name variants under their canonical names, in the vault and the stages.

An *entry* is a satellite row with a source, pair and type, or one rate of a stage row. The variant
with the most entries is the canonical name. Sources that quote conflicting rates for the same pair,
type and timestamp are treated as distinct, and no sources in their group are merged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    min_by,
    struct,
)

from ratevault.functions.keys import hash_key
from ratevault.functions.names import CYRILLIC_HOMOGLYPHS, normalise_name
from ratevault.model import LINK, PAIR_HUB, VAULT_RATE_DECIMAL
from ratevault.operators.joins import lookup_join, union_all
from ratevault.sources.ledgers import list_files
from ratevault.sources.scratch import materialize, scratch_scope
from ratevault.sources.store import Store, Tables
from ratevault.sources.tables import Table
from ratevault.vault.feeds import FEEDS, Feed, Stages, read_stages
from ratevault.vault.marks import (
    is_pending,
    read_saved_watermarks,
    saved_watermarks_table,
    compute_source_watermarks,
    with_watermarks,
)
from ratevault.vault.mart import Vault
from ratevault.vault.migrate import get_external_paths, write_vault

_SERIES = ["source", "currency_pair", "rate_type"]
_NEW_SERIES = ["new_source", "new_pair", "rate_type"]

NAME_MAP = Table(
    "name_map",
    {
        **dict.fromkeys((*_SERIES, "new_source", "new_pair", "new_link_hk"), "string"),
        **dict.fromkeys(("satellite_rows", "stage_rows", "merged_rows"), "bigint"),
    },
)


@scratch_scope()
def merge_look_alikes(
    old: Tables, target: Store, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Write the merged vault, the stages and ``NAME_MAP`` in one commit, and return the mapping.

    Only names and links change. Satellite rows keep their hash keys to preserve lineage.
    """
    external_paths = {
        feed.absorbed.files: paths
        for feed in feeds
        if (paths := get_external_paths(old, feed.stage))
    }
    extra_tables = {
        ledger: list_files(target.spark, paths)
        for ledger, paths in external_paths.items()
    }
    vault = Vault.of(old)
    stages = read_stages(old, feeds)
    extra_tables[NAME_MAP] = name_map_df = materialize(_build_name_map(vault, stages))
    renames_df = materialize(
        name_map_df.filter("source != new_source OR currency_pair != new_pair")
    )
    merged_vault = _apply_renames(vault, renames_df)

    old_watermarks_df, new_watermarks_df = (
        materialize(compute_source_watermarks(v.satellite))
        for v in (vault, merged_vault)
    )
    stage_renames_df = renames_df.selectExpr(
        "source AS exchange_name",
        "currency_pair AS currency_code",
        "new_source",
        "new_pair",
    )
    replacement_columns = {"exchange_name": "new_source", "currency_code": "new_pair"}
    for feed, stage_df in stages.items():
        watermarked_df = with_watermarks(
            {feed: stage_df}, read_saved_watermarks(old, feed) or old_watermarks_df
        )[feed]
        renamed_df = _overwrite_columns(
            lookup_join(
                watermarked_df,
                stage_renames_df.distinct(),
                list(replacement_columns),
                "left",
            ),
            replacement_columns,
        )
        # A merged source inherits its latest watermark, so the next load must resume before its first pending row.
        resume_points_df = renamed_df.filter(is_pending()).selectExpr(
            "exchange_name", "staged_at - INTERVAL 1 MICROSECOND"
        )
        watermarks_df = (
            new_watermarks_df.union(resume_points_df)
            .groupBy("exchange_name")
            .agg(F.min("mark").alias("mark"))
        )
        extra_tables |= {
            feed.stage: renamed_df,
            saved_watermarks_table(feed): watermarks_df,
        }
    write_vault(target, "merge look-alike series", merged_vault, extra_tables)
    return target.read(NAME_MAP)


def _build_name_map(vault: Vault, stages: Stages) -> DataFrame:
    loaded_df = (
        vault.history()
        .dropna(subset=_SERIES)
        .selectExpr(*_SERIES, "rate_timestamp", "rate", "true AS loaded")
    )
    staged_dfs = (
        feed.rates(df).withColumn("rate", col("rate").cast(VAULT_RATE_DECIMAL))
        for feed, df in stages.items()
    )
    entries_df = union_all([loaded_df, *staged_dfs])
    counts = count("loaded").alias("satellite_rows"), count_if(isnull("loaded")).alias(
        "stage_rows"
    )
    series_df = materialize(
        entries_df.groupBy(*_SERIES).agg(*counts, count("*").alias("entries"))
    )

    pairs_df = _resolve_canonical_names(series_df, "currency_pair", "new_pair")
    sources_df = _resolve_canonical_names(series_df, "source", "usual")
    variant_entries_df = lookup_join(
        entries_df.dropna(subset=["rate_timestamp", "rate"]),
        sources_df.filter("spellings > 1"),
        "source",
    )
    entries_by_observation = lookup_join(
        variant_entries_df, pairs_df, "currency_pair"
    ).groupBy("usual", "new_pair", "rate_type", "rate_timestamp")
    # If a group has two distinct sources and two distinct rates, some pair of entries differs in both.
    conflicts_df = entries_by_observation.agg(
        expr("min(source) < max(source) AND min(rate) < max(rate) AS clash")
    ).filter("clash")
    flagged_sources_df = lookup_join(
        sources_df, conflicts_df.select("usual", "clash").distinct(), "usual", "left"
    )

    mapped_df = lookup_join(series_df, pairs_df.drop("spellings"), "currency_pair")
    mapped_df = materialize(
        mapped_df.join(
            flagged_sources_df.selectExpr(
                "source", "IF(clash, source, usual) AS new_source"
            ),
            "source",
        )
    )
    merged_counts_df = mapped_df.groupBy(*_NEW_SERIES).agg(
        F.sum("entries").alias("merged_rows")
    )
    new_link_hk = vault.conventions.link_key("new_pair", "new_source", "rate_type")
    return NAME_MAP.conform(
        lookup_join(mapped_df, merged_counts_df, _NEW_SERIES).withColumn(
            "new_link_hk", new_link_hk
        )
    )


def _resolve_canonical_names(
    series_df: DataFrame, name_column: str, canonical_column: str
) -> DataFrame:
    """Map each name to its most frequent look-alike variant, with the variant count in ``spellings``."""
    normalised_name = normalise_name(name_column, CYRILLIC_HOMOGLYPHS).alias("look")
    name_counts_df = series_df.groupBy(name_column).agg(
        F.sum("entries").alias("entries"), normalised_name
    )
    most_frequent = min_by(name_column, struct(-col("entries"), name_column)).alias(
        canonical_column
    )
    groups_df = name_counts_df.groupBy("look").agg(
        most_frequent, count("*").alias("spellings")
    )
    return materialize(
        lookup_join(name_counts_df, groups_df, "look").select(
            name_column, canonical_column, "spellings"
        )
    )


def _apply_renames(vault: Vault, renames_df: DataFrame) -> Vault:
    """Point renamed satellite rows at their new links, inserting any missing link and pair hub rows."""
    rate_renames_df = renames_df.withColumnRenamed("source", "record_source")
    rates_df = lookup_join(
        vault.named_satellite(),
        rate_renames_df,
        ["record_source", "currency_pair", "rate_type"],
        "left",
    )
    rates_df = _overwrite_columns(
        rates_df, {"record_source": "new_source", "link_hk": "new_link_hk"}
    )
    is_undated = isnull("load_date").alias("undated")
    earliest_record = F.min(
        struct(is_undated, "load_date", "record_source", "new_pair", "rate_type_hk")
    )
    links_df = (
        rates_df.filter("new_link_hk IS NOT NULL")
        .groupBy("link_hk")
        .agg(earliest_record.alias("first"))
    )
    links_df = materialize(
        links_df.select(
            "link_hk", "first.*", hash_key("first.new_pair").alias("currency_pair_hk")
        )
    )
    pairs_df = (
        links_df.groupBy("currency_pair_hk")
        .agg(earliest_record.alias("first"))
        .select("currency_pair_hk", "first.*")
    )

    def append_missing_rows(
        table: Table, existing_df: DataFrame, required_df: DataFrame
    ) -> DataFrame:
        return existing_df.unionByName(
            table.conform(required_df).join(
                existing_df, table.first_column, "left_anti"
            )
        )

    return replace(
        vault,
        pairs=append_missing_rows(
            PAIR_HUB,
            vault.pairs,
            pairs_df.withColumnRenamed("new_pair", "currency_pair_id"),
        ),
        links=append_missing_rows(LINK, vault.links, links_df),
        satellite=rates_df,
    )


def _overwrite_columns(
    df: DataFrame, replacement_columns: Mapping[str, str]
) -> DataFrame:
    return df.withColumns(
        {
            column: coalesce(replacement, column)
            for column, replacement in replacement_columns.items()
        }
    )
