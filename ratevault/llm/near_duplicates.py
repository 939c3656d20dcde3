"""Cluster near-duplicate documents using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Candidate pairs are never materialized. Documents with identical shingle sets collapse into one *node*.
Nodes that share an LSH bucket are grouped into *tiles* of bounded size, and each tile verifies only pairs
that it has not already connected. Two passes cover every pair in every bucket:

1. Each node is assigned to one tile with its likely duplicates. The leader of each large bucket is
   replicated to its members' tiles, so connecting a million near-duplicates takes about a million comparisons.
2. Buckets that still span multiple components and tiles are split into new tiles to compare the remaining
   pairs. This is exact, but quadratic in the number of nodes that are similar yet below the threshold.

Pages generated from one template trigger this quadratic case and can be a large part of a corpus. Skewed
buckets are therefore processed last, after pruning nodes that provably have too many unique shingles to match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from ratevault.llm.arrays import group_offsets
from ratevault.llm.columns import add_struct_fields, filter_by_ids
from ratevault.llm.superminhash import SimilarityConfig
from ratevault.llm.tasks import make_sliced_udf
from ratevault.llm.union_find import find_component_roots, relabel
from ratevault.operators.joins import lookup_join
from ratevault.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_result,
)

TILE_SHINGLES = 262_144
# Minimum node weight in shingles, which also bounds the number of nodes per tile.
_MIN_WEIGHT = 512
_LARGE_BUCKET_SIZE = 16
# At this many shards or more, counting a bucket's shingles is cheaper than replicating each text to every shard.
_SKEWED_BUCKET_SHARDS = 4
_SIGNATURE_SCHEMA = "struct<n_shingles:long,digest:binary,buckets:array<long>>"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null texts
    and texts without words never match. Rows with a null id never match and are always kept. Rows that
    share an id count as one document. Texts are compared without truncation, other columns are ignored, and
    empty input returns an empty DataFrame. ``tile_shingles`` controls tile size and does not affect the result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")

    def build_clusters() -> DataFrame:
        signature_udf = make_sliced_udf(
            docs.sparkSession,
            _SIGNATURE_SCHEMA,
            partial(_compute_signatures, similarity),
        )
        signatures = materialize(
            add_struct_fields(docs, signature_udf("text")).drop("text")
        )
        is_matchable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
        digest_groups = signatures.filter(is_matchable).groupBy("digest", "n_shingles")
        nodes = materialize(
            digest_groups.agg(
                F.min("doc_id").alias("node"), first("buckets").alias("buckets")
            )
        )

        roots = _SimilaritySearch(docs, nodes, similarity, tile_shingles).roots()
        roots_by_digest = relabel(nodes.select("digest", "node"), "node", roots)
        component = when(is_matchable, col("node")).otherwise(col("doc_id"))
        return lookup_join(signatures, roots_by_digest, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(col("doc_id")).alias("kept"),
        )

    return materialize_result(build_clusters)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per component from :func:`cluster_near_duplicates`, plus all rows with a null id."""
    clusters = cluster_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    doc_stats = clusters.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicates, metrics = materialize_with_metrics(
        doc_stats.filter("NOT kept OR rows > 1"), repeated=count_if("kept")
    )
    unique_docs = filter_by_ids(docs, duplicates.select("doc_id"), "left_anti")
    if not metrics["repeated"]:
        return unique_docs
    duplicate_id_docs = filter_by_ids(
        docs, duplicates.filter("kept").select("doc_id"), "left_semi"
    )
    return unique_docs.union(duplicate_id_docs.dropDuplicates(["doc_id"]))


class _SimilaritySearch:
    """Connects ``nodes`` that share an LSH bucket and meet the similarity threshold."""

    def __init__(
        self,
        docs: DataFrame,
        nodes: DataFrame,
        similarity: SimilarityConfig,
        tile_shingles: int,
    ) -> None:
        self.similarity = similarity
        self.tile_shingles = tile_shingles
        node_buckets = nodes.select(
            "node", "n_shingles", explode("buckets").alias("bucket")
        )
        leader = min_by("node", F.hash("node")).alias("leader")
        shared_buckets = materialize(
            node_buckets.groupBy("bucket")
            .agg(count("*").alias("size"), leader)
            .filter("size > 1")
        )
        self.members = materialize(lookup_join(node_buckets, shared_buckets, "bucket"))
        self.candidates = materialize(
            self.members.groupBy("node").agg(
                greatest(F.max("n_shingles"), lit(_MIN_WEIGHT)).alias("weight"),
                min_by("leader", F.hash("leader")).alias("anchor"),
                collect_set(
                    when(col("size") >= _LARGE_BUCKET_SIZE, col("leader"))
                ).alias("visitors"),
                collect_list("bucket").alias("buckets"),
            )
        )
        texts = filter_by_ids(docs, self.candidates.select("node"), "left_semi").toDF(
            "node", "text"
        )
        self.texts = materialize(texts.distinct())

    def roots(self) -> DataFrame:
        """Return every candidate ``node`` with the root id of its ``component``."""
        assignments = self._connect_likely_copies()
        members = self.members.select("bucket", "node").join(assignments, "node")
        unresolved_buckets, max_shards = self._unsettled_buckets(members)
        if max_shards >= _SKEWED_BUCKET_SHARDS:
            is_skewed = col("shards") >= _SKEWED_BUCKET_SHARDS
            assignments = materialize(
                self._settle(
                    assignments, members, unresolved_buckets.filter(~is_skewed)
                )
            )
            skewed_members = lookup_join(
                self.members,
                unresolved_buckets.filter(is_skewed),
                "bucket",
                "left_semi",
            )
            members = self._thin_out(
                materialize(
                    skewed_members.select("bucket", "node").join(assignments, "node")
                )
            )
            unresolved_buckets, max_shards = self._unsettled_buckets(members)
        return (
            self._settle(assignments, members, unresolved_buckets)
            if max_shards
            else assignments
        ).select("node", "component")

    def _connect_likely_copies(self) -> DataFrame:
        """Run the first pass, assigning each candidate a ``home`` tile and an initial ``component``."""
        shard_counts = self.candidates.groupBy("anchor").agg(
            self._shards(F.sum("weight")).alias("shards")
        )
        home_tile = xxhash64("anchor", pmod(xxhash64("node"), col("shards"))).alias(
            "home"
        )
        tiled_nodes = lookup_join(
            self.candidates.drop("buckets"), shard_counts, "anchor"
        )
        tiled_nodes = materialize(
            tiled_nodes.select("node", "weight", "visitors", home_tile)
        )
        tile_members = tiled_nodes.selectExpr(
            "explode(array_append(visitors, node)) AS node", "home AS tile"
        ).distinct()
        edges = self._verify(
            tile_members.selectExpr("node", "tile", "node AS component", "node AS side")
        )
        assignments = tiled_nodes.selectExpr(
            "node", "weight", "home", "node AS component"
        )
        return materialize(
            relabel(assignments, "component", find_component_roots(edges))
        )

    def _settle(
        self, assignments: DataFrame, members: DataFrame, unresolved_buckets: DataFrame
    ) -> DataFrame:
        """Verify the remaining pairs in ``unresolved_buckets`` and return the updated component ``assignments``.

        Each bucket is split into shards, and each pair of shards forms a tile. A heavy component gets dedicated
        shards, which are never paired with each other. Buckets with identical members share tiles.
        """
        tile_members = lookup_join(
            materialize(members), unresolved_buckets, "bucket"
        ).selectExpr(
            "*",
            "IF(component = heavy, shards + pmod(xxhash64(node), heavy_shards), pmod(xxhash64(node), shards)) AS own",
            "explode(sequence(0, shards + IF(component = heavy, 0, heavy_shards) - 1)) AS other",
        )
        tile_expr = (
            "xxhash64(company, heavy, least(own, other), greatest(own, other)) AS tile"
        )
        side_expr = "IF(own = other, node, own) AS side"
        edges = self._verify(
            tile_members.selectExpr(
                "node", tile_expr, "component", side_expr
            ).distinct()
        )
        return relabel(assignments, "component", find_component_roots(edges))

    def _unsettled_buckets(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Return the buckets that still have unverified pairs, and their maximum ``shards`` value."""
        component_stats = members.groupBy("bucket", "component").agg(
            F.sum("weight").alias("weight"),
            F.min("home").alias("first_home"),
            F.max("home").alias("last_home"),
            bit_xor(xxhash64("node")).alias("company"),
        )
        heavy_weight = when(col("weight") > self.tile_shingles / 2, col("weight"))
        bucket_stats = component_stats.groupBy("bucket").agg(
            ((count("*") > 1) & (F.min("first_home") < F.max("last_home"))).alias(
                "is_unsettled"
            ),
            bit_xor("company").alias("company"),
            max_by("component", heavy_weight).alias("heavy"),
            self._shards(zeroifnull(F.max(heavy_weight))).alias("heavy_shards"),
            self._shards(F.sum("weight") - zeroifnull(F.max(heavy_weight))).alias(
                "shards"
            ),
        )
        unresolved_buckets, metrics = materialize_with_metrics(
            bucket_stats.filter("is_unsettled"), shards=F.max("shards")
        )
        return unresolved_buckets, metrics["shards"] or 0

    def _thin_out(self, members: DataFrame) -> DataFrame:
        """Prune members that cannot match another component in their bucket, using a Jaccard upper bound.

        The intersection is at most the text's shared shingles. The union contains all of the text's shingles
        plus the other text's unique shingles, whose count is at least the minimum in the bucket.
        """
        threshold_pct = self.similarity.percent
        texts = self.texts.join(members.select("node", "component").distinct(), "node")
        slack = F.max(
            100 * col("shared") - threshold_pct * (col("shared") + col("own"))
        ).alias("slack")
        bounds = (
            _count_shared_and_unique_shingles(texts, self.similarity)
            .groupBy("node")
            .agg(slack, F.min("own").alias("own"))
        )
        member_bounds = materialize(members.join(bounds, "node"))
        min_unique_counts = materialize(
            member_bounds.groupBy("bucket").agg(F.min("own").alias("least_own"))
        )
        eligible_members = lookup_join(
            member_bounds, min_unique_counts, "bucket"
        ).filter(col("slack") >= threshold_pct * col("least_own"))
        return eligible_members.select(*members.columns)

    def _shards(self, weight: Column) -> Column:
        return ceil(weight / self.tile_shingles)

    def _verify(self, tile_members: DataFrame) -> DataFrame:
        """Verify candidate pairs within each tile and return edges ``(a, b)`` between the components to merge."""
        node_data = self.texts.join(self.candidates.select("node", "buckets"), "node")
        tiles = lookup_join(materialize(tile_members), node_data, "node").groupBy(
            "tile"
        )
        similarity = self.similarity
        return tiles.applyInArrow(
            lambda tile: _link_tile(similarity, tile), "a long, b long"
        )


def _count_shared_and_unique_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each text's shingles that occur in another input ``component`` (``shared``) and those that do not (``own``)."""
    shingles_udf = make_sliced_udf(
        texts.sparkSession, "array<long>", partial(_list_shingles, similarity)
    )
    # Rows that share an id form one node with several texts, so distinguish them by text hash.
    text_hash = xxhash64("text").alias("variant")
    shingles = materialize(
        texts.select(
            "node",
            "component",
            text_hash,
            explode(shingles_udf("text")).alias("shingle"),
        )
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    flagged_shingles = lookup_join(
        shingles, materialize(shared_flags.filter("is_shared")), "shingle", "left"
    )
    counts = count("is_shared").alias("shared"), count_if(isnull("is_shared")).alias(
        "own"
    )
    return flagged_shingles.groupBy("node", "variant").agg(*counts)


def _list_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [shingles.view(np.int64) for shingles in similarity.shingle_sets(texts)],
        pa.list_(pa.int64()),
    )


def _compute_signatures(
    similarity: SimilarityConfig, texts: pa.Array
) -> pa.StructArray:
    shingle_sets = similarity.shingle_sets(texts)
    buckets = similarity.buckets(shingle_sets).reshape(-1)
    fields = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "buckets": pa.ListArray.from_arrays(
            np.arange(len(shingle_sets) + 1) * similarity.bands, buckets
        ),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _link_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Check exact Jaccard similarity for rows that share a bucket, differ in ``side`` and are not yet connected."""
    shingle_sets = similarity.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingle_codes, has_shingle = _factorize(pa.array(np.concatenate(shingle_sets)))
    shingle_sets = np.split(shingle_codes, group_offsets(sizes)[1:-1])
    bucket_lists = tile["buckets"].combine_chunks()
    bucket_codes, in_bucket = _factorize(bucket_lists.flatten())
    bucket_offsets = group_offsets(bucket_lists.value_lengths().to_numpy())
    sides = tile["side"].to_numpy()
    components = tile["component"].to_numpy()

    roots = components.copy()
    for row in range(len(tile) - 1):
        is_candidate = (roots != roots[row]) & (sides != sides[row])
        is_candidate[:row] = False
        if not sizes[row] or not is_candidate.any():
            continue
        row_buckets = bucket_codes[bucket_offsets[row] : bucket_offsets[row + 1]]
        in_bucket[row_buckets] = has_shingle[shingle_sets[row]] = True
        is_candidate &= np.logical_or.reduceat(
            in_bucket[bucket_codes], bucket_offsets[:-1]
        )
        is_candidate &= 100 * np.minimum(
            sizes, sizes[row]
        ) >= similarity.percent * np.maximum(sizes, sizes[row])
        for candidate in np.flatnonzero(is_candidate).tolist():
            if roots[candidate] != roots[row]:
                overlap = np.count_nonzero(has_shingle[shingle_sets[candidate]])
                if 100 * overlap >= similarity.percent * (
                    len(shingle_sets[row]) + len(shingle_sets[candidate]) - overlap
                ):
                    new_root, old_root = sorted((roots[row], roots[candidate]))
                    roots[roots == old_root] = new_root
        in_bucket[row_buckets] = has_shingle[shingle_sets[row]] = False
    is_merged = roots != components
    return pa.table({"a": components[is_merged], "b": roots[is_merged]})


def _factorize(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based dictionary codes for the values and an all-False mask with one entry per distinct value."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.intp), np.zeros(
        len(encoded.dictionary), bool
    )
