"""Cluster cash desks into pricing segments by margin and repricing frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from ratevault.functions.numbers import safe_divide
from ratevault.sources.scratch import materialize_with_metrics
from ratevault.sources.store import Store
from ratevault.sources.tables import Table

FEATURES = ("mean_spread", "reprice_share")

# One row per segment: its standardised centroid and the statistics used to standardise each feature.
SEGMENT_MODEL = Table(
    "segment_model",
    {
        "segment": "int",
        "source_count": "bigint",
        **{
            f"{feature}_{stat}": "double"
            for feature in FEATURES
            for stat in ("centre", "mean", "deviation")
        },
    },
)

_MAX_KMEANS_ATTEMPTS = 5


def build_pricing_features(cash_stage: DataFrame) -> DataFrame:
    """Compute each source's ``mean_spread`` relative to the sale rate and ``reprice_share`` (distinct prices per quote)."""
    spread = safe_divide(col("sale_rate") - col("purchase_rate"), "sale_rate")
    return (
        cash_stage.filter("0 < purchase_rate AND purchase_rate <= sale_rate")
        .groupBy("exchange_name", "currency_code", "purchase_rate", "sale_rate")
        .agg(count_distinct("staged_at").alias("quotes"))
        .groupBy(col("exchange_name").alias("source"))
        .agg(
            # Round off floating-point summation error so that desks with equal margins compare equal.
            F.round(F.sum(spread * col("quotes")) / F.sum("quotes"), 15).alias(
                "mean_spread"
            ),
            (count("*") / F.sum("quotes")).alias("reprice_share"),
        )
    )


def segment_sources(features: DataFrame, store: Store, num_segments: int) -> DataFrame:
    """Add each source's k-means ``segment``, numbered by ascending margin, and store the model.

    Fewer than ``num_segments`` segments are produced only if there are fewer distinct feature vectors.
    """
    features, feature_stats = materialize_with_metrics(
        features, **_feature_statistics()
    )
    standardised = {
        name: _standardise_feature(name, feature_stats) for name in FEATURES
    }

    num_clusters = features.select(*FEATURES).distinct().limit(num_segments).count()
    if num_clusters > 1:
        segmented = _fit_kmeans(
            features.withColumn(
                "point", array_to_vector(array(*standardised.values()))
            ),
            num_clusters,
        )
    else:
        segmented = features.withColumn("segment", lit(0))

    centroids = segmented.groupBy("segment").agg(
        count("*").alias("source_count"),
        *(avg(value).alias(f"{name}_centre") for name, value in standardised.items()),
        *(lit(value).alias(name) for name, value in feature_stats.items()),
    )
    store.publish(SEGMENT_MODEL, centroids)
    return segmented.select("source", *FEATURES, "segment")


def _feature_statistics() -> dict[str, Column]:
    """Build mean and standard deviation aggregates per feature. A constant feature's deviation is exactly 0."""
    aggregates = {}
    for name in FEATURES:
        aggregates[f"{name}_mean"] = avg(name)
        aggregates[f"{name}_deviation"] = when(
            F.min(name) < F.max(name), stddev_pop(name)
        ).otherwise(0.0)
    return aggregates


def _standardise_feature(name: str, feature_stats: dict) -> Column:
    scaled = try_divide(
        col(name) - feature_stats[f"{name}_mean"],
        lit(feature_stats[f"{name}_deviation"]),
    )
    return coalesce(scaled, lit(0.0))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new initialisation if any cluster is empty."""
    kmeans = KMeans(
        featuresCol="point",
        predictionCol="cluster",
        k=num_clusters,
        maxIter=500,
        tol=1e-9,
    )
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        clustered = (
            kmeans.setSeed(attempt)
            .setInitSteps(2 + attempt)
            .fit(points)
            .transform(points)
        )
        cluster_means = (
            clustered.groupBy("cluster")
            .agg(*(avg(name) for name in FEATURES))
            .collect()
        )
        if len(cluster_means) == num_clusters:
            sorted_cluster_ids = lit(
                [row.cluster for row in sorted(cluster_means, key=lambda row: row[1:])]
            )
            return clustered.withColumn(
                "segment",
                (array_position(sorted_cluster_ids, col("cluster")) - 1).cast("int"),
            )
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_KMEANS_ATTEMPTS} attempts"
    )
