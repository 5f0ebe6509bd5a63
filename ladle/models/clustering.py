"""Weighted k-means clustering of customers into segments and addresses into regions.

Identical inputs are deduplicated into one weighted row, which saves work and guarantees that they
share a cluster.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, lit, size, sqrt

from ladle.functions.geo import vector_to_lat_lon, haversine_miles, to_unit_vector
from ladle.operators.geocoding import (
    POINT_COLUMNS,
    Places,
    count_addresses_per_point,
    locate_addresses,
)
from ladle.operators.joins import join_to_aggregate
from ladle.sources.scratch import materialise

# MLlib requires limits on iterations and vocabulary size. This value effectively disables them.
UNBOUNDED = 2**31 - 1
_SEED = 1


def assign_clusters(df: DataFrame, k: int, **kmeans_params: object) -> DataFrame:
    """Fit k-means weighted by ``weight`` and replace ``features`` with a zero-based ``cluster``."""
    if df.isEmpty():
        return _empty_cluster_result(df.drop("features"))
    kmeans = KMeans(
        k=k, weightCol="weight", predictionCol="cluster", seed=_SEED, **kmeans_params
    )
    kmeans.setMaxIter(UNBOUNDED)
    clustered = kmeans.fit(df).transform(df).drop("features")
    return materialise(clustered.withColumn("cluster", col("cluster").cast("long")))


def cluster_tag_sets(df: DataFrame, k: int) -> DataFrame:
    """Add a ``cluster`` to weighted, non-empty sets of ``tags``, encoded as unit vectors."""
    df = materialise(df)
    if df.isEmpty():
        return _empty_cluster_result(df)
    vectorizer = CountVectorizer(
        inputCol="tags", outputCol="counts", vocabSize=UNBOUNDED
    )
    tag_counts = vectorizer.fit(df).transform(df)
    vectors = Normalizer(inputCol="counts", outputCol="features").transform(tag_counts)
    return assign_clusters(vectors.drop("counts"), k)


def taste_segments(likes: DataFrame, k: int = 8) -> DataFrame:
    """Return each customer's ``segment`` and ``squared_distance`` from its centroid."""
    customers = likes.withColumnRenamed("likes", "tags")
    tag_sets = customers.groupBy("tags").agg(count("*").alias("weight"))
    entries = cluster_tag_sets(tag_sets, k).select(
        "*", explode("tags").alias("tag"), (1 / sqrt(size("tags"))).alias("entry")
    )
    # A unit vector's squared entries add up to 1, so summing them counts a segment's members.
    segment_window = Window.partitionBy("cluster")
    weighted = col("weight") * col("entry")
    centroids = (
        entries.groupBy("cluster", "tag")
        .agg(
            F.sum(weighted).alias("total"),
            F.sum(weighted * col("entry")).alias("members"),
        )
        .withColumn("mean", col("total") / F.sum("members").over(segment_window))
        .withColumn("mean_squared", F.sum(col("mean") ** 2).over(segment_window))
    )
    squared_distance = 1 - 2 * F.sum(col("entry") * col("mean")) + F.max("mean_squared")
    distances = (
        join_to_aggregate(entries, centroids, ["cluster", "tag"])
        .groupBy("tags", col("cluster").alias("segment"))
        .agg(greatest(squared_distance, lit(0.0)).alias("squared_distance"))
    )
    return join_to_aggregate(customers, distances, "tags").select(
        "customer_id",
        size("tags").cast("long").alias("like_count"),
        "segment",
        "squared_distance",
    )


def depot_regions(addresses: DataFrame, places: Places, k: int = 10) -> DataFrame:
    """Return each geocoded address's ``region_id``, region centroid and distance to it in miles."""
    points = materialise(count_addresses_per_point(addresses, places))
    points = points.withColumnRenamed("addresses", "weight")
    # For unit vectors, the nearest centroid by cosine is also the nearest by great-circle distance.
    vectors = points.withColumn(
        "features", array_to_vector(array(*to_unit_vector(POINT_COLUMNS)))
    )
    regions = assign_clusters(vectors, k, distanceMeasure="cosine", tol=1e-10)

    lat, lon = vector_to_lat_lon(
        *[F.sum(coord * col("weight")) for coord in to_unit_vector(POINT_COLUMNS)]
    )
    depots = regions.groupBy("cluster").agg(
        lat.alias("depot_lat"), lon.alias("depot_lon")
    )
    point_regions = regions.join(places.join_side(depots), "cluster").select(
        *POINT_COLUMNS,
        col("cluster").alias("region_id"),
        "depot_lat",
        "depot_lon",
        haversine_miles(POINT_COLUMNS, ("depot_lat", "depot_lon")).alias(
            "distance_in_miles"
        ),
    )
    geocoded = locate_addresses(addresses, places).select("address_id", *POINT_COLUMNS)
    return geocoded.join(places.join_side(point_regions), list(POINT_COLUMNS)).drop(
        *POINT_COLUMNS
    )


def _empty_cluster_result(df: DataFrame) -> DataFrame:
    """Return an empty result with a ``cluster`` column, since MLlib cannot fit empty input."""
    return df.limit(0).withColumn("cluster", lit(None).cast("long"))
