"""Cluster cats that use the box at similar times of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    sqrt,
    transform,
    zip_with,
)

from boxwatch.operators import usage
from boxwatch.operators.joins import lookup_join
from boxwatch.sources.scratch import materialize
from boxwatch.sources.tables import Tables

_HOURS = range(24)
_CATS_PER_TASK = 20_000


def habit_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, min_readings: int = 20
) -> DataFrame:
    """Cluster cats by their visit distribution over local hours, and report each cat's distance to its cluster mean."""
    tables = Tables(spark, data_dir)
    readings = usage.local_readings(
        tables.activity_log, usage.with_time_zone(tables.cats, tables.accounts)
    )
    hourly_shares = array(
        [count_if(col("local_hour") == hour) / count("*") for hour in _HOURS]
    )
    cats = readings.groupBy("cat_id").agg(
        count("*").alias("n_readings"), hourly_shares.alias("profile")
    )
    profiles = materialize(
        cats.filter(col("n_readings") >= min_readings), "habit-profiles"
    )

    distances = transform(
        lit(_fit_centroids(profiles, n_clusters)),
        lambda centroid: _euclidean_distance(col("profile"), centroid),
    )
    clustered = profiles.withColumn("distances", distances).withColumn(
        "cluster_id",
        (array_position("distances", array_min("distances")) - 1).cast("int"),
    )
    mean_profile = array([avg(col("profile")[hour]) for hour in _HOURS])
    cluster_means = clustered.groupBy("cluster_id").agg(mean_profile.alias("mean"))
    return lookup_join(clustered, cluster_means, ["cluster_id"]).select(
        "cat_id",
        "n_readings",
        "cluster_id",
        F.round(_euclidean_distance(col("profile"), col("mean")), 10).alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[list[float]]:
    """Fit k-means centroids. Initialisation samples per partition, so rows are partitioned and sorted deterministically."""
    n_cats = profiles.count()
    if n_cats == 0:
        return [[0.0 for _ in _HOURS]]
    partitioned = profiles.repartition(
        n_cats // _CATS_PER_TASK + 1, "cat_id"
    ).sortWithinPartitions("cat_id")
    model = KMeans(k=n_clusters, seed=0, maxIter=50).fit(
        partitioned.select(array_to_vector("profile").alias("features"))
    )
    return sorted(centroid.round(10).tolist() for centroid in model.clusterCenters())


def _euclidean_distance(left: Column, right: Column) -> Column:
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
