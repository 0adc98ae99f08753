"""Cluster varieties by their monthly production profile."""

from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from stemhouse.functions.measures import total
from stemhouse.plans.lookups import filter_production
from stemhouse.sources.tables import Sources
from stemhouse.storage.scratch import Materialized, Scratch
from stemhouse.warehouse import Warehouse

MONTHS = range(1, 13)
PROFILES_PER_TASK = 20_000
SEEDS = (1, 2, 3, 4, 5)
CLUSTER_SCHEMA = "cluster_id int, varieties bigint, mean_profile array<double>"


def build_season_profiles(movements: DataFrame) -> DataFrame:
    """Return each variety's total stems, peak month and share per calendar month (`profile`)."""
    month_sums = (
        total(when(F.month("work_date") == month, col("stems"))) for month in MONTHS
    )
    return (
        filter_production(movements, "variety_id", "work_date")
        .filter(col("stems") > 0)
        .groupBy("variety_id")
        .agg(F.sum("stems").alias("stems"), array(*month_sums).alias("months"))
        .select(
            "variety_id",
            "stems",
            array_position("months", array_max("months"))
            .cast("int")
            .alias("peak_month"),
            transform("months", lambda stems: stems / col("stems")).alias("profile"),
        )
    )


def assign_clusters(profiles: Materialized, max_clusters: int) -> DataFrame:
    """Add a k-means `cluster_id`, retrying with other seeds if any cluster is empty.

    K-means samples its initial centers per partition, so the training data is partitioned and
    sorted deterministically. This makes the result reproducible on any Spark cluster.
    """
    k = min(max_clusters, profiles.rows.select("profile").distinct().count())
    if k < 2:
        return profiles.rows.withColumn("cluster_id", lit(0))
    num_partitions = ceil(profiles.count / PROFILES_PER_TASK)
    features = profiles.rows.withColumn("features", array_to_vector("profile"))
    training = features.repartition(num_partitions, "variety_id").sortWithinPartitions(
        "variety_id"
    )
    kmeans = KMeans(k=k, initSteps=k, maxIter=100, predictionCol="cluster_id")
    for seed in SEEDS:
        model = kmeans.setSeed(seed).fit(training)
        if all(model.summary.clusterSizes):
            break
    return model.transform(features).drop("features")


def variety_season_clusters(
    spark: SparkSession, data_dir: str, root: str | None = None, clusters: int = 6
) -> DataFrame:
    """Cluster varieties by seasonality and return each one's distance to its cluster centroid.

    Cluster sizes and centroids (`mean_profile`) are written to `season_clusters`.
    """
    sources = Sources(spark, data_dir)
    profiles = Scratch.for_session(spark).hold(
        build_season_profiles(sources["movements"])
    )
    clustered = assign_clusters(profiles, clusters)

    mean_profile = array(*(avg(element_at("profile", month)) for month in MONTHS))
    table = Warehouse(spark, root).table("season_clusters", CLUSTER_SCHEMA)
    table.reload(
        clustered.groupBy("cluster_id").agg(
            count("*").alias("varieties"), mean_profile.alias("mean_profile")
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(table.read(), "cluster_id").select(
        "variety_id", "stems", "peak_month", "cluster_id", distance.alias("distance")
    )
