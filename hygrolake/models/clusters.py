"""Cluster sensors by the shape of their daily temperature cycle.

Implements k-means with one Spark job per iteration. MLlib samples initial centroids per partition,
so its result depends on the input partitioning. Here they are sampled from all profiles by hash,
which makes the clustering deterministic.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    log,
    posexplode,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from hygrolake.functions.measures import hundredths
from hygrolake.sources.scratch import materialize

HOURS = 24

# Convergence threshold for centroid movement, in degrees Celsius. At convergence, no other centroid
# is closer to a profile than its assigned one by more than twice this value.
TOLERANCE = 0.004

_SEED_STARTS = 8
# Profiles that match to this many decimal places differ only by floating-point error.
_DECIMAL_PLACES = 10


def daily_profiles(staged: DataFrame) -> DataFrame:
    """Compute mean-centred hourly temperature profiles (Celsius) for sensors with readings in all 24 local hours."""
    return (
        staged.groupBy("sensor_id", F.hour("read_at_local").alias("hour"))
        .agg((avg(hundredths("temperature_c")) / 100).alias("mean"))
        .groupBy("sensor_id")
        .agg(sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"))
        .where(size("means") == HOURS)
        .withColumn("level", _array_sum(col("means")) / HOURS)
        .select(
            "sensor_id",
            (array_max("means") - array_min("means")).alias("daily_swing"),
            transform(
                "means", lambda mean: F.round(mean - col("level"), _DECIMAL_PLACES)
            ).alias("profile"),
        )
    )


def cluster_daily_profiles(staged: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Return each sensor's `daily_swing`, `cluster_id` and `distance` from its cluster centroid.

    No cluster is empty. With fewer than `n_clusters` distinct profiles, each gets its own cluster.
    """
    profiles = materialize(daily_profiles(staged))
    centroids = _first_centres(profiles, n_clusters)
    hourly_means = [avg(get("profile", hour)) for hour in range(HOURS)]
    while True:
        assigned = _assign_clusters(profiles, centroids)
        cluster_means = {
            row[0]: row[1:]
            for row in assigned.groupBy("cluster_id").agg(*hourly_means).collect()
        }
        new_centroids = np.array(
            [
                cluster_means.get(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids)
            ]
        )
        if 0 < len(cluster_means) < len(centroids):
            empty_cluster_id = min(set(range(len(centroids))) - cluster_means.keys())
            new_centroids[empty_cluster_id] = assigned.orderBy(
                array_min("distances").desc(), "sensor_id"
            ).first()["profile"]
        elif np.linalg.norm(new_centroids - centroids, axis=1).max() <= TOLERANCE:
            distance = get(
                _centroid_distances(_centroids_literal(new_centroids)), "cluster_id"
            )
            return assigned.select(
                "sensor_id", "daily_swing", "cluster_id", distance.alias("distance")
            )
        centroids = new_centroids


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: np.ndarray) -> Column:
    """Build a nested array literal as one SQL expression, which is much faster to send than a Column per value."""

    def to_sql(values: list | float) -> str:
        return (
            f"array({', '.join(map(to_sql, values))})"
            if isinstance(values, list)
            else f"{values!r}D"
        )

    return expr(to_sql(centroids.round(_DECIMAL_PLACES).tolist()))


def _centroid_distances(centroids: Column) -> Column:
    """Compute the Euclidean distance from `profile` to each centroid."""

    def euclidean_distance(centroid: Column) -> Column:
        return sqrt(
            _array_sum(zip_with("profile", centroid, lambda x, y: (x - y) ** 2))
        )

    return transform(centroids, euclidean_distance)


def _assign_clusters(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    nearest = array_position("distances", array_min("distances")) - 1
    with_distances = profiles.withColumn(
        "distances", _centroid_distances(_centroids_literal(centroids))
    )
    return with_distances.withColumn("cluster_id", nearest.cast("int"))


def _first_centres(profiles: DataFrame, n_clusters: int) -> np.ndarray:
    """Return the best of several k-means++ initialisations (Arthur and Vassilvitskii, 2007), flattest centroid first.

    Each pass samples the next centroid for all initialisations. It picks the profile with the smallest
    exponential variate divided by squared distance, which samples in proportion to squared distance.
    """
    centroid_sets = np.empty((_SEED_STARTS, 0, HOURS))
    start_ids = explode(lit(list(range(_SEED_STARTS))))
    weighted = profiles.select(
        "profile", start_ids.alias("start"), lit(1.0).alias("weight")
    )
    for centroid_index in range(n_clusters):
        uniform = (
            shiftrightunsigned(xxhash64("profile", "start", lit(centroid_index)), 12)
            + 0.5
        ) / 2**52
        sampled_profile = F.min(struct(-log(uniform) / col("weight"), "profile"))[
            "profile"
        ]
        samples = sorted(
            weighted.where(col("weight") > 0)
            .groupBy("start")
            .agg(sampled_profile)
            .collect()
        )
        if len(samples) < _SEED_STARTS:
            break
        centroid_sets = np.hstack(
            [centroid_sets, [[profile] for _, profile in samples]]
        )
        with_centroids = profiles.select(
            "profile",
            posexplode(_centroids_literal(centroid_sets)).alias("start", "centres"),
        )
        weighted = with_centroids.withColumn(
            "weight",
            F.round(array_min(_centroid_distances(col("centres"))), _DECIMAL_PLACES)
            ** 2,
        )
    costs = (
        weighted.groupBy("start")
        .agg(F.sum(col("weight").cast("decimal(18,6)")).alias("cost"))
        .collect()
    )
    if not costs:
        return np.zeros((1, HOURS))
    best_centroids = centroid_sets[min((row.cost, row.start) for row in costs)[1]]
    return best_centroids[np.argsort(np.ptp(best_centroids, axis=1), kind="stable")]
