"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railweave.functions.times import HOUR_S
from railweave.parallel import run_concurrently
from railweave.storage.workspace import materialize

HOURS = range(24)

# k-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
N_STARTS = 6


def station_profile_clusters(calls: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster stations by hourly share of departures, returning each one's cluster and distance to its centroid."""
    hourly_shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in HOURS
    )
    profiles = materialize(
        calls.groupBy("station_id", F.expr(f"departure_s div {HOUR_S} % 24 AS hour"))
        .count()
        .groupBy("station_id")
        .agg(
            F.sum("count").alias("n_calls"),
            F.expr(f"array({hourly_shares_sql}) AS profile"),
        )
    )
    distinct_profiles = (
        profiles.select("profile").distinct().limit(n_clusters + 1).collect()
    )
    if len(distinct_profiles) > n_clusters:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        assigned = materialize(
            _fit_best_kmeans(vectors, n_clusters).transform(vectors).drop("features")
        )
    else:
        # Spark's k-means fails on fewer distinct points than clusters, so give each profile its own cluster.
        cluster_rows = [
            (row.profile, cluster_id)
            for cluster_id, row in enumerate(sorted(distinct_profiles))
        ]
        clusters = calls.sparkSession.createDataFrame(
            cluster_rows, "profile array<double>, cluster_id int"
        )
        assigned = profiles.join(clusters, "profile")

    hourly_means_sql = ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, d) -> total + d))"
    centroids = assigned.groupBy("cluster_id").agg(
        F.expr(f"array({hourly_means_sql}) AS centre")
    )
    return assigned.join(centroids, "cluster_id").selectExpr(
        "station_id", "n_calls", "cluster_id", f"{distance_sql} AS distance"
    )


def _fit_best_kmeans(vectors: DataFrame, n_clusters: int) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_clusters,
            seed=seed,
            initSteps=5,
            maxIter=30,
            tol=1e-3,
            predictionCol="cluster_id",
        )
        return kmeans.fit(vectors)

    models = run_concurrently(vectors.sparkSession, fit, range(N_STARTS))
    return min(models, key=lambda model: model.summary.trainingCost)
