"""Traffic pattern discovery: k-means clustering of voyages by start position, end position and mean speed."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closequarters.analytics.voyages import VOYAGE_KEYS
from closequarters.plans.concurrency import run_concurrently
from closequarters.sources.workspace import stage

FEATURES = ("start_lat", "start_lon", "end_lat", "end_lon", "mean_sog")
# A single k-means run can converge to a poor local optimum; the best of several rarely does.
NUM_RESTARTS = 8
# A standard deviation below this, in degrees or knots, is floating-point error, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def cluster_voyages(voyages: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Return each voyage's ``cluster_no`` and its squared distance to the cluster centroid.

    Features are first standardized to mean 0 and standard deviation 1 so that they carry equal weight.
    """
    scaled = _standardize_features(stage(voyages.select(*VOYAGE_KEYS, *FEATURES)))
    all_constant = scaled.filter(
        " or ".join(f"{feature} != 0" for feature in FEATURES)
    ).isEmpty()
    if all_constant:
        return scaled.selectExpr(
            *VOYAGE_KEYS, "0 as cluster_no", "0D as squared_distance"
        )
    vectors = scaled.withColumn("features", array_to_vector(F.array(*FEATURES)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, maxIter=15, tol=0.01, predictionCol="cluster_no"
        ).fit(vectors)

    models = run_concurrently(
        voyages.sparkSession, [partial(fit, seed) for seed in range(NUM_RESTARTS)]
    )
    assignments = stage(
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
    centroids = assignments.groupBy("cluster_no").agg(
        *(F.avg(feature).alias(f"usual_{feature}") for feature in FEATURES)
    )
    squared_distance = " + ".join(
        f"pow({feature} - usual_{feature}, 2)" for feature in FEATURES
    )
    return assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        *VOYAGE_KEYS, "cluster_no", f"{squared_distance} as squared_distance"
    )


def _standardize_features(voyages: DataFrame) -> DataFrame:
    stats = voyages.select(
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in FEATURES)
    ).first()
    return voyages.withColumns(
        {
            feature: (
                (F.col(feature) - mean) / stddev
                if (stddev or 0) > MIN_STDDEV
                else F.lit(0.0)
            )
            for feature, (mean, stddev) in zip(FEATURES, stats)
        }
    )
