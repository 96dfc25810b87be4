"""K-means segmentation of companies by volatility, liquidity and size."""

import logging
from functools import reduce
from operator import add

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from quotekeep.analytics.series import compute_daily_returns
from quotekeep.schema import ITEM
from quotekeep.workspace import checkpoint_df

log = logging.getLogger(__name__)

PROFILE_FEATURES = ("volatility", "liquidity", "log_size")
_LEAST_SETTLED, _LEAST_EXPLAINED = 0.98, 0.5


def build_item_profiles(quotes: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each item's standard deviation of returns, mean log traded value and mean log market cap."""
    traded_df = compute_daily_returns(quotes).filter(
        (col("trprc") > 0) & (col("mrkttotamt") > 0)
    )
    profiles = traded_df.groupBy(*ITEM).agg(
        count("*").alias("days"),
        stddev_samp("daily_return").alias("volatility"),
        avg(F.log("trprc")).alias("liquidity"),
        avg(F.log("mrkttotamt")).alias("log_size"),
    )
    return profiles.filter(col("days") >= min_days).drop("days")


def segment(
    profiles: DataFrame, model_path: str, clusters: int = 5, starts: int = 10
) -> DataFrame:
    """Add ``cluster_no`` to the profiles and save the scaler and k-means model as a pipeline.

    With fewer distinct profiles than ``clusters``, each gets its own cluster. K-means is restarted until no
    cluster is empty, 98% of the items are closest to their own centroid, and half the variance is explained.
    Some datasets cannot meet these criteria: after ``starts`` attempts, the best fit is kept and a warning is logged.
    """
    # Round so that floating-point error in a mean does not give a constant feature nonzero variance.
    feature_vector = array_to_vector(
        array(*(F.round(feature, 11) for feature in PROFILE_FEATURES))
    )
    features_df = checkpoint_df(profiles.withColumn("traits", feature_vector))
    num_clusters = len(features_df.select("traits").distinct().take(clusters))
    if not num_clusters:
        return profiles.withColumn("cluster_no", lit(0))

    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features").fit(
        features_df
    )
    model = PipelineModel(
        [scaler, _fit_kmeans(scaler.transform(features_df), num_clusters, starts)]
    )
    model.save(model_path)
    return model.transform(features_df).select(*profiles.columns, "cluster_no")


def _fit_kmeans(features_df: DataFrame, clusters: int, starts: int) -> KMeansModel:
    candidates = []
    for seed in range(starts):
        kmeans = KMeans(
            k=max(clusters, 2),
            initSteps=2 + 2 * seed,
            maxIter=100,
            tol=5e-3 / 4**seed,
            seed=seed,
        )
        model = kmeans.setPredictionCol("cluster_no").fit(features_df)
        num_nonempty, converged_ratio, explained_ratio = _evaluate_clusters(
            model.transform(features_df)
        )
        if (
            num_nonempty == clusters
            and converged_ratio >= _LEAST_SETTLED
            and explained_ratio >= _LEAST_EXPLAINED
        ):
            return model
        candidates.append(
            (
                num_nonempty,
                min(converged_ratio, _LEAST_SETTLED),
                explained_ratio,
                seed,
                model,
            )
        )
    num_nonempty, converged_ratio, explained_ratio, _, model = max(candidates)
    log.warning(
        "no fit is good: %d clusters used, %.3f of items settled, %.3f explained",
        num_nonempty,
        converged_ratio,
        explained_ratio,
    )
    return model


def _evaluate_clusters(clustered_df: DataFrame) -> tuple[int, float, float]:
    """Return clustering quality metrics.

    These are the number of non-empty clusters, the fraction of points closest to their own centroid,
    and the explained variance ratio.
    """
    features = [vector_to_array("features")[i] for i in range(len(PROFILE_FEATURES))]
    centroids = (
        clustered_df.groupBy("cluster_no").agg(array(*map(avg, features))).collect()
    )
    sq_dists = {
        label: reduce(add, ((x - c) ** 2 for x, c in zip(features, centroid)))
        for label, centroid in centroids
    }
    assigned_sq_dist = coalesce(
        *(when(col("cluster_no") == label, dist) for label, dist in sq_dists.items())
    )
    converged_ratio = avg(
        (assigned_sq_dist <= array_min(array(*sq_dists.values()))).cast("int")
    )
    residual_ratio = zeroifnull(
        try_divide(
            F.sum(assigned_sq_dist), F.sum(reduce(add, (x**2 for x in features)))
        )
    )
    return (
        len(centroids),
        *clustered_df.agg(converged_ratio, 1 - residual_ratio).first(),
    )
