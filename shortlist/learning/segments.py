"""K-means segmentation of advertisers by ad volume, site traffic and click rate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortlist.functions.rates import click_rate
from shortlist.learning.results import FitResult
from shortlist.operators.activity import event_counts, filter_active
from shortlist.sources.scratch import materialize

SEGMENTS = 5
# K-means is retried with the next seed if it produces an empty cluster or leaves over half of the
# variance unexplained.
_MAX_INITIALIZATIONS = 8
_MAX_UNEXPLAINED_VARIANCE = 0.5


def _fit_kmeans(
    points: DataFrame, total_variance: float, num_segments: int, seed: int
) -> tuple[KMeansModel, bool]:
    """Return the best k-means model found and whether it passes the cluster and variance checks."""

    def count_nonempty(model: KMeansModel) -> int:
        return sum(size > 0 for size in model.summary.clusterSizes)

    max_clusters = len(
        points.select("ad_rows", "view_count", "ctr").distinct().take(num_segments)
    )
    kmeans = KMeans(k=num_segments, maxIter=100, tol=1e-3, predictionCol="segment")
    models = []
    for attempt in range(_MAX_INITIALIZATIONS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if (
            count_nonempty(model) == max_clusters
            and model.summary.trainingCost <= _MAX_UNEXPLAINED_VARIANCE * total_variance
        ):
            return model, True
        models.append(model)
    return (
        min(
            models,
            key=lambda model: (-count_nonempty(model), model.summary.trainingCost),
        ),
        False,
    )


def segment_advertisers(
    ads: DataFrame,
    views: DataFrame,
    advertisers: DataFrame,
    num_segments: int = SEGMENTS,
    seed: int = 0,
) -> FitResult:
    """Assign every active advertiser with traffic to a zero-based ``segment``.

    Volumes are log-transformed because they span orders of magnitude, and all three features
    are standardized to give them equal weight. If no initialization gives acceptable segments,
    the best result is returned and the report sets ``converged`` to false.
    """
    counts = event_counts(["advertiser_id"], ads, views)
    totals = filter_active(counts, advertisers).select(
        "advertiser_id",
        "ad_rows",
        "view_count",
        F.coalesce(click_rate(), F.lit(0.0)).alias("ctr"),
    )
    totals = materialize(totals, "advertiser-totals")
    features = [F.log1p("ad_rows"), F.log1p("view_count"), F.col("ctr")]
    num_advertisers, *moments = totals.agg(
        F.count("*"),
        *(F.array(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, moments)
        if stddev
    ]
    if not scaled_features:
        report = {"converged": True, "iterations": 0, "unexplained_variance": 0.0}
        return FitResult(totals.withColumn("segment", F.lit(0)), report)

    points = totals.withColumn("features", array_to_vector(F.array(*scaled_features)))
    total_variance = num_advertisers * len(scaled_features)
    model, converged = _fit_kmeans(points, total_variance, num_segments, seed)
    report = {
        "converged": converged,
        "iterations": model.summary.numIter,
        "unexplained_variance": model.summary.trainingCost / total_variance,
    }
    return FitResult(model.transform(points).drop("features"), report)
