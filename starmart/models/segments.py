"""Cluster customers by recency, order count and revenue (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, floor, lit, stddev_pop, struct

from starmart.models.features import clipped_log1p, with_feature_vector
from starmart.session import run_concurrently
from starmart.storage.scratch import stage

_MEASURES = ("recency_days", "orders", "product_revenue")

# Grid cell width in standard deviations. K-means runs on the weighted cell centroids, so every
# customer contributes but iteration cost depends only on the number of cells.
_CELL_WIDTH = 0.05
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALIZATIONS = 3
# Treat a measure as constant up to this standard deviation, to allow for rounding error.
_CONSTANT_TOLERANCE = 1e-12


def segment_customers(measures: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on standardised, log-transformed measures.

    Segments are numbered from 0 in ascending order of revenue.
    """
    log_measures = measures.select(
        *(clipped_log1p(name).alias(name) for name in _MEASURES)
    )
    stats = log_measures.agg(
        *(struct(avg(name), stddev_pop(name)) for name in _MEASURES)
    ).first()
    if all((stddev or 0) <= _CONSTANT_TOLERANCE for _, stddev in stats):
        return measures.withColumn("segment", lit(0))

    z_scores = {
        f"z_{name}": (
            (clipped_log1p(name) - mean) / stddev
            if stddev > _CONSTANT_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, stddev) in zip(_MEASURES, stats)
    }
    scaled = measures.withColumns(z_scores)
    cells = scaled.groupBy(
        *(floor(col(column) / _CELL_WIDTH) for column in z_scores)
    ).agg(
        count("*").alias("persons"), *(avg(column).alias(column) for column in z_scores)
    )
    cells = with_feature_vector(
        stage(cells.select("persons", *z_scores), "cells"), list(z_scores)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, weightCol="persons", maxIter=60, tol=0.01, seed=seed
        ).fit(cells)

    models = run_concurrently(
        measures.sparkSession,
        *(partial(fit_kmeans, seed) for seed in range(_NUM_INITIALIZATIONS)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(reversed(centroid)) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = best_model.transform(with_feature_vector(scaled, list(z_scores)))
    return predictions.select(
        *measures.columns, segment_ids[col("prediction")].alias("segment")
    )
