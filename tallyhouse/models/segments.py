"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.numbers import is_finite

RFM_FEATURES = ("recency_days", "frequency", "monetary")
# Reaching this limit raises an error rather than returning unconverged segments.
_MAX_ITERATIONS = 1000
# The fit has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def segment_customers(
    customers: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers on ``RFM_FEATURES`` and add ``segment``, numbered from 1 in ascending order of spend.

    Features are log-scaled and standardised so that a few wholesalers do not dominate the centroids.
    """
    scaled_features = _standardise(
        customers, [_log_scale(F.col(name)) for name in RFM_FEATURES]
    )
    if not scaled_features:
        return customers.withColumn("segment", F.lit(1))

    with_features = customers.withColumn("position", F.array(*scaled_features))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
    model = kmeans.fit(
        with_features.select(array_to_vector(F.col("position")).alias("features"))
    )
    if model.summary.numIter >= _MAX_ITERATIONS:
        raise DataQualityError(
            f"the segments have not settled after {_MAX_ITERATIONS} iterations"
        )
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[-1],
    )
    return with_features.select(
        *customers.columns, _nearest_centroid(centroids).alias("segment")
    )


def _log_scale(value: Column) -> Column:
    """Apply ``log1p``, mapping negative and non-finite values to 0 so that a corrupt sale cannot break the fit."""
    return F.when((value > 0) & is_finite(value), F.log1p(value)).otherwise(0)


def _standardise(rows: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale ``features`` to zero mean and unit variance, dropping any that are constant."""
    stats = rows.agg(
        *(
            F.struct(F.min(value) < F.max(value), F.avg(value), F.stddev_pop(value))
            for value in features
        )
    )
    return [
        (value - mean) / stddev
        for value, (has_variance, mean, stddev) in zip(
            features, stats.first(), strict=True
        )
        if has_variance
    ]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid closest to each row's ``position``."""
    distances = F.array(
        *(
            sum(
                (F.col("position")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            )
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
