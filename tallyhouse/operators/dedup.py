"""Deduplication operators. They use aggregations, so partial aggregation reduces hot keys before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_with_counts(
    df: DataFrame, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate on ``columns``, returning each group's minimum ``order_col`` and its row count as ``copies``."""
    return df.groupBy(*columns).agg(
        F.min(order_col).alias(order_col), F.count("*").alias("copies")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], order_col: str
) -> DataFrame:
    """Return the first row per key by ``order_col``, preserving its null attributes. Null is a valid key."""
    first_values = [
        F.min_by(attribute, order_col).alias(attribute) for attribute in attributes
    ]
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col), *first_values)
