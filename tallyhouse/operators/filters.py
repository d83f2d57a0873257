"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, but block predicate pushdown so the columns in ``condition`` are computed once.

    The optimizer pushes a regular filter below its input projection and inlines a column's full expression
    at every reference. For parsed text, this repeats the work without pruning anything at the scan.
    A generator that emits zero or one row is not pushed down.
    """
    return df.withColumn(
        "_passed", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_passed")
