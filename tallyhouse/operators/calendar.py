"""Gapless date and integer spines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def days_between(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(output_col)
    )


def build_integer_spine(df: DataFrame, value: Column, output_col: str) -> DataFrame:
    """Return one row per integer from the minimum to the maximum ``value`` in ``df``, or no rows if it is empty.

    Intended for day and month numbers, whose range is bounded by the calendar.
    """
    bounds = df.agg(F.min(value).alias("lowest"), F.max(value).alias("highest"))
    return bounds.select(F.explode(F.sequence("lowest", "highest")).alias(output_col))


def build_date_spine(df: DataFrame, day: Column, output_col: str) -> DataFrame:
    """Return one row per day from the earliest to the latest ``day`` in ``df``."""
    return build_integer_spine(df, F.unix_date(day), output_col).select(
        F.date_from_unix_date(output_col).alias(output_col)
    )
