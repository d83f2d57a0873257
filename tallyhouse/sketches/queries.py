"""Named approximate queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sketches import estimates
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table
from tallyhouse.sources.tables import InputTables


def approx_member_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate dimension cardinality growth from one small stored sketch per load.

    Returns one row per load date and key column, with per-load and cumulative distinct counts.
    """
    sketch_table = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "member-sketches")
    )
    return estimates.estimate_member_growth(
        estimates.update_member_sketches(
            sketch_table, InputTables(spark, data_dir).bronze
        )
    )


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per product, to distinguish broad demand from reliance on one wholesaler.

    Returns one row per stock code and year, plus an all-time row with a null year. ``buyers`` is approximate.
    """
    return estimates.estimate_product_reach(InputTables(spark, data_dir).silver)


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value percentiles, showing the typical and extreme values that an average hides.

    Returns one row per month. Each percentile is an actual line value with a small rank error.
    """
    tables = InputTables(spark, data_dir)
    return estimates.estimate_line_value_quantiles(tables.facts, tables.dates)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that would cause data skew: those in 1% or more of the raw lines.

    Returns one row per hot customer ID, stock code or invoice number, including null, with its estimated row count.
    """
    return estimates.find_heavy_hitters(InputTables(spark, data_dir).bronze)
