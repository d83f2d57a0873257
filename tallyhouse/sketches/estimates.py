"""Approximate distinct counts, quantiles and heavy hitters using Spark's built-in sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import line_total
from tallyhouse.reports.base import with_sale_day
from tallyhouse.sources.published import Table

KEY_COLUMNS = ("customer_id", "stock_code", "invoice")
PERCENTILES = (25, 50, 75, 90, 99)

# A HyperLogLog sketch with 2**bits registers has a standard error of about 1.04 / sqrt(2**bits).
_LOAD_SKETCH_BITS = 14
_PRODUCT_SKETCH_BITS = 11
# A quantile's rank error is at most the number of values divided by this accuracy.
_QUANTILE_ACCURACY = 2000
# Each scan task builds a partial sketch. Pre-aggregate into this many buckets so no single task merges them all.
_MERGE_BUCKETS = 512


def update_member_sketches(
    sketch_table: Table, loads: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Store one HLL sketch per load and column, replacing those with the same load date. Return the full table."""
    new_sketches = (
        _group_by_merge_bucket(loads, ["load_date"], columns)
        .agg(_distinct_sketch("value", _LOAD_SKETCH_BITS).alias("sketch"))
        .groupBy("load_date", "column_name")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    return sketch_table.replace(
        sketch_table.merged_with(new_sketches, "load_date")
    ).rows


def estimate_member_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct counts using only the stored sketches."""
    cumulative_window = Window.partitionBy("column_name").orderBy("load_date")
    return sketches.select(
        "load_date",
        "column_name",
        F.hll_sketch_estimate("sketch").alias("distinct_in_load"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def estimate_product_reach(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct buyers per product and year. All-time totals have a null year."""
    yearly_df = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", F.year("invoice_date").cast("smallint").alias("year"))
        .agg(
            F.count("*").alias("lines"),
            _distinct_sketch("customer_id", _PRODUCT_SKETCH_BITS).alias("sketch"),
        )
    )
    return yearly_df.groupingSets(
        [("stock_code", "year"), ("stock_code",)], "stock_code", "year"
    ).agg(
        F.sum("lines").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
    )


def estimate_line_value_quantiles(
    facts: DataFrame, dates: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Count fact rows and estimate line value percentiles per month.

    Each merge bucket is reduced to evenly spaced quantiles, each representing an equal share of its rows.
    """
    quantile_grid = F.lit((np.arange(_QUANTILE_ACCURACY) + 0.5) / _QUANTILE_ACCURACY)
    by_bucket = with_sale_day(facts, dates).groupBy(
        *year_and_month("sale_day"), F.spark_partition_id() % _MERGE_BUCKETS
    )
    quantiles_df = by_bucket.agg(
        F.count("*").alias("weight"),
        F.percentile_approx(line_total(), quantile_grid, _QUANTILE_ACCURACY).alias(
            "values"
        ),
    ).select("year", "month", "weight", F.explode("values").alias("value"))
    month_window = Window.partitionBy("year", "month")
    weight_sum = F.sum("weight")
    ranked_df = quantiles_df.withColumn(
        "percent",
        100
        * weight_sum.over(month_window.orderBy("value"))
        / weight_sum.over(month_window),
    )
    return ranked_df.groupBy("year", "month").agg(
        F.call_function("div", weight_sum, F.lit(_QUANTILE_ACCURACY)).alias(
            "line_count"
        ),
        *(
            F.min(F.when(F.col("percent") >= pct, F.col("value"))).alias(f"p{pct}")
            for pct in percentiles
        ),
    )


def find_heavy_hitters(
    lines: DataFrame, min_share: float = 0.01, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Find each column's values, including null, that occur in at least ``min_share`` of the rows.

    Values below half of ``min_share`` are never returned. A frequent-items sketch with ``m`` counters has an
    error below ``4 / m`` of the row count. With the error bounded at a tenth of ``min_share``, a threshold at
    three quarters of ``min_share`` is guaranteed to separate the two groups.
    """
    num_counters = F.lit(math.ceil(40 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return (
        _group_by_merge_bucket(lines, [], columns)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            F.inline(top_k).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= F.col("total_rows") * 0.75 * min_share)
    )


def _group_by_merge_bucket(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> GroupedData:
    """Unpivot ``columns`` into ``value`` and group by ``group_keys``, merge bucket and ``column_name``."""
    id_columns = [*group_keys, "lane"]
    bucketed_df = df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
    return bucketed_df.unpivot(
        id_columns, list(columns), "column_name", "value"
    ).groupBy(*id_columns, "column_name")


def _distinct_sketch(column: str, bits: int) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings as well as nulls.
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), bits)
