"""Exact medians and quantile scores for data too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import add_running_sums
from tallyhouse.operators.reshape import stack_variants


def compute_exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the ``row_count`` and exact ``median`` of the non-null ``value_col`` values per ``key_col``.

    For an even count, the median is the mean of the two middle values. Spark's built-in ``median`` holds all
    of a group's distinct values in memory, so this counts them first and ranks them across tasks instead.
    """
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key_col, value_col)
        .agg(F.count("*").alias("weight"))
    )
    totals_df = counts_df.groupBy(key_col).agg(F.sum("weight").alias("total"))
    # A group's total sorts before its values, so the running sum propagates it to every row without a join.
    ranked_df = add_running_sums(
        counts_df.unionByName(totals_df, allowMissingColumns=True),
        [F.asc_nulls_first(value_col)],
        [key_col],
        last_rank=F.col("weight"),
        row_count=F.col("total"),
    )
    midpoint = F.col("row_count") / 2
    middle_df = ranked_df.filter(
        (F.col("last_rank") - F.col("weight") <= midpoint)
        & (F.col("last_rank") >= midpoint)
    )
    return middle_df.groupBy(key_col, "row_count").agg(F.avg(value_col).alias("median"))


def with_quantile_scores(
    df: DataFrame, num_quantiles: int, **measures: Column
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` for each measure, based on the fraction of rows with a lower value.

    Unlike ``ntile``, ties get the same score. Only the score thresholds are collected, so scoring
    the rows is a projection and needs no join.
    """
    row_count = df.count()
    stacked_df = stack_variants(
        df,
        "_measure",
        {name: {"_value": value.cast("double")} for name, value in measures.items()},
    )
    counts_df = stacked_df.groupBy("_measure", "_value").agg(
        F.count("*").alias("weight")
    )
    ranked_df = add_running_sums(
        counts_df, ["_value"], ["_measure"], last_rank=F.col("weight")
    )
    rows_below = F.col("last_rank") - F.col("weight")
    cutoffs = [
        F.min(F.when(rows_below * num_quantiles >= row_count * i, F.col("_value")))
        for i in range(1, num_quantiles)
    ]
    thresholds = dict(
        ranked_df.groupBy("_measure").agg(F.array_compact(F.array(*cutoffs))).collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (value >= threshold).cast("int")
                    for threshold in thresholds.get(name, ())
                ),
                start=F.lit(1),
            )
            for name, value in measures.items()
        }
    )
