"""Row numbers, running aggregates and rankings that avoid moving a large table or group into one task.

Rows are range-partitioned by sort order, and each partition's results are combined with the totals of earlier
partitions. Inputs small enough to broadcast skip these steps and use a plain window, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import fits_broadcast, join_null_safe
from tallyhouse.sources import scratch

Order = Sequence[Column | str]


def add_row_numbers(
    rows: DataFrame,
    name: str,
    order_by: Order,
    within: Sequence[str] = (),
    after: int = 0,
) -> DataFrame:
    """Add a bigint column ``name`` of consecutive row numbers, starting at ``after + 1`` in each ``within`` group.

    ``order_by`` must be unique within a group. The numbers do not depend on how the input is partitioned.
    """
    if fits_broadcast(rows):
        keyed_df, group_keys = _ensure_group_keys(rows, within)
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return keyed_df.select(
            *rows.columns, (row_number.cast("bigint") + after).alias(name)
        )
    sorted_df = rows.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    staged_df, group_keys = _stage_range_partitions(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), within
    )
    stats_df = staged_df.groupBy("_slice", *group_keys).agg(
        F.count("*").alias("_rows"), F.min(name).alias("_first")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*group_keys).orderBy("_slice")
    ) - F.col("_rows")
    offsets_df = stats_df.select(
        "_slice", *group_keys, (rows_before - F.col("_first") + 1).alias("_shift")
    )
    joined_df = join_null_safe(staged_df, offsets_df, ["_slice", *group_keys], "inner")
    return joined_df.select(
        *rows.columns, (F.col(name) + F.col("_shift") + after).alias(name)
    )


def add_running_sums(
    rows: DataFrame, order_by: Order, within: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a per-group running sum column for each of ``values``, including the current row."""
    return _add_running_aggregates(
        rows, order_by, within, values, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def add_running_max(
    rows: DataFrame, order_by: Order, within: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add a per-group running maximum column for each of ``values``, including the current row and ignoring nulls."""
    return _add_running_aggregates(rows, order_by, within, values, F.max, F.greatest)


def get_top_n(
    rows: DataFrame, n: int, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of each group, or of the whole table, with their 1-based rank in ``place``.

    Spark applies the limit in every task before the shuffle, so even a skewed group shuffles few rows.
    """
    keyed_df, group_keys = _ensure_group_keys(
        rows if within else rows.orderBy(*order_by).limit(n), within
    )
    rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return keyed_df.select(*rows.columns, rank.alias("place")).filter(
        F.col("place") <= n
    )


def _add_running_aggregates(
    rows: DataFrame,
    order_by: Order,
    within: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute running aggregates per range partition, then combine them with the group's carry from earlier ones."""
    if fits_broadcast(rows):
        keyed_df, group_keys = _ensure_group_keys(rows, within)
        running_window = (
            Window.partitionBy(*group_keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        totals = (
            aggregate(value).over(running_window).alias(name)
            for name, value in values.items()
        )
        return keyed_df.select(*rows.columns, *totals)
    staged_df, group_keys = _stage_range_partitions(
        rows.repartitionByRange(*within, *order_by), within
    )
    partition_keys = ["_slice", *group_keys]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = staged_df.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )

    preceding_window = (
        Window.partitionBy(*group_keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = staged_df.groupBy(*partition_keys).agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    carry = F.struct(
        *(aggregate(F.col(name)).over(preceding_window).alias(name) for name in values)
    )
    carry_df = totals.select(
        *partition_keys,
        F.when(F.count("*").over(preceding_window) > 0, carry).alias("_carry"),
    )

    # Only a partition's first group can start in an earlier partition, so there is at most one carry per partition.
    joined_df = join_null_safe(
        partial_df,
        F.broadcast(carry_df.filter(F.col("_carry").isNotNull())),
        partition_keys,
        "left",
    )
    return joined_df.select(
        *rows.columns,
        *(combine(F.col("_carry")[name], F.col(name)).alias(name) for name in values),
    )


def _stage_range_partitions(
    partitioned_df: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Stage range-partitioned rows with their partition ID in ``_slice``, and return them with the group keys.

    Spark resamples the range bounds for each action, so the partitions are only stable once written.
    """
    keyed_df, group_keys = _ensure_group_keys(
        partitioned_df.withColumn("_slice", F.spark_partition_id()), within
    )
    return scratch.stage(keyed_df, "slices"), group_keys


def _ensure_group_keys(
    rows: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a constant group key if ``within`` is empty. Uses ``explode``, as a plain literal would be optimized away."""
    if within:
        return rows, list(within)
    return rows.withColumn("_whole_table", F.explode(F.lit([True]))), ["_whole_table"]
