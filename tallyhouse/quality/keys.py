"""Key uniqueness and referential integrity audits. The large side of each join is always aggregated first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_midnight
from tallyhouse.functions.money import revenue, sum_where
from tallyhouse.model import (
    CUSTOMER,
    DEFAULT_DATE,
    FACT_KEYS,
    PRODUCT,
    Dimensions,
    StarSchema,
    sale_day,
)
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.operators.reshape import stack_variants, union_all


def unpivot_natural_keys(lines: DataFrame, **extra_keys: Column) -> DataFrame:
    """Return one row per line and dimension, with the line's ``natural_key`` for that dimension."""
    keys = {
        dimension.name: F.col(dimension.source_column)
        for dimension in (CUSTOMER, PRODUCT)
    } | extra_keys
    return stack_variants(
        lines, "dimension", {name: {"natural_key": key} for name, key in keys.items()}
    )


def check_key_uniqueness(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """Return a one-row summary of whether ``column`` is unique, with counts of duplicate values and rows."""
    occurrences = F.col("count")
    value_counts = df.groupBy(column).count()
    summary = value_counts.agg(
        F.coalesce(F.sum(occurrences), F.lit(0)).alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.count_if(occurrences > 1).alias("repeated_values"),
        sum_where(occurrences > 1, occurrences).alias("repeated_rows"),
    )
    is_unique = (F.col("repeated_values") == 0).alias("is_unique")
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        "*",
        is_unique,
    )


def compute_lookup_fanout(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return duplicate natural keys in each dimension, with the number of extra fact rows a plain join would produce."""
    date_members = _select_dimension_keys(
        dimensions.dates, "date", "invoice_date", "date_key"
    )
    members = date_members.unionByName(
        _union_dimension_keys(dimensions.customers, dimensions.products)
    )
    duplicate_keys = (
        members.groupBy("dimension", "natural_key")
        .agg(F.min("key").alias("lowest_key"), F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    line_keys = unpivot_natural_keys(lines, date=sale_day().cast("string"))
    key_usage = line_keys.groupBy("dimension", "natural_key").agg(
        F.count("*").alias("matching_lines")
    )
    joined = join_null_safe(
        duplicate_keys, key_usage, ["dimension", "natural_key"], "left"
    ).fillna(0, ["matching_lines"])
    surplus_rows = (F.col("matching_lines") * (F.col("members") - 1)).alias(
        "surplus_rows"
    )
    return joined.select(
        "dimension",
        "lowest_key",
        "natural_key",
        "members",
        "matching_lines",
        surplus_rows,
    )


def find_unmatched_keys(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return customer ids and stock codes missing from the dimensions, with the affected line count and revenue."""
    members = _union_dimension_keys(customers, products)
    line_keys = unpivot_natural_keys(lines)
    key_usage = line_keys.groupBy("dimension", "natural_key").agg(
        F.min("line_id").alias("first_line_id"),
        F.min("load_date").alias("first_load_date"),
        F.count("*").alias("line_count"),
        revenue().alias("revenue"),
    )
    unmatched = join_null_safe(
        key_usage,
        members.drop("key").distinct(),
        ["dimension", "natural_key"],
        "left_anti",
    )
    return unmatched.select(
        "dimension",
        "first_line_id",
        "natural_key",
        "first_load_date",
        "line_count",
        "revenue",
    )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return foreign keys that are null or match no dimension row, with the fact rows and revenue a report would lose."""
    dimensions = zip(
        FACT_KEYS, (star.dates, star.customers, star.products), strict=True
    )
    dimension_keys = union_all(
        table.unpivot([], key, "key_column", "key_value") for key, table in dimensions
    )
    key_usage = (
        star.facts.unpivot(
            ["quantity", "price"], list(FACT_KEYS), "key_column", "key_value"
        )
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("fact_rows"), revenue().alias("revenue"))
    )
    return key_usage.join(dimension_keys, ["key_column", "key_value"], "left_anti")


def summarize_default_date_usage(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Return each load's line count and revenue assigned the default date when joining by day and by full timestamp."""
    day = sale_day().alias("day")
    midnight = is_midnight(F.col("invoice_date")).alias("midnight")
    calendar_days = (
        dates.filter(sale_day() != DEFAULT_DATE)
        .select(day, F.lit(True).alias("stored"))
        .distinct()
    )
    daily_totals = lines.groupBy("load_date", day, midnight).agg(
        F.count("*").alias("lines"), revenue().alias("revenue")
    )
    unmatched_conditions = {
        "day": F.col("stored").isNull(),
        "timestamp": F.col("stored").isNull() | ~F.col("midnight"),
    }
    default_aggs = [
        sum_where(is_unmatched, F.col(measure)).alias(
            f"default_{measure}_by_{match_mode}"
        )
        for match_mode, is_unmatched in unmatched_conditions.items()
        for measure in ("lines", "revenue")
    ]
    return (
        daily_totals.join(calendar_days, "day", "left")
        .groupBy("load_date")
        .agg(F.sum("lines").alias("line_count"), *default_aggs)
    )


def _select_dimension_keys(
    table: DataFrame, dimension: str, natural_key: str, surrogate_key: str
) -> DataFrame:
    natural_key_str = F.col(natural_key).cast("string")
    return table.select(
        F.lit(dimension).alias("dimension"),
        natural_key_str.alias("natural_key"),
        F.col(surrogate_key).alias("key"),
    )


def _union_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    dimensions = ((customers, CUSTOMER), (products, PRODUCT))
    return union_all(
        _select_dimension_keys(table, spec.name, spec.natural_key, spec.key)
        for table, spec in dimensions
    )
