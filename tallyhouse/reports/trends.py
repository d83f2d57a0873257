"""Revenue trend reports. After the first aggregation there is at most one row per calendar day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    date_parts,
    month_start_date,
    month_number,
    year_and_month,
)
from tallyhouse.functions.money import revenue, sum_where
from tallyhouse.model import DEFAULT_DATE
from tallyhouse.operators.calendar import build_date_spine, build_integer_spine
from tallyhouse.sources import scratch

TRAILING_DAYS = (7, 28)


def daily_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue for each ``sale_day`` with facts, including the default date."""
    totals_by_date_key = facts.groupBy("date_key").agg(
        F.count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        revenue().alias("revenue"),
    )
    return (
        totals_by_date_key.join(dates, "date_key")
        .groupBy(F.col("invoice_date").alias("sale_day"))
        .agg(*_sum_measures())
    )


def calendar_rollup(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Roll up totals by day, month, year and overall. ``grain`` identifies the aggregation level."""
    daily_df = daily_totals(facts, dates).select("*", *date_parts("sale_day"))
    grain = (
        F.when(F.col("day").isNotNull(), "day")
        .when(F.col("month").isNotNull(), "month")
        .when(F.col("year").isNotNull(), "year")
        .otherwise("total")
    )
    return (
        daily_df.rollup("year", "month", "day")
        .agg(*_sum_measures())
        .select(grain.alias("grain"), "*")
    )


def monthly_growth(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare revenue month over month and year over year, for every month in the range of the dated facts."""
    by_month = _stage_dated_totals(facts, dates).groupBy(
        month_number("sale_day").alias("number")
    )
    monthly_df = by_month.agg(F.sum("revenue").alias("revenue"))
    series_df = (
        build_integer_spine(monthly_df, F.col("number"), "number")
        .join(monthly_df, "number", "left")
        .fillna(0, ["revenue"])
    )

    def lag_revenue(months: int, alias: str) -> DataFrame:
        return series_df.select(
            (F.col("number") + months).alias("number"), F.col("revenue").alias(alias)
        )

    comparison_df = (
        series_df.join(lag_revenue(1, "previous_month_revenue"), "number", "left")
        .join(lag_revenue(12, "previous_year_revenue"), "number", "left")
        .select(*year_and_month(month_start_date(F.col("number"))), "*")
        .drop("number")
    )
    return comparison_df.withColumns(
        {
            "month_ratio": F.try_divide("revenue", "previous_month_revenue"),
            "year_ratio": F.try_divide("revenue", "previous_year_revenue"),
            "year_to_date": F.sum("revenue").over(
                Window.partitionBy("year").orderBy("month")
            ),
        }
    )


def daily_trend(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute trailing revenue averages for every day in the range of the dated facts, counting gaps as zero."""
    daily_df = _stage_dated_totals(facts, dates)
    # Explode each day's totals to every date whose trailing window includes that day.
    days_ahead = F.col("days_ahead")
    trailing_df = (
        daily_df.withColumn(
            "days_ahead", F.explode(F.sequence(F.lit(0), F.lit(max(TRAILING_DAYS) - 1)))
        )
        .groupBy(F.date_add("sale_day", days_ahead).alias("sale_day"))
        .agg(
            *(
                sum_where(days_ahead == 0, F.col(name)).alias(name)
                for name in ("line_count", "revenue")
            ),
            *(
                sum_where(days_ahead < days, F.col("revenue")).alias(f"sum_{days}")
                for days in TRAILING_DAYS
            ),
        )
    )
    series_df = (
        build_date_spine(daily_df, F.col("sale_day"), "sale_day")
        .join(trailing_df, "sale_day", "left")
        .fillna(0)
    )
    days_elapsed = F.datediff("sale_day", daily_df.agg(F.min("sale_day")).scalar()) + 1
    averages = [
        (F.col(f"sum_{days}") / F.least(days_elapsed, F.lit(days))).alias(
            f"average_{days}_days"
        )
        for days in TRAILING_DAYS
    ]
    return series_df.select("sale_day", "line_count", "revenue", *averages)


def _stage_dated_totals(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Stage daily totals, excluding the default date. Gap filling reads them twice: for bounds and for values."""
    return scratch.stage(
        daily_totals(facts, dates.filter(F.col("invoice_date") != DEFAULT_DATE)),
        "daily-totals",
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("line_count", "units", "revenue")]
