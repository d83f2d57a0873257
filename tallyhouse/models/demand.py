"""Top-down forecast of next month's unit sales per product.

Sales of a single product are too irregular to show seasonality, while total sales show it clearly. The monthly
total is therefore forecast first, then allocated by each product's exponentially smoothed share of sales.
``age`` is the lag in months from the forecast month: ``age`` 1 is the previous month.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number
from tallyhouse.functions.money import sum_where
from tallyhouse.sources import scratch

# Candidate monthly decay factors for exponential smoothing.
DECAYS = (0.95, 0.85, 0.7, 0.5, 0.25)
_BACKTEST_AGES = (1, 2, 3)
_MONTHS_PER_YEAR = 12


def forecast_demand(sales: DataFrame, products: DataFrame, month: date) -> DataFrame:
    """Return last month's units and the forecast for each of ``products`` sold before the month containing ``month``."""
    month_start = month.replace(day=1)
    age = (month_number(F.lit(month_start)) - month_number("sale_day")).alias("age")
    monthly_units = scratch.stage(
        sales.filter(F.col("sale_day") < month_start)
        .groupBy("product_key", age)
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_key"), "product_key"),
        "monthly-units",
    )
    totals = dict(monthly_units.groupBy("age").agg(F.sum("units")).collect())

    forecast = _smoothed_share(
        totals, _select_best_decay(monthly_units, totals), origin=0
    ) * forecast_total(totals)
    return monthly_units.groupBy("product_key").agg(
        _units_at_age(1).alias("last_month_units"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
    )


def forecast_total(totals: Mapping[int, int]) -> float:
    """Forecast total units as the same month last year, scaled by year-over-year growth.

    Falls back to the mean of up to three recent months if that month has no positive total.
    """
    max_age = max(totals, default=1)
    if totals.get(_MONTHS_PER_YEAR, 0) <= 0:
        recent_ages = range(1, min(3, max_age) + 1)
        return sum(totals.get(age, 0) for age in recent_ages) / len(recent_ages)
    comparable_ages = [
        age
        for age in range(1, _MONTHS_PER_YEAR)
        if totals.get(age + _MONTHS_PER_YEAR, 0) > 0
    ]
    if not comparable_ages:
        return float(totals[_MONTHS_PER_YEAR])
    growth = sum(totals.get(age, 0) for age in comparable_ages) / sum(
        totals[age + _MONTHS_PER_YEAR] for age in comparable_ages
    )
    return totals[_MONTHS_PER_YEAR] * growth


def _select_best_decay(monthly_units: DataFrame, totals: Mapping[int, int]) -> float:
    """Return the decay factor with the lowest total absolute error, in units, over the backtest months."""

    def compute_error(decay: float) -> Column:
        residuals = (
            _smoothed_share(totals, decay, age) * totals.get(age, 0)
            - _units_at_age(age)
            for age in _BACKTEST_AGES
        )
        return sum(map(F.abs, residuals))

    product_errors = monthly_units.groupBy("product_key").agg(
        F.array(*map(compute_error, DECAYS)).alias("errors")
    )
    total_errors = product_errors.agg(
        *(
            F.coalesce(F.sum(F.col("errors")[index]), F.lit(0))
            for index in range(len(DECAYS))
        )
    ).first()
    return DECAYS[total_errors.index(min(total_errors))]


def _smoothed_share(totals: Mapping[int, int], decay: float, origin: int) -> Column:
    """Return an aggregate expression for a product's share of decay-weighted units in months with ``age > origin``."""
    weighted_total = sum(
        units * decay ** (age - origin)
        for age, units in sorted(totals.items())
        if age > origin
    )
    weighted_units = sum_where(
        F.col("age") > origin, F.col("units") * F.pow(decay, F.col("age") - origin)
    )
    return weighted_units / weighted_total if weighted_total > 0 else F.lit(0.0)


def _units_at_age(age: int) -> Column:
    return sum_where(F.col("age") == age, F.col("units"))
