"""Headline reports: top products by units sold, top months by revenue and single-month revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import CalendarSettings
from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import revenue, round_money
from tallyhouse.model import DEFAULT_DATE, sale_day
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.warehouse import DEFAULT_CALENDAR
from tallyhouse.reports.base import with_sale_day
from tallyhouse.sources import scratch


def units_by_product_key(facts: DataFrame) -> DataFrame:
    """Compute ``total_units_sold`` per product key. Also supports streaming DataFrames."""
    return facts.groupBy("product_key").agg(F.sum("quantity").alias("total_units_sold"))


def units_by_product(key_totals: DataFrame, products: DataFrame) -> DataFrame:
    """Join the :func:`units_by_product_key` totals to ``products`` and sum them by product id and description."""
    grouped = key_totals.join(products, "product_key").groupBy(
        "product_id", "description"
    )
    return grouped.agg(F.sum("total_units_sold").alias("total_units_sold"))


def units_sort_order() -> list[Column]:
    """Return the sort order for product rankings: units descending, then id and description ascending, nulls first."""
    return [F.desc("total_units_sold"), F.asc("product_id"), F.asc("description")]


def best_sellers(facts: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products by units sold, in descending order."""
    return (
        units_by_product(units_by_product_key(facts), products)
        .orderBy(*units_sort_order())
        .limit(top_n)
    )


def best_sellers_by_month(
    facts: DataFrame, dates: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by units sold in each month."""
    key_totals = (
        with_sale_day(facts, dates)
        .groupBy(*year_and_month("sale_day"), "product_key")
        .agg(F.sum("quantity").alias("units"), revenue().alias("revenue"))
    )
    product_totals = (
        key_totals.join(products, "product_key")
        .groupBy("year", "month", "product_id", "description")
        .agg(
            F.sum("units").alias("total_units_sold"), F.sum("revenue").alias("revenue")
        )
    )
    ranked = get_top_n(
        product_totals, top_n, units_sort_order(), within=["year", "month"]
    )
    return ranked.select(
        "year",
        "month",
        "place",
        "product_id",
        "description",
        "total_units_sold",
        "revenue",
    )


def revenue_by_month(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute monthly ``revenue`` for the facts whose date key is in ``dates``."""
    daily_revenue = (
        facts.groupBy("date_key")
        .agg(revenue().alias("revenue"))
        .join(dates, "date_key")
    )
    return daily_revenue.groupBy(*year_and_month("invoice_date")).agg(
        F.sum("revenue").alias("revenue")
    )


def best_months(facts: DataFrame, dates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top months by revenue, in descending order. The default date is ranked as its own month."""
    top_months = (
        revenue_by_month(facts, dates).orderBy(*_revenue_sort_order()).limit(top_n)
    )
    return top_months.select("year", "month", F.col("revenue").alias("total_revenue"))


def month_revenue(
    facts: DataFrame, dates: DataFrame, year: int, month: int
) -> DataFrame:
    """Return the revenue for one month. A month with no facts yields no rows rather than 0."""
    month_dates = dates.filter(
        (F.year("invoice_date") == year) & (F.month("invoice_date") == month)
    )
    # Filter on the month's key range so that predicate pushdown can skip files and row groups outside it.
    min_key, max_key = month_dates.agg(F.min("date_key"), F.max("date_key")).first()
    return revenue_by_month(
        facts.filter(F.col("date_key").between(min_key, max_key)), month_dates
    )


def headline_reports(
    lines: DataFrame,
    year: int,
    month: int,
    calendar: CalendarSettings = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute all three reports directly from silver lines, matching the results of a star schema built from them.

    The lines are scanned once and aggregated by product and month.
    """
    reporting_date = F.when(
        sale_day().between(calendar.first_day, calendar.last_day), sale_day()
    ).otherwise(DEFAULT_DATE)
    totals = lines.groupBy(
        F.col("stock_code").alias("product_id"),
        "description",
        *year_and_month(reporting_date),
    ).agg(
        F.min("line_id").alias("line_id"),
        F.sum("quantity").alias("units"),
        revenue().alias("revenue"),
    )
    totals = scratch.stage(totals, "product-months")
    product_totals = totals.groupBy("product_id").agg(
        F.min_by("description", "line_id").alias("description"),
        F.sum("units").alias("total_units_sold"),
    )
    monthly_totals = totals.groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue")
    )
    selected_month = monthly_totals.filter(
        (F.col("year") == year) & (F.col("month") == month)
    ).withColumn("place", F.lit(1))
    reports = {
        "best_sellers": get_top_n(
            product_totals, 10, units_sort_order()
        ).withColumnRenamed("total_units_sold", "amount"),
        "best_months": get_top_n(
            monthly_totals, 3, _revenue_sort_order()
        ).withColumnRenamed("revenue", "amount"),
        "month_revenue": selected_month.withColumnRenamed("revenue", "amount"),
    }
    combined = union_all(
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    return combined.select(
        "report", "place", "product_id", "description", "year", "month", "amount"
    )


def _revenue_sort_order() -> list[Column]:
    return [round_money("revenue").desc(), F.asc("year"), F.asc("month")]
