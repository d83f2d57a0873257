"""Named queries that fit a model to the tables in a data directory and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import (
    demand,
    elasticity,
    recommendations,
    repeat_purchase,
    segments,
)
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.reports.base import (
    aggregate_customer_days,
    get_dated_facts,
    identified,
    compute_rfm_metrics,
)
from tallyhouse.sources.tables import InputTables


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by their RFM metrics, for targeted marketing.

    Returns one row per identified customer with dated sales. Segment 5 has the highest spend.
    """
    tables = InputTables(spark, data_dir)
    customer_days = aggregate_customer_days(
        tables.facts, tables.dates, tables.customers
    )
    return segments.segment_customers(compute_rfm_metrics(customer_days))


def repeat_purchase_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2010, 10, 1)
) -> DataFrame:
    """Predict each customer's purchase probability in the quarter starting at ``cutoff``, to identify churn risk.

    Returns one row per identified customer with a purchase before that date.
    """
    tables = InputTables(spark, data_dir)
    customer_days = aggregate_customer_days(
        tables.facts, tables.dates, tables.customers
    )
    return repeat_purchase.predict_repeat_purchase(customer_days, cutoff)


def product_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2010, 12, 1)
) -> DataFrame:
    """Forecast each product's unit sales for the month of ``cutoff``, for inventory planning.

    Returns one row per product sold before that month, including its units sold in the previous month.
    """
    tables = InputTables(spark, data_dir)
    return demand.forecast_demand(
        get_dated_facts(tables.facts, tables.dates), tables.products, cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2010, 10, 1)
) -> DataFrame:
    """Recommend ten products per customer that are related to their purchases before ``cutoff``.

    Returns recommendations ranked best first, excluding the fifty most popular products and any the customer bought.
    """
    tables = InputTables(spark, data_dir)
    purchases = look_up(
        get_dated_facts(
            tables.facts, tables.dates.filter(F.col("invoice_date") < cutoff)
        ),
        Lookup(
            identified(tables.customers).select("customer_key"),
            ["customer_key"],
            "inner",
        ),
        Lookup(tables.products.select("product_key"), ["product_key"], "inner"),
    )
    return recommendations.recommend(purchases)


def product_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in line quantity for a one percent price increase.

    Returns one row per stock code with at least 30 lines and three distinct prices.
    """
    return elasticity.fit_price_elasticity(InputTables(spark, data_dir).silver)
