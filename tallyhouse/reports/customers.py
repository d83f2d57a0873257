"""Reports on customers and their countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_number, year_and_month
from tallyhouse.functions.money import revenue, round_money
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.quantiles import with_quantile_scores
from tallyhouse.reports.base import (
    aggregate_customer_days,
    get_dated_facts,
    identified,
    compute_rfm_metrics,
    with_sale_day,
)


def revenue_by_country_and_month(
    facts: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return line count, customer count, revenue and monthly revenue share per month and customer dimension country."""
    by_customer = (
        with_sale_day(facts, dates)
        .groupBy(*year_and_month("sale_day"), "customer_key")
        .agg(F.count("*").alias("lines"), revenue().alias("revenue"))
    )
    by_country = (
        by_customer.join(customers, "customer_key")
        .groupBy("year", "month", "country")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return by_country.withColumn("month_share", F.try_divide("revenue", month_total))


def top_customers(facts: DataFrame, customers: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top identified customers by revenue in each country."""
    customer_totals = (
        facts.groupBy("customer_key")
        .agg(F.count("*").alias("line_count"), round_money(revenue()).alias("revenue"))
        .join(identified(customers), "customer_key")
    )
    ranked = get_top_n(
        customer_totals, top_n, [F.desc("revenue"), "customer_key"], within=["country"]
    )
    return ranked.select(
        "customer_key", "customer_id", "country", "place", "line_count", "revenue"
    )


def rfm_scores(facts: DataFrame, dates: DataFrame, customers: DataFrame) -> DataFrame:
    """Score identified customers from 1 to 5 on recency, frequency and monetary value; higher is better."""
    metrics = compute_rfm_metrics(aggregate_customer_days(facts, dates, customers))
    return with_quantile_scores(
        metrics.withColumn("monetary", round_money("monetary")),
        5,
        recency_score=-F.col("recency_days"),
        frequency_score=F.col("frequency"),
        monetary_score=F.col("monetary"),
    )


def cohort_retention(
    facts: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    monthly_activity = (
        get_dated_facts(facts, dates)
        .groupBy("customer_key", F.trunc("sale_day", "month").alias("month"))
        .agg(revenue().alias("revenue"))
        .join(identified(customers).select("customer_key"), "customer_key")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    cohort_totals = monthly_activity.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    with_cohort_size = cohort_totals.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    return with_cohort_size.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )
