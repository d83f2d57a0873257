"""Reports on data excluded from the fact table: invoice numbers and the returns dropped by cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import line_total, revenue, round_money, sum_where
from tallyhouse.model import has_invoice
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.plans.cleaning import (
    deduplicate_and_classify,
    clean_lines,
    is_dedup_candidate,
)
from tallyhouse.sources import scratch


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines per load and invoice, taking the customer and country from the first line."""
    return (
        lines.filter(has_invoice())
        .groupBy("load_date", "invoice")
        .agg(
            F.min_by("customer_id", "line_id").alias("customer_id"),
            F.min_by("country", "line_id").alias("country"),
            F.min("invoice_date").alias("invoice_time"),
            F.count("*").alias("line_count"),
            F.count_distinct("stock_code").alias("products"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
    )


def clean_sales_and_returns(bronze: DataFrame) -> DataFrame:
    """Apply the silver cleaning rules to bronze, but keep returns (lines with a negative quantity)."""
    return filter_without_pushdown(
        deduplicate_and_classify(bronze),
        is_dedup_candidate() & (F.col("price") > 0) & (F.col("quantity") != 0),
    )


def net_revenue(bronze: DataFrame) -> DataFrame:
    """Compute gross revenue, returned value and net revenue per month."""
    is_sale = F.col("quantity") > 0
    monthly_totals = (
        clean_sales_and_returns(bronze)
        .groupBy(*year_and_month("invoice_date"))
        .agg(
            F.count_if(is_sale).alias("sale_lines"),
            F.count_if(~is_sale).alias("return_lines"),
            sum_where(is_sale, line_total()).alias("gross_revenue"),
            sum_where(~is_sale, -line_total()).alias("returned_value"),
        )
    )
    return monthly_totals.withColumn(
        "net_revenue", round_money(F.col("gross_revenue") - F.col("returned_value"))
    )


def match_returns(bronze: DataFrame) -> DataFrame:
    """Match each return to the same customer's latest purchase of that product, at or before the return."""
    join_keys = ["customer_id", "stock_code"]
    columns = (*join_keys, "invoice_date", "line_id", "quantity")
    # Both bronze filters use fields shared by duplicates, so they can run before the expensive deduplication.
    return_candidates = clean_sales_and_returns(
        bronze.filter(F.col("quantity").contains("-"))
    )
    returns = scratch.stage(
        return_candidates.filter(F.col("quantity") < 0).select(*columns), "returns"
    )
    return_keys = returns.select(*join_keys).dropna().distinct()
    sales = clean_lines(
        look_up(bronze, Lookup(return_keys, join_keys, "inner"))
    ).select(*columns)

    sale = F.col("sale")
    return as_of_join(returns, sales, join_keys, "invoice_date", "sale").select(
        F.col("line_id").alias("return_line_id"),
        sale["line_id"].alias("sale_line_id"),
        F.datediff("invoice_date", sale["invoice_date"]).alias("days_between"),
        (-F.col("quantity") > sale["quantity"]).alias("exceeds_sale"),
    )
