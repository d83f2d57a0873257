"""Named reporting queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.free_form_dates import MONTH_NAMES
from tallyhouse.plans.cleaning import clean_lines
from tallyhouse.reports import analyst_sql, customers, invoices, products, sales, trends
from tallyhouse.sources.tables import InputTables


def best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold, in descending order.

    Keys that share an id and a description count as one product.
    """
    tables = InputTables(spark, data_dir)
    return sales.best_sellers(tables.facts, tables.products)


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer which three months brought in the most money, best first.

    Sales on the default date compete as January 1999. On a tie the earlier month wins.
    """
    tables = InputTables(spark, data_dir)
    return sales.best_months(tables.facts, tables.dates)


def month_revenue(
    spark: SparkSession, data_dir: str, year: int = 2009, month: int = 12
) -> DataFrame:
    """Compute the total revenue for one month.

    Returns one row, with the revenue column named after the month, or no rows if the month has no sales.
    """
    tables = InputTables(spark, data_dir)
    total = sales.month_revenue(tables.facts, tables.dates, year, month)
    return total.select(
        "year", F.col("revenue").alias(f"{MONTH_NAMES[month - 1]}_revenue")
    )


def reports_from_bronze(
    spark: SparkSession, data_dir: str, year: int = 2009, month: int = 12
) -> DataFrame:
    """Preview the three headline reports from bronze, without loading the warehouse.

    Returns the union of their rows, labelled by ``report`` and ranked by ``place``.
    """
    return sales.headline_reports(
        clean_lines(InputTables(spark, data_dir).bronze), year, month
    )


def sql_report_runner(
    spark: SparkSession, data_dir: str, sql: str = analyst_sql.YEARLY_SALES_BY_COUNTRY
) -> DataFrame:
    """Run ad hoc SQL against ``Fact_Invoice`` and the three ``Dim_`` tables.

    ``sql`` defaults to an example report of yearly sales by country.
    """
    return analyst_sql.run_report(InputTables(spark, data_dir).star, sql)


def best_sellers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's top ten products by units sold, to show seasonality.

    Returns up to ten rows per month, including each product's revenue.
    """
    tables = InputTables(spark, data_dir)
    return sales.best_sellers_by_month(tables.facts, tables.dates, tables.products)


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales at every calendar level, for drill-down from the grand total to a single day.

    Returns line count, units and revenue for each ``grain``: 'total', 'year', 'month' and 'day'.
    """
    tables = InputTables(spark, data_dir)
    return trends.calendar_rollup(tables.facts, tables.dates)


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue month over month and year over year, to separate growth from seasonality.

    Returns every month from the first to the last dated sale, including months with no sales.
    """
    tables = InputTables(spark, data_dir)
    return trends.monthly_growth(tables.facts, tables.dates)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth daily revenue over one-week and four-week rolling windows for charting.

    Returns every day from the first to the last dated sale; days with no sales count as 0.
    """
    tables = InputTables(spark, data_dir)
    return trends.daily_trend(tables.facts, tables.dates)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes: the top 80% of revenue, the next 15%, and the remainder.

    Returns one row per product id with sales, with its rank, cumulative share and class.
    """
    tables = InputTables(spark, data_dir)
    return products.abc_classes(tables.facts, tables.products)


def dimension_price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual revenue with revenue calculated from the product dimension's price.

    Returns one row per product key with sales, with both revenue figures.
    """
    tables = InputTables(spark, data_dir)
    return products.price_variance(tables.facts, tables.products)


def country_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue by country.

    Returns one row per month and customer dimension country. Each month's shares sum to 1.
    """
    tables = InputTables(spark, data_dir)
    return customers.revenue_by_country_and_month(
        tables.facts, tables.dates, tables.customers
    )


def top_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each country.

    Guests are excluded. Ties are broken by the lower customer key.
    """
    tables = InputTables(spark, data_dir)
    return customers.top_customers(tables.facts, tables.customers)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value (RFM), to prioritize outreach.

    Returns one row per identified customer with dated sales. Scores are quintiles; equal values share a score.
    """
    tables = InputTables(spark, data_dir)
    return customers.rfm_scores(tables.facts, tables.dates, tables.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for customer cohorts defined by first purchase month.

    Returns one row per cohort and month with at least one active customer.
    """
    tables = InputTables(spark, data_dir)
    return customers.cohort_retention(tables.facts, tables.dates, tables.customers)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each invoice with its customer, timestamp and totals.

    Returns one row per load and invoice number. Reads silver because the fact table has no invoice numbers.
    """
    return invoices.invoice_totals(InputTables(spark, data_dir).silver)


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue net of returns.

    Returns one row per month. Reads bronze because cleaning drops negative quantities.
    """
    return invoices.net_revenue(InputTables(spark, data_dir).bronze)


def return_to_sale_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original sale, and compute the days between them.

    Returns one row per return; the sale columns are null if the customer had no prior purchase of the product.
    """
    return invoices.match_returns(InputTables(spark, data_dir).bronze)
