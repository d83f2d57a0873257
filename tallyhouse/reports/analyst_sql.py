"""Run ad hoc SQL against the star schema using the warehouse's table and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.config import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT
from tallyhouse.functions.dates import date_parts
from tallyhouse.functions.money import line_total
from tallyhouse.model import StarSchema
from tallyhouse.sources.declarations import reporting_name

# Example report. Aggregating the fact table before the join avoids skew from a high-volume customer.
YEARLY_SALES_BY_COUNTRY = """
WITH Visits AS (
    SELECT DateKey, CustomerKey, COUNT(*) AS LineCount, SUM(Quantity) AS Units, SUM(LineTotal) AS Revenue
    FROM Fact_Invoice
    GROUP BY DateKey, CustomerKey
)
SELECT Year AS year,
       Country AS country,
       COUNT(DISTINCT CustomerID) AS customers,
       SUM(LineCount) AS line_count,
       SUM(Units) AS units,
       SUM(Revenue) AS revenue
FROM Visits
JOIN Dim_Customer USING (CustomerKey)
JOIN Dim_Date USING (DateKey)
GROUP BY Year, Country
"""


def register_views(star: StarSchema) -> None:
    """Create the temporary views ``Dim_Date``, ``Dim_Customer``, ``Dim_Product`` and ``Fact_Invoice``.

    ``Year``, ``Month``, ``Day`` and ``LineTotal`` are derived if the star schema does not store them.
    """
    views = {
        DIM_DATE: star.dates.select(
            "date_key", "invoice_date", *date_parts("invoice_date")
        ),
        DIM_CUSTOMER: star.customers,
        DIM_PRODUCT: star.products,
        FACT: (
            star.facts
            if "line_total" in star.facts.columns
            else star.facts.withColumn("line_total", line_total())
        ),
    }
    for name, df in views.items():
        df.toDF(*map(reporting_name, df.columns)).createOrReplaceTempView(name)


def run_report(star: StarSchema, sql: str, **parameters: object) -> DataFrame:
    """Run ``sql`` against the star schema. ``parameters`` are bound to ``:name`` markers, never interpolated."""
    register_views(star)
    return star.facts.sparkSession.sql(sql, args=parameters)
