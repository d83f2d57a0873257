"""Fact table transformations shared by reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import revenue
from tallyhouse.model import DEFAULT_DATE
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch


def with_sale_day(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Add ``sale_day`` by inner joining the facts to ``dates`` on ``date_key``."""
    date_lookup = dates.select("date_key", F.col("invoice_date").alias("sale_day"))
    return look_up(facts, Lookup(date_lookup, ["date_key"], "inner"))


def get_dated_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Apply :func:`with_sale_day`, excluding facts on the default date, whose actual date is unknown."""
    return with_sale_day(facts, dates.filter(F.col("invoice_date") != DEFAULT_DATE))


def identified(customers: DataFrame) -> DataFrame:
    """Return customers with a non-null id; the member with a null id represents all guests."""
    return customers.filter(F.col("customer_id").isNotNull())


def aggregate_customer_days(
    facts: DataFrame, dates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate ``revenue`` per identified customer and purchase date."""
    daily_revenue = (
        get_dated_facts(facts, dates)
        .groupBy("customer_key", "sale_day")
        .agg(revenue().alias("revenue"))
    )
    return daily_revenue.join(
        identified(customers).select("customer_key"), "customer_key"
    )


def compute_rfm_metrics(customer_days: DataFrame) -> DataFrame:
    """Compute RFM metrics from :func:`aggregate_customer_days`: recency as of the latest sale, purchase days and revenue."""
    totals = customer_days.groupBy("customer_key").agg(
        F.max("sale_day").alias("last_sale_day"),
        F.count("*").alias("frequency"),
        F.sum("revenue").alias("monetary"),
    )
    staged = scratch.stage_with_metrics(
        totals, "customer-totals", latest=F.max(F.unix_date("last_sale_day"))
    )
    recency = F.lit(staged.measures["latest"]).cast("int") - F.unix_date(
        "last_sale_day"
    )
    return staged.rows.select(
        "customer_key", recency.alias("recency_days"), "frequency", "monetary"
    )
