"""Product reports: ABC classification and price variance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_DECIMALS, revenue, round_money
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_running_sums
from tallyhouse.sources import scratch


def abc_classes(
    facts: DataFrame, products: DataFrame, a_share: float = 0.80, b_share: float = 0.95
) -> DataFrame:
    """Rank product ids by revenue and assign ABC classes from the cumulative share of higher-ranked products."""
    product_revenue = (
        facts.groupBy("product_key")
        .agg(revenue().alias("revenue"))
        .join(products, "product_key")
        .groupBy("product_id")
        .agg(round_money(F.sum("revenue")).alias("revenue"))
    )
    staged = scratch.stage_with_metrics(
        product_revenue, "product-revenue", total=round_money(F.sum("revenue"))
    )
    total = F.lit(staged.measures["total"] or None).cast("double")

    sort_order = [F.desc("revenue"), "product_id"]
    ranked = add_running_sums(
        staged.rows, sort_order, place=F.lit(1), cumulative=F.col("revenue")
    )

    def is_within_share(share: float) -> Column:
        # An integer percentage of an amount needs two more decimal places than the amount.
        return (
            F.round(
                F.col("cumulative") - F.col("revenue") - total * share,
                MONEY_DECIMALS + 2,
            )
            < 0
        )

    abc_class = (
        F.when(is_within_share(a_share), "A")
        .when(is_within_share(b_share), "B")
        .when(total.isNotNull(), "C")
    )
    cumulative_share = (F.col("cumulative") / total).alias("cumulative_share")
    return ranked.select(
        "place", "product_id", "revenue", cumulative_share, abc_class.alias("abc_class")
    )


def price_variance(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the prices charged with the dimension price for each product key."""
    price_lookup = products.select(
        "product_key", "product_id", F.col("price").alias("dimension_price")
    )
    price = F.col("price")
    dimension_price = F.col("dimension_price")
    totals = (
        look_up(facts, Lookup(price_lookup, ["product_key"], "inner"))
        .groupBy(*price_lookup.columns)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
            F.sum((price < dimension_price).cast("int")).alias("lines_below"),
            F.sum((price > dimension_price).cast("int")).alias("lines_above"),
        )
    )
    return totals.select(
        "product_key",
        "product_id",
        "dimension_price",
        "line_count",
        "units",
        "revenue",
        F.try_divide("revenue", "units").alias("average_price"),
        (F.col("units") * dimension_price).alias("revenue_at_dimension_price"),
        "lines_below",
        "lines_above",
    )
