"""Price elasticity of demand, estimated from invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DECIMALS = 8


def fit_price_elasticity(
    lines: DataFrame, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Regress log quantity on log price for each product with enough lines and distinct prices.

    The least squares fit needs only sums, so all products are fitted in a single aggregation.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("price")
    estimates = (
        lines.filter(
            F.col("stock_code").isNotNull()
            & (F.col("quantity") > 0)
            & (F.col("price") > 0)
        )
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("price").alias("prices"),
            F.round(F.regr_slope(log_quantity, log_price), _DECIMALS).alias(
                "elasticity"
            ),
            F.round(F.regr_intercept(log_quantity, log_price), _DECIMALS).alias(
                "intercept"
            ),
        )
    )
    return estimates.filter(
        (F.col("line_count") >= min_lines) & (F.col("prices") >= min_prices)
    ).drop("prices")
