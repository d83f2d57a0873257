"""Revenue expressions shared by all jobs. Revenue is quantity times the price on the invoice line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4


def line_total() -> Column:
    """Return quantity times price for an invoice line."""
    return F.col("quantity") * F.col("price")


def revenue() -> Column:
    """Sum the line totals in a group."""
    return F.sum(line_total())


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def round_money(amount: Column | str) -> Column:
    """Round off floating-point error caused by varying summation order, so equal amounts tie in rankings."""
    return F.round(amount, MONEY_DECIMALS)
