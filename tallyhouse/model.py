"""The invoice data model: invoice line fields, the dimensions derived from them, and the star schema."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dimensions import Dimension

# Maps source file headers to column names.
HEADER_TO_COLUMN = {
    "Invoice": "invoice",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "price",
    "Customer ID": "customer_id",
    "Country": "country",
}
FIELDS = tuple(HEADER_TO_COLUMN.values())
LINE_COLUMNS = ("line_id", "load_date", *FIELDS)
FACT_KEYS = ("date_key", "customer_key", "product_key")

# The date dimension's default member, used for sales with no matching date.
DEFAULT_DATE = date(1999, 1, 1)

CUSTOMER = Dimension(
    name="customer",
    key="customer_key",
    natural_key="customer_id",
    source_column="customer_id",
    attributes=("country",),
    position="line_id",
)
PRODUCT = Dimension(
    name="product",
    key="product_key",
    natural_key="product_id",
    source_column="stock_code",
    attributes=("description", "price"),
    position="line_id",
)


@dataclass(frozen=True)
class Dimensions:
    """The three dimension tables."""

    dates: DataFrame
    customers: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class StarSchema(Dimensions):
    """The dimensions and the fact table, which has one row per sales line and no primary key."""

    facts: DataFrame


def has_invoice() -> Column:
    """Return whether a line has an invoice number. Values are not trimmed, so whitespace alone counts as present."""
    return F.col("invoice").isNotNull() & (F.col("invoice") != "")


def sale_day() -> Column:
    """Return the calendar date of a typed invoice line."""
    return F.col("invoice_date").cast("date")
