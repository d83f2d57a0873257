"""Value-level audits: date and number parsing, column profiling, type conformance and outliers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyhouse.functions.dates import classify_date_format, parse_timestamp
from tallyhouse.functions.free_form_dates import parse_free_form
from tallyhouse.functions.money import line_total, sum_where
from tallyhouse.functions.numbers import integer_cast_error
from tallyhouse.model import FIELDS
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.quantiles import compute_exact_medians
from tallyhouse.plans.cleaning import has_valid_measures, with_parsed_numbers
from tallyhouse.sources import scratch
from tallyhouse.sources.published import TableGroup

log = logging.getLogger(__name__)


def audit_date_parsing(bronze: DataFrame) -> DataFrame:
    """Return each line's parsed timestamp, its detected format, and whether the day/month order is ambiguous."""
    raw_date = F.col("invoice_date")
    timestamp = F.col("invoice_time")
    parsed = bronze.withColumn("invoice_time", parse_timestamp(raw_date)).withColumn(
        "reading", classify_date_format(raw_date, timestamp)
    )
    is_swappable = (F.dayofmonth(timestamp) <= 12) & (
        F.dayofmonth(timestamp) != F.month(timestamp)
    )
    return parsed.select(
        "line_id",
        timestamp,
        "reading",
        ((F.col("reading") == "month_first") & is_swappable).alias("ambiguous"),
    )


def audit_lenient_date_parsing(bronze: DataFrame) -> DataFrame:
    """Parse each line's timestamp leniently. ``reading`` is 'strict', 'recovered', 'unreadable' or 'missing'."""
    raw_date = F.col("invoice_date")
    strict_timestamp = F.col("strict_time")
    parsed = bronze.withColumn("strict_time", parse_timestamp(raw_date))
    parsed = parsed.withColumn(
        "invoice_time",
        F.coalesce(strict_timestamp, parse_free_form(raw_date, F.col("load_date"))),
    )
    parse_status = (
        F.when(raw_date.isNull(), "missing")
        .when(strict_timestamp.isNotNull(), "strict")
        .when(F.col("invoice_time").isNotNull(), "recovered")
        .otherwise("unreadable")
    )
    return parsed.select(
        "line_id", "invoice_date", "invoice_time", parse_status.alias("reading")
    )


def audit_number_parsing(bronze: DataFrame) -> DataFrame:
    """Return each line's parsed quantity and price, and whether cleaning would accept them."""
    return with_parsed_numbers(bronze).select(
        "line_id", "quantity", "price", has_valid_measures().alias("is_valid")
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Compute null, blank, space-padded and distinct value counts and the maximum length per load and field."""
    value, row_count = F.col("value"), F.col("rows")
    unpivoted = bronze.unpivot("load_date", list(FIELDS), "column_name", "value")
    value_counts = unpivoted.groupBy("load_date", "column_name", "value").agg(
        F.count("*").alias("rows")
    )
    trimmed = F.trim(value)
    return value_counts.groupBy("load_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_where(value.isNull(), row_count).alias("null_count"),
        sum_where(trimmed == "", row_count).alias("blank_count"),
        sum_where((trimmed != "") & (trimmed != value), row_count).alias(
            "padded_count"
        ),
        F.count(value).alias("distinct_count"),
        F.max(F.length(value)).alias("max_length"),
    )


def quarantine_non_integer_quantities(
    lines: DataFrame, target: TableGroup
) -> DataFrame:
    """Write lines whose quantity is a 32-bit integer to ``conforming``, and the rest to ``quarantine``.

    Returns the union of both tables. Quantities are never rounded or truncated; invalid lines get a ``problem``.
    """
    classified = lines.withColumns(
        {
            "source_quantity": F.col("quantity"),
            "problem": integer_cast_error(F.col("quantity"), IntegerType()),
        }
    )
    is_conforming = F.col("problem").isNull()
    typed = classified.filter(is_conforming).withColumns(
        {"quantity": F.col("quantity").cast("int"), "line_total": line_total()}
    )
    with target.replacing() as draft:
        conforming = draft.write("conforming", typed.drop("problem"))
        quarantine = draft.write(
            "quarantine", classified.filter(~is_conforming).drop("quantity")
        )
    log.info(
        "%d lines conform and %d were quarantined",
        conforming.row_count,
        quarantine.row_count,
    )
    combined = conforming.rows.unionByName(quarantine.rows, allowMissingColumns=True)
    return combined.select(
        "line_id", "load_date", "source_quantity", "problem", "quantity", "line_total"
    )


def find_price_outliers(
    lines: DataFrame, factor: float = 4.0, min_lines: int = 10
) -> DataFrame:
    """Find lines priced over ``factor`` times above or below the median of a product with at least ``min_lines`` lines."""
    product_prices = lines.filter(F.col("stock_code").isNotNull()).select(
        "line_id", "stock_code", "price"
    )
    medians = compute_exact_medians(product_prices, "stock_code", "price").filter(
        F.col("row_count") >= min_lines
    )
    with_medians = look_up(
        product_prices,
        Lookup(
            scratch.stage(medians, "medians"),
            ["stock_code"],
            "inner",
            row_count="row_count",
        ),
    )
    price, median = F.col("price"), F.col("median")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    outliers = with_medians.filter(direction.isNotNull())
    return outliers.select(
        "line_id",
        "stock_code",
        price,
        median.alias("median_price"),
        direction.alias("direction"),
    )
