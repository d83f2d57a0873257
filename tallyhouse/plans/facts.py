"""Build fact rows from silver lines by resolving natural keys to the dimensions' surrogate keys."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_midnight
from tallyhouse.functions.money import line_total
from tallyhouse.model import (
    CUSTOMER,
    DEFAULT_DATE,
    FACT_KEYS,
    PRODUCT,
    Dimensions,
    sale_day,
)
from tallyhouse.operators.checks import repeated_values
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.lookup import Lookup, join_null_safe, look_up
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates

log = logging.getLogger(__name__)

FACT_COLUMNS_WITH_LINEAGE = (
    "line_id",
    "load_date",
    *FACT_KEYS,
    "quantity",
    "price",
    "line_total",
)


@dataclass(frozen=True)
class FactLoadResult:
    """The fact rows written for accepted load dates, their row count, and the rejection reasons for other dates."""

    facts: DataFrame
    row_count: int
    refused: dict[date, list[str]]


def add_surrogate_keys(
    lines_df: DataFrame,
    dimensions: Dimensions,
    date_match: str = "day",
    key_counts: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Add the three surrogate keys and ``line_total`` to every line. Natural keys must be unique in each dimension.

    Dates missing from the date dimension get the default date key; unknown customers and products get a null key.
    Passing ``key_counts`` (line counts per natural key) avoids scanning the lines for hot keys.
    """
    key_counts = key_counts or {}
    join_date = (
        F.when(is_midnight(F.col("invoice_date")), sale_day())
        if date_match == "timestamp"
        else sale_day()
    )
    date_keys_df = dimensions.dates.select(sale_day().alias("sale_day"), "date_key")
    default_key = (
        date_keys_df.filter(F.col("sale_day") == DEFAULT_DATE)
        .agg(F.min("date_key"))
        .scalar()
    )
    keyed_df = look_up(
        lines_df.withColumn("sale_day", join_date),
        Lookup(date_keys_df, ["sale_day"]),
        CUSTOMER.key_lookup(dimensions.customers, key_counts.get(CUSTOMER)),
        PRODUCT.key_lookup(dimensions.products, key_counts.get(PRODUCT)),
    )
    derived_columns = {
        "date_key": F.coalesce("date_key", default_key),
        "line_total": line_total(),
    }
    return keyed_df.drop("sale_day").withColumns(derived_columns)


def lowest_keys(dimensions: Dimensions) -> Dimensions:
    """Return each dimension's key columns, resolving duplicate natural keys to the lowest surrogate key."""
    return Dimensions(
        dimensions.dates.groupBy("invoice_date").agg(
            F.min("date_key").alias("date_key")
        ),
        CUSTOMER.lowest_keys(dimensions.customers),
        PRODUCT.lowest_keys(dimensions.products),
    )


def get_rejection_reasons(
    lines_df: DataFrame, dimensions: Dimensions
) -> dict[date, list[str]]:
    """Map each load date to the reasons it cannot be loaded against ``dimensions``, or an empty list if it can.

    Duplicate product IDs do not cause a rejection: they resolve to the lowest surrogate key.
    """

    def find_unmatched_loads(dimension: Dimension, dim_df: DataFrame) -> list[date]:
        keys_df = lines_df.select(
            "load_date", F.col(dimension.source_column).alias(dimension.natural_key)
        ).distinct()
        return collect_load_dates(
            join_null_safe(
                keys_df,
                dimension.lowest_keys(dim_df),
                [dimension.natural_key],
                "left_anti",
            )
        )

    def find_dimension_errors() -> list[str]:
        checks = {
            "the calendar repeats a day": not repeated_values(
                dimensions.dates, "invoice_date"
            ).isEmpty(),
            "the calendar lacks its default day": dimensions.dates.filter(
                sale_day() == DEFAULT_DATE
            ).isEmpty(),
            "a customer id is stored twice": not repeated_values(
                dimensions.customers, CUSTOMER.natural_key
            ).isEmpty(),
        }
        return [message for message, failed in checks.items() if failed]

    load_dates, dimension_errors, unknown_customer_dates, unknown_product_dates = (
        run_concurrently(
            lines_df.sparkSession,
            lambda: collect_load_dates(lines_df),
            find_dimension_errors,
            lambda: find_unmatched_loads(CUSTOMER, dimensions.customers),
            lambda: find_unmatched_loads(PRODUCT, dimensions.products),
        )
    )
    reasons_by_date = {load_date: list(dimension_errors) for load_date in load_dates}
    for reason, affected_dates in ("unknown customers", unknown_customer_dates), (
        "unknown products",
        unknown_product_dates,
    ):
        for load_date in affected_dates:
            reasons_by_date[load_date].append(reason)
    return reasons_by_date


def load_facts(
    lines_df: DataFrame, dimensions: Dimensions, target: SnapshotTable
) -> FactLoadResult:
    """Write facts for each load date that passes the dimension checks, and reject the other dates entirely."""
    reasons_by_date = get_rejection_reasons(lines_df, dimensions)
    rejections = {
        load_date: reasons for load_date, reasons in reasons_by_date.items() if reasons
    }
    for load_date, reasons in rejections.items():
        log.warning("refused the load of %s: %s", load_date, "; ".join(reasons))

    accepted_dates = sorted(reasons_by_date.keys() - rejections.keys())
    facts_df = add_surrogate_keys(
        lines_df.filter(F.col("load_date").isin(accepted_dates)),
        lowest_keys(dimensions),
    )
    write_result = target.write_clustered(
        facts_df.select(*FACT_COLUMNS_WITH_LINEAGE), accepted_dates
    )
    log.info(
        "wrote %d fact rows for %d load dates",
        write_result.row_count,
        len(accepted_dates),
    )
    return FactLoadResult(write_result.rows, write_result.row_count, rejections)
