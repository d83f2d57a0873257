"""Export the star schema as one denormalized table for reporting tools that do not support joins."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import line_total
from tallyhouse.model import StarSchema
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources.published import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The published rows and the number of facts excluded because a key has no matching dimension row."""

    rows: DataFrame
    facts_left_out: int


def join_dimensions(star: StarSchema) -> DataFrame:
    """Inner join the facts to all three dimensions, adding their natural keys, country and description."""
    return look_up(
        star.facts,
        Lookup(star.dates.select("date_key", "invoice_date"), ["date_key"], "inner"),
        Lookup(
            star.customers.select("customer_key", "customer_id", "country"),
            ["customer_key"],
            "inner",
        ),
        Lookup(
            star.products.select("product_key", "product_id", "description"),
            ["product_key"],
            "inner",
        ),
    )


def export_flat(star: StarSchema, target: Table) -> ExportResult:
    """Overwrite ``target`` with the denormalized facts and their natural keys, partitioned by year and month."""
    columns = (
        "invoice_date",
        "customer_id",
        "country",
        "product_id",
        "description",
        "quantity",
        "price",
    )
    flat_df = join_dimensions(star).select(
        *year_and_month("invoice_date"), *columns, line_total().alias("line_total")
    )
    write_result = target.replace(flat_df, partition_by=["year", "month"])
    unmatched_count = star.facts.count() - write_result.row_count
    log.info(
        "exported %d facts and left out %d", write_result.row_count, unmatched_count
    )
    return ExportResult(write_result.rows, unmatched_count)
