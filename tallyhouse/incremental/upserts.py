"""SCD Type 1 upserts: insert new dimension members and update attributes while preserving surrogate keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_parts
from tallyhouse.model import sale_day
from tallyhouse.operators.calendar import build_date_spine
from tallyhouse.operators.checks import unique_key_audit
from tallyhouse.operators.dimensions import Dimension, max_surrogate_key
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.sources import scratch
from tallyhouse.sources.parquet import WriteResult
from tallyhouse.sources.published import Table

log = logging.getLogger(__name__)


@scratch.scope()
def upsert_members(table: Table, dimension: Dimension, lines: DataFrame) -> WriteResult:
    """Upsert ``lines`` into the dimension ``table``, recording each row's outcome in the ``action`` column."""
    action_counts = {
        action: F.count_if(F.col("action") == action)
        for action in ("inserted", "updated")
    }
    merged_df = dimension.upsert(table.read(), lines, batch="load_date")
    result = table.replace(
        merged_df,
        unique_key_audit(f"the {dimension.name} dimension", dimension.key),
        **action_counts,
    )
    log.info("merged %ss: %s", dimension.name, result.measures)
    return result


@scratch.scope()
def add_members(table: Table, dimension: Dimension, lines: DataFrame) -> DataFrame:
    """Insert new members from ``lines`` into ``table``, leaving existing members unchanged."""
    extended_df = dimension.add_members(table.read(), lines)
    return table.replace(
        extended_df, unique_key_audit(f"the {dimension.name} dimension", dimension.key)
    ).rows


@scratch.scope()
def extend_calendar(table: Table, lines: DataFrame) -> DataFrame:
    """Insert every missing date from the first to the last sale. ``is_new`` flags the dates added by this call."""
    existing_df = table.read().select("date_key", "invoice_date")
    missing_df = build_date_spine(lines, sale_day(), "invoice_date").join(
        existing_df, "invoice_date", "left_anti"
    )
    new_df = add_row_numbers(
        missing_df,
        "date_key",
        ["invoice_date"],
        after=max_surrogate_key(existing_df, "date_key"),
    )
    dates_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    extended_df = dates_df.select(
        "date_key", "invoice_date", *date_parts("invoice_date"), "is_new"
    )
    return table.replace(extended_df, unique_key_audit("the calendar", "date_key")).rows
