"""Streaming aggregations whose results are republished after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import revenue
from tallyhouse.model import sale_day
from tallyhouse.operators.lookup import join_null_safe
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.plans.cleaning import outcome, with_parsed_numbers, with_parsed_dates
from tallyhouse.reports.sales import (
    units_sort_order,
    units_by_product,
    units_by_product_key,
)
from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table
from tallyhouse.streaming.base import ChangeLog, StreamJob

# Maps each cleaning outcome to its count column.
_OUTCOME_COUNTS = {
    "bad_date": "bad_dates",
    "missing_invoice": "missing_invoices",
    "invalid_measure": "invalid_measures",
    "kept": "passed_rows",
}
_PRODUCT = ("product_id", "description")
_UNITS = "total_units_sold"
_UNITS_SCHEMA = "product_id string, description string, total_units_sold bigint"


class RunningTotals(StreamJob):
    """Base class for small aggregates that overwrite a table after each micro-batch.

    Before the first batch, reads return an empty DataFrame with ``schema``.
    """

    output_mode = "complete"
    schema: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.totals = Table(spark, f"{root}/totals")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.replace(batch_df)

    def read(self) -> DataFrame:
        return (
            self.totals.read()
            if self.totals.exists()
            else create_small_df(self.spark, [], self.schema)
        )


class QualityCounts(RunningTotals):
    """Running counts of bronze rows per load date, by first failed cleaning rule. Duplicates are included."""

    schema = ", ".join(
        [
            "load_date date",
            *(f"{name} bigint" for name in ("input_rows", *_OUTCOME_COUNTS.values())),
        ]
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        classified_df = with_parsed_numbers(with_parsed_dates(stream_df)).withColumn(
            "outcome", outcome()
        )
        count_exprs = [
            F.count_if(F.col("outcome") == value).alias(name)
            for value, name in _OUTCOME_COUNTS.items()
        ]
        return classified_df.groupBy("load_date").agg(
            F.count("*").alias("input_rows"), *count_exprs
        )


class DailyRevenue(RunningTotals):
    """Line count, units and revenue per sale day and country. Late-arriving rows update their original sale day."""

    schema = (
        "sale_day date, country string, line_count bigint, units double, revenue double"
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy(sale_day().alias("sale_day"), "country").agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )


class BestSellers(RunningTotals):
    """Top products by units sold.

    Any product can enter the top N later, so all totals are retained, in storage rather than in executor state. Each
    batch appends its deltas and ranks only the products it updates against the current top N.
    """

    output_mode = "append"
    schema = f"place int, {_UNITS_SCHEMA}"

    def __init__(
        self, spark: SparkSession, root: str, products: DataFrame, count: int = 10
    ) -> None:
        super().__init__(spark, root)
        self.products = products
        self.count = count
        self.units = ChangeLog(
            spark, f"{root}/units", _UNITS_SCHEMA, _sum_units_by_product
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_units_df = units_by_product(units_by_product_key(batch_df), self.products)
        staged = scratch.stage_with_metrics(
            batch_units_df, "units", any_fell=F.bool_or(F.col(_UNITS) < 0)
        )
        self.units.append(staged.rows, batch_id)
        entries_df = self.units.entries()
        # Prune only if no total decreased; otherwise a product absent from this batch could enter the top N.
        if not staged.measures["any_fell"]:
            candidates_df = staged.rows.select(*_PRODUCT).union(
                self.read().select(*_PRODUCT)
            )
            entries_df = join_null_safe(
                entries_df, candidates_df, _PRODUCT, "left_semi"
            )
        ranked_df = get_top_n(
            _sum_units_by_product(entries_df), self.count, units_sort_order()
        )
        super().write_batch(ranked_df.select("place", *_PRODUCT, _UNITS), batch_id)


def _sum_units_by_product(units: DataFrame) -> DataFrame:
    return units.groupBy(*_PRODUCT).agg(F.sum(_UNITS).alias(_UNITS))
