"""Restatements of earlier loads: resent invoices and late-arriving lines for months already reported."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import year_and_month
from tallyhouse.functions.money import revenue
from tallyhouse.model import LINE_COLUMNS, has_invoice
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch
from tallyhouse.sources.parquet import WriteResult
from tallyhouse.sources.published import Table
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates

log = logging.getLogger(__name__)


class CurrentLinesStore:
    """Stores the lines from each invoice's latest delivery, partitioned by load date.

    A ledger of (invoice, load date) pairs determines which lines are current, so merges are order-independent.
    A merge rewrites only the incoming partitions and those that share an invoice with them. Superseded lines
    are permanently deleted: if a load is later withdrawn, merge the earlier loads again.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.lines = SnapshotTable(spark, f"{base_path}/lines")
        self.ledger = SnapshotTable(spark, f"{base_path}/deliveries")

    def read(self) -> DataFrame:
        """Return the current lines, with each invoice's delivery count in ``deliveries``."""
        return self.lines.read().select(*LINE_COLUMNS, "deliveries")

    @scratch.scope()
    def merge(self, loads_df: DataFrame) -> WriteResult:
        """Merge complete loads and return the rewritten partitions with a ``superseded`` line count.

        An interrupted merge loses no data and can be completed by rerunning it.
        """
        self.lines.recover()
        incoming_dates = collect_load_dates(loads_df)
        resent_df = self._resent_invoices(loads_df, incoming_dates)
        delivery_dates = collect_load_dates(
            resent_df.select(F.explode("delivered_on").alias("load_date"))
        )
        affected_dates = (
            set(delivery_dates)
            .intersection(self.lines.load_dates())
            .difference(incoming_dates)
        )

        candidates_df = loads_df.select(
            *LINE_COLUMNS, F.lit(1).cast("bigint").alias("deliveries")
        )
        if affected_dates:
            candidates_df = candidates_df.unionByName(self.lines.read(affected_dates))
        current_df = (
            look_up(candidates_df, Lookup(resent_df.drop("delivered_on"), ["invoice"]))
            .filter(F.col("load_date") == F.coalesce("latest_load", "load_date"))
            .select(
                *LINE_COLUMNS,
                F.coalesce("delivery_count", "deliveries").alias("deliveries"),
            )
        )
        candidate_count = candidates_df.count()
        write_partitions = (
            self.lines.rewrite if affected_dates else self.lines.write_clustered
        )
        result = write_partitions(current_df, affected_dates.union(incoming_dates))
        superseded_count = candidate_count - result.row_count
        log.info(
            "merged %d loads; %d lines were superseded",
            len(incoming_dates),
            superseded_count,
        )
        return WriteResult(
            result.rows,
            result.row_count,
            {**result.measures, "superseded": superseded_count},
        )

    def _resent_invoices(
        self, loads_df: DataFrame, incoming_dates: Collection[date]
    ) -> DataFrame:
        """Record the invoices in ``loads_df`` in the ledger and return those delivered more than once."""
        other_dates = set(self.ledger.load_dates()).difference(incoming_dates)
        entries_df = (
            loads_df.filter(has_invoice()).select("invoice", "load_date").distinct()
        )
        incoming_df = self.ledger.write_clustered(entries_df, incoming_dates).rows
        deliveries_df = incoming_df
        if other_dates:
            deliveries_df = incoming_df.unionByName(
                self.ledger.read(other_dates).join(incoming_df, "invoice", "left_semi")
            )
        invoices_df = deliveries_df.groupBy("invoice").agg(
            F.collect_list("load_date").alias("delivered_on"),
            F.max("load_date").alias("latest_load"),
            F.count("*").alias("delivery_count"),
        )
        return scratch.stage(
            invoices_df.filter(F.col("delivery_count") > 1), "resent-invoices"
        )


def update_monthly_revenue(summary: Table, loads_df: DataFrame) -> DataFrame:
    """Merge complete loads into a revenue summary with one row per sale month and contributing load.

    Earlier loads are read from their summary rows, so their lines are not rescanned.
    """
    increment_df = loads_df.groupBy(*year_and_month("invoice_date"), "load_date").agg(
        F.count("*").alias("added_lines"), revenue().alias("added_revenue")
    )
    month_window = Window.partitionBy("year", "month").orderBy("load_date")
    restated_df = summary.merged_with(increment_df, "load_date").withColumns(
        {
            "revenue_to_date": F.sum("added_revenue").over(month_window),
            "is_restatement": F.row_number().over(month_window) > 1,
        }
    )
    return summary.replace(restated_df).rows
