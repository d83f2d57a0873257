"""Resumable backfill of silver from a backlog of bronze snapshots."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.functions.money import revenue
from tallyhouse.plans.cleaning import (
    DEFAULT_RULES,
    LoadDatesWithCounts,
    clean_snapshots,
    compute_load_stats,
)
from tallyhouse.session import create_small_df
from tallyhouse.sources import filesystem
from tallyhouse.sources.published import Table
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates

log = logging.getLogger(__name__)

DATES_PER_BATCH = 31
_COMPLETED_SCHEMA = "load_date date, completed_in_run int, input_rows bigint"


class Backfill:
    """A resumable backfill that tracks completed load dates in a progress table under ``progress_dir``.

    A date is marked complete only after its snapshot is fully written. Any silver output that an interrupted
    run left for other dates is overwritten.
    """

    def __init__(
        self,
        silver: SnapshotTable,
        progress_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        self.spark = silver.spark
        self.silver = silver
        self.rules = rules
        self._record = Table(self.spark, f"{progress_dir}/completed")
        self._runs_dir = f"{progress_dir}/runs"

    def run(
        self, bronze: DataFrame, dates_per_step: int = DATES_PER_BATCH
    ) -> list[date]:
        """Clean the pending load dates, oldest first, and return them.

        Progress is saved after each batch of dates, so an interruption loses at most one batch.
        """
        run_number = self._register_run()
        completed_rows = self.completed().collect()
        stats_df = self._count_backlog(
            bronze, [row.load_date for row in completed_rows]
        )
        pending_dates = collect_load_dates(stats_df.coalesce(1))
        for start in range(0, len(pending_dates), dates_per_step):
            batch = LoadDatesWithCounts(
                pending_dates[start : start + dates_per_step], stats_df
            )
            result = clean_snapshots(bronze, self.silver, batch, self.rules)
            completed_rows += [
                (counts.load_date, run_number, counts.input_rows)
                for counts in result.report
            ]
            self._record.replace(
                create_small_df(self.spark, completed_rows, _COMPLETED_SCHEMA).coalesce(
                    1
                )
            )
        log.info(
            "backfill run %d cleaned %d load dates", run_number, len(pending_dates)
        )
        return pending_dates

    def completed(self) -> DataFrame:
        """Return one row per completed load date, with the run that completed it and its bronze row count."""
        return (
            self._record.read()
            if self._record.exists()
            else create_small_df(self.spark, [], _COMPLETED_SCHEMA)
        )

    def summary(self) -> DataFrame:
        """Return :meth:`completed` with the row count and revenue of each stored silver snapshot."""
        if not self._record.exists():
            return create_small_df(
                self.spark,
                [],
                f"{_COMPLETED_SCHEMA}, clean_rows bigint, revenue double",
            )
        metrics = (F.count("*").alias("clean_rows"), revenue().alias("revenue"))
        silver_totals_df = self.silver.read().groupBy("load_date").agg(*metrics)
        return (
            self.completed()
            .join(silver_totals_df, "load_date", "left")
            .fillna(0, ["clean_rows", "revenue"])
        )

    def _count_backlog(
        self, bronze: DataFrame, completed_dates: list[date]
    ) -> DataFrame:
        """Compute stats for the pending loads once for all batches. Partitions of completed dates are pruned."""
        load_date = F.col("load_date")
        # Lines with a null load date must fail the run rather than be silently skipped.
        stats_df = compute_load_stats(
            bronze.filter(load_date.isNull() | ~load_date.isin(completed_dates))
        )
        return create_small_df(self.spark, stats_df.collect(), stats_df.schema.toDDL())

    def _register_run(self) -> int:
        """Write a marker file and return the run number, so the run counts even if it completes no dates."""
        run_number = (
            max(
                map(int, filesystem.list_suffixes(self.spark, self._runs_dir, "run_")),
                default=0,
            )
            + 1
        )
        filesystem.create_empty_file(self.spark, f"{self._runs_dir}/run_{run_number}")
        return run_number
