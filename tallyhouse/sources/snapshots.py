"""Tables stored as one Parquet snapshot per load date, under ``root/load_date=YYYY-MM-DD``."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import MissingDataError
from tallyhouse.session import run_concurrently, create_small_df
from tallyhouse.sources import filesystem
from tallyhouse.sources.parquet import (
    WriteResult,
    cluster_by,
    no_rows,
    write_empty,
    write_partitions,
)
from tallyhouse.sources.published import TableGroup


def collect_load_dates(rows: DataFrame) -> list[date]:
    """Return the distinct load dates in ``rows``, oldest first. With at most one per day, collecting is safe."""
    return sorted(
        row.load_date for row in rows.select("load_date").distinct().collect()
    )


def create_load_dates_df(
    spark: SparkSession, load_dates: Collection[date]
) -> DataFrame:
    """Create a DataFrame with one row per date, the inverse of :func:`collect_load_dates`."""
    return create_small_df(
        spark, [(load_date,) for load_date in load_dates], "load_date date"
    ).coalesce(1)


@dataclass(frozen=True)
class SnapshotTable:
    """A table whose load date partitions are written, read and reprocessed independently."""

    spark: SparkSession
    root: str

    def load_dates(self) -> list[date]:
        """List the dates that have a snapshot, including empty snapshots, oldest first."""
        return sorted(
            map(
                date.fromisoformat,
                filesystem.list_suffixes(self.spark, self.root, "load_date="),
            )
        )

    def read(
        self, load_dates: Collection[date] | None = None, merge_schemas: bool = False
    ) -> DataFrame:
        """Read the snapshots for ``load_dates`` (default: all). Raise if a date was never written.

        With ``merge_schemas``, columns missing from a snapshot are read as null.
        """
        available_dates = self.load_dates()
        requested_dates = (
            available_dates if load_dates is None else sorted(set(load_dates))
        )
        if missing_dates := sorted(set(requested_dates) - set(available_dates)):
            raise MissingDataError(
                f"{self.root} has no snapshot for {', '.join(map(str, missing_dates))}"
            )
        if not requested_dates:
            raise MissingDataError(f"{self.root} has no snapshot to read")
        reader = self.spark.read.options(basePath=self.root, mergeSchema=merge_schemas)
        return reader.parquet(*map(self._folder, requested_dates))

    def read_as(self, schema: StructType, load_dates: Collection[date]) -> DataFrame:
        """Read the snapshots for ``load_dates`` with an explicit schema. ``load_dates`` may be empty."""
        if not load_dates:
            return no_rows(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*map(self._folder, sorted(load_dates))).select(
            *schema.names
        )

    def write(
        self, rows: DataFrame, load_dates: Collection[date] = (), **metrics: Column
    ) -> WriteResult:
        """Overwrite the snapshot for every date in ``rows`` in one job, leaving other partitions unchanged.

        ``load_dates`` lists the dates the run covers; any without rows are written as empty
        snapshots. The result's ``load_dates`` metric lists every overwritten date.

        Rows are not repartitioned, so each task writes one file per date it holds. If a shuffle may have
        spread dates across tasks, use :meth:`write_clustered`.
        """
        observed = write_partitions(
            rows, self.root, ["load_date"], filled=F.collect_set("load_date"), **metrics
        )
        written_dates = set(observed.pop("filled"))
        empty_paths = map(self._folder, set(load_dates) - written_dates)
        file_schema = rows.drop("load_date").schema
        run_concurrently(
            self.spark,
            *(
                partial(write_empty, self.spark, file_schema, path)
                for path in empty_paths
            ),
        )
        row_count = observed.pop("row_count")
        observed["load_dates"] = sorted(written_dates.union(load_dates))
        return WriteResult(
            self.read_as(rows.schema, written_dates), row_count, observed
        )

    def write_clustered(
        self, rows: DataFrame, load_dates: Collection[date] = ()
    ) -> WriteResult:
        """Like :meth:`write`, but rebalance first so files per date scale with data size, not task count."""
        return self.write(cluster_by(rows, ["load_date"]), load_dates)

    def rewrite(self, rows: DataFrame, load_dates: Collection[date]) -> WriteResult:
        """Like :meth:`write_clustered`, for rows derived from the snapshots being overwritten.

        The rows are fully staged first. If the commit is then interrupted, :meth:`recover` completes it.
        """
        with self._drafts.replacing() as draft:
            staged = draft.write("rows", rows, ["load_date"])
            draft.write("load_dates", create_load_dates_df(self.spark, load_dates))
        return self._switch(staged.rows, load_dates)

    def recover(self) -> None:
        """Complete an interrupted :meth:`rewrite`. Jobs that rewrite must call this before reading."""
        if self._drafts.exists() and (
            load_dates := collect_load_dates(self._drafts.read("load_dates"))
        ):
            self._switch(self._drafts.read("rows"), load_dates)

    def add_missing(self, rows: DataFrame, key: str) -> None:
        """Idempotently append the rows whose ``key`` is not already in their load date's snapshot."""
        existing_df = self.read_as(
            rows.schema, set(collect_load_dates(rows)).intersection(self.load_dates())
        )
        keys = ["load_date", key]
        # Semi-join first so a small input can be broadcast and the existing keys are not shuffled.
        new_df = rows.join(
            existing_df.join(rows, keys, "left_semi"), keys, "left_anti"
        ).select(*rows.columns)
        cluster_by(new_df, ["load_date"]).write.mode("append").partitionBy(
            "load_date"
        ).parquet(self.root)

    def rerun(self, load_date: date, rows: DataFrame) -> WriteResult:
        """Overwrite the snapshot for ``load_date`` with ``rows``, even if ``rows`` is empty."""
        return self.write(rows.withColumn("load_date", F.lit(load_date)), [load_date])

    def inventory(self, position_col: str) -> DataFrame:
        """Return each snapshot's ``row_count`` and min/max of the bigint ``position_col``; 0 and nulls if empty."""
        load_dates = self.load_dates()
        df = self.read_as(
            StructType.fromDDL(f"load_date date, {position_col} bigint"), load_dates
        )
        stats_df = df.groupBy("load_date").agg(
            F.count("*").alias("row_count"),
            F.min(position_col).alias(f"first_{position_col}"),
            F.max(position_col).alias(f"last_{position_col}"),
        )
        return (
            create_load_dates_df(self.spark, load_dates)
            .join(stats_df, "load_date", "left")
            .fillna(0, ["row_count"])
        )

    @property
    def _drafts(self) -> TableGroup:
        return TableGroup(self.spark, f"{self.root}/_drafts")

    def _switch(
        self, staged_df: DataFrame, load_dates: Collection[date]
    ) -> WriteResult:
        result = self.write(staged_df, load_dates)
        with self._drafts.replacing() as draft:
            draft.write("load_dates", create_load_dates_df(self.spark, []))
        return result

    def _folder(self, load_date: date) -> str:
        return f"{self.root}/load_date={load_date.isoformat()}"
