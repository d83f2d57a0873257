"""Shared streaming components: file sources, checkpointing and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import filesystem, scratch
from tallyhouse.sources.parquet import cluster_by, no_rows, write_partitions
from tallyhouse.sources.tables import required_source

COMPACTION_INTERVAL = 64


def read_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream existing and new files from ``path`` with an explicit schema.

    Each micro-batch is limited to ``files_per_batch`` files or, by default, about one full split per shuffle
    partition. A backlog is therefore processed in batches that fit the cluster, and a failure replays at most one.
    """
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    batch_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        * get_shuffle_partitions(spark)
    )
    options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes}
    )
    with required_source(path):
        return spark.readStream.load(path, file_format, schema, **options)


def watch_folder(
    spark: SparkSession, path: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the ``path`` of each file that arrives in a directory, without reading its content."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return read_stream(spark, path, schema, files_per_batch, "binaryFile").select(
        "path"
    )


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``root``. Restarting with the same root resumes it.

    Spark replays the last micro-batch after a failure, so :meth:`write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, including any stateful operations."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`prepare`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, such as '1 minute', or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoint")
        return writer.foreachBatch(scratch.scope()(self.write_batch)).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result of :meth:`read`."""
        self.start(stream_df).awaitTermination()
        return self.read()


class BatchTable:
    """An append-only Parquet table partitioned by batch ID, so a replayed batch overwrites its own output."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, by_load_date: bool = False
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema)
        self.partition_by = ["load_date"] if by_load_date else []

    def append(self, df: DataFrame, batch_id: int, **metrics: Column) -> dict[str, Any]:
        """Write one micro-batch and return its ``row_count`` and ``metrics``."""
        batch_df = cluster_by(
            df.select(*self.schema.names), self.partition_by
        ).withColumn("batch", F.lit(batch_id))
        return write_partitions(
            batch_df, self.root, [*self.partition_by, "batch"], **metrics
        )

    def read(
        self,
        before_batch: int | None = None,
        load_dates: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered to earlier batches or to ``load_dates`` (listing only those paths)."""
        paths = (
            [self.root]
            if load_dates is None
            else [f"{self.root}/load_date={day}" for day in load_dates]
        )
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return no_rows(self.spark, self.schema)
        read_schema = StructType([*self.schema, StructField("batch", LongType())])
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.root)
            .parquet(*existing_paths)
        )
        return (
            df if before_batch is None else df.filter(F.col("batch") < before_batch)
        ).select(*self.schema.names)


class ChangeLog:
    """Keyed state stored as per-batch deltas. ``fold`` compacts log entries to one row per key.

    Every ``batches_per_base`` batches, a compacted base snapshot is written instead of a delta. Reads start from
    the latest snapshot, so their cost does not grow with the age of the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        batches_per_base: int = COMPACTION_INTERVAL,
    ) -> None:
        self.table = BatchTable(spark, root, schema)
        self.fold = fold
        self.batches_per_base = batches_per_base

    def append(self, changes_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changes, compacting the log when due."""
        if batch_id % self.batches_per_base == 0:
            changes_df = self.fold(self.entries(batch_id).unionByName(changes_df))
        self.table.append(changes_df, batch_id)

    def entries(self, before_batch: int | None = None) -> DataFrame:
        """Read the latest base snapshot and subsequent deltas, using only batches before ``before_batch`` if set."""
        table = self.table
        stored_ids = map(
            int, filesystem.list_suffixes(table.spark, table.root, "batch=")
        )
        batch_ids = [
            batch_id
            for batch_id in stored_ids
            if before_batch is None or batch_id < before_batch
        ]
        base_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % self.batches_per_base == 0
            ),
            default=0,
        )
        paths = [
            f"{table.root}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id >= base_id
        ]
        if not paths:
            return no_rows(table.spark, table.schema)
        return table.spark.read.schema(table.schema).parquet(*paths)
