"""Parquet writers that collect metrics during the write, so row counts and audits need no second scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_WRITERS_PER_PARTITION = 8


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: a DataFrame over the written files, the row count and any other observed metrics."""

    rows: DataFrame
    row_count: int
    measures: Mapping[str, Any]


def write_folder(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **metrics: Column
) -> WriteResult:
    """Overwrite ``folder`` with ``rows``. ``metrics`` are aggregates to compute during the write."""
    observed_metrics = _write(
        cluster_by(rows, partition_by), folder, partition_by, "static", metrics
    )
    row_count = observed_metrics.pop("row_count")
    if partition_by and not row_count:
        write_empty(rows.sparkSession, rows.schema, folder)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return WriteResult(
        written_df.select(*rows.columns) if partition_by else written_df,
        row_count,
        observed_metrics,
    )


def write_partitions(
    rows: DataFrame, root: str, partition_by: Sequence[str], **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` to ``root`` with dynamic partition overwrite. Return ``row_count`` and the metrics."""
    return _write(rows, root, partition_by, "dynamic", metrics)


def write_empty(spark: SparkSession, schema: StructType, folder: str) -> None:
    """Overwrite ``folder`` with a readable empty table. An empty partitioned write would not store the schema."""
    no_rows(spark, schema).write.mode("overwrite").parquet(folder)


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def cluster_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by ``columns`` so each output partition gets a few large files instead of one per task.

    Each partition is salted across several writers, and adaptive query execution splits any remaining skew.
    """
    if not columns:
        return rows
    salt = F.spark_partition_id() % _WRITERS_PER_PARTITION
    return (
        rows.withColumn("_writer", salt)
        .hint("rebalance", *columns, "_writer")
        .drop("_writer")
    )


def observe(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Collect ``row_count`` and ``metrics`` during the next action on the returned DataFrame.

    Call this immediately before the write: in a job's final stage, a retried task is counted only once.
    """
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"row_count": F.count("*"), **metrics}.items()
    ]
    return rows.observe(observation, *aggregates), observation


def _write(
    rows: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    overwrite_mode: str,
    metrics: Mapping[str, Column],
) -> dict[str, Any]:
    observed_df, observation = observe(rows, metrics)
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.partitionBy(*partition_by).parquet(folder)
    return dict(observation.get)
