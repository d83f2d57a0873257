"""Named queries that stream all available files of an input table and return the stored result.

A later call with the same ``output_dir`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import scratch
from tallyhouse.sources.tables import SCHEMAS, InputTables
from tallyhouse.streaming import ingest, star, totals
from tallyhouse.streaming.base import read_stream


def stream_file_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest files as they arrive, skipping duplicate deliveries.

    Returns all ingested records. Invalid files are quarantined with their rejection reason.
    """
    job = ingest.FileLanding(
        spark, output_dir or scratch.new_scratch_path(spark, "stream-landing")
    )
    return job.catch_up(_stream(spark, data_dir, "invoice_files"))


def stream_silver_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the silver table between batch runs, dropping duplicates however late they arrive.

    Returns all clean lines. Line IDs are omitted because duplicates can arrive in any order.
    """
    job = ingest.SilverCleaning(
        spark, output_dir or scratch.new_scratch_path(spark, "stream-cleaning")
    )
    return job.catch_up(_stream(spark, data_dir, "bronze_lines"))


def stream_quality_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track data quality counts to detect a broken feed before its load completes.

    Returns one row per load date, with running line counts by first failed rule.
    """
    job = totals.QualityCounts(
        spark, output_dir or scratch.new_scratch_path(spark, "stream-quality")
    )
    return job.catch_up(_stream(spark, data_dir, "bronze_lines"))


def stream_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers and products, assigning each a stable surrogate key when first seen.

    Returns the members of both dimensions. Attributes come from the lowest line ID, even if it arrives last.
    """
    job = star.DimensionUpsert(
        spark, output_dir or scratch.new_scratch_path(spark, "stream-dimensions")
    )
    return job.catch_up(_stream(spark, data_dir, "silver_lines"))


def stream_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load lines into the fact table as they arrive, without failing on unmatched dimension lookups.

    Returns all loaded facts. Unmatched lines are quarantined with the names of their missing keys.
    """
    root = output_dir or scratch.new_scratch_path(spark, "stream-facts")
    job = star.FactLoad(spark, root, InputTables(spark, data_dir).dimensions)
    return job.catch_up(_stream(spark, data_dir, "silver_lines"))


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales by day and country for a dashboard. Late-arriving lines update their sale date's totals.

    Returns one row per sale date and country present in the input.
    """
    job = totals.DailyRevenue(
        spark, output_dir or scratch.new_scratch_path(spark, "stream-revenue")
    )
    return job.catch_up(_stream(spark, data_dir, "silver_lines"))


def stream_best_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a ranking of the top ten products by units sold.

    Returns the ranking as of the last micro-batch.
    """
    root = output_dir or scratch.new_scratch_path(spark, "stream-best-sellers")
    job = totals.BestSellers(spark, root, InputTables(spark, data_dir).products)
    return job.catch_up(_stream(spark, data_dir, "stored_facts"))


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, InputTables(spark, data_dir).path(table), SCHEMAS[table])
