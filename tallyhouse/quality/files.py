"""Audits of source files before they are landed in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import is_null_token
from tallyhouse.model import HEADER_TO_COLUMN
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import open_files, with_fields


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's status, record counts and ``first_copy_id``, the id of the first file with identical bytes."""
    report_columns = ("file_id", "status", "data_records", "short_records")
    manifest = open_files(files, HEADER_TO_COLUMN).manifest.select(
        *report_columns, F.sha2("file_bytes", 256).alias("digest")
    )
    manifest = scratch.stage(manifest, "manifest")
    originals = deduplicate_with_counts(
        manifest, ["digest"], "file_id"
    ).withColumnRenamed("file_id", "first_copy_id")
    return look_up(manifest, Lookup(originals, ["digest"])).select(
        *report_columns, "first_copy_id"
    )


def count_null_tokens(files: DataFrame) -> DataFrame:
    """Count the fields that landing would treat as null, and the valid files containing them, by header and token."""
    lines = with_fields(open_files(files, HEADER_TO_COLUMN).records, HEADER_TO_COLUMN)
    values_by_header = F.create_map(
        *(
            expr
            for header, column in HEADER_TO_COLUMN.items()
            for expr in (F.lit(header), F.col(column))
        )
    )
    return (
        lines.select(
            "file_id", F.explode(values_by_header).alias("column_name", "token")
        )
        .filter(is_null_token(F.col("token")))
        .groupBy("column_name", "token")
        .agg(
            F.count("*").alias("field_count"),
            F.count_distinct("file_id").alias("file_count"),
        )
    )
