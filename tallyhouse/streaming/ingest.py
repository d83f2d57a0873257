"""Streaming ingestion and cleaning.

Both must detect duplicates however late they arrive. Spark's streaming deduplication would keep every key
in executor state indefinitely and send all duplicates of a key to one task. Instead, the output table serves
as the state: each micro-batch is deduplicated by aggregation, then anti-joined against earlier batches' digests.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.functions.encodings import normalize_encoding
from tallyhouse.model import FIELDS, HEADER_TO_COLUMN
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.plans.cleaning import (
    DEDUP_KEY,
    DEFAULT_RULES,
    outcome,
    with_parsed_numbers,
    with_parsed_dates,
)
from tallyhouse.plans.landing import to_bronze_lines
from tallyhouse.session import cached
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import DEFAULT_ENCODING, is_valid_file, open_files
from tallyhouse.sources.csv_folder import open_folder
from tallyhouse.sources.snapshots import collect_load_dates
from tallyhouse.streaming.base import BatchTable, StreamJob

log = logging.getLogger(__name__)

_LANDED_SCHEMA = "file_name string, record_no bigint, " + ", ".join(
    f"{name} string" for name in FIELDS
)
_DELIVERIES_SCHEMA = "digest binary, file_name string, file_encoding string, status string, data_records bigint, file_bytes binary"
_FILES_SCHEMA = "file_name string, status string, data_records bigint"
_SILVER_SCHEMA = (
    "load_date date, invoice string, stock_code string, description string, quantity double, "
    "invoice_date timestamp_ntz, price double, customer_id string, country string, digest binary"
)


class FileLanding(StreamJob):
    """Ingests each file once, deduplicating on file name, content and encoding."""

    def __init__(
        self, spark: SparkSession, root: str, default_encoding: str = DEFAULT_ENCODING
    ) -> None:
        super().__init__(spark, root)
        self.default_encoding = normalize_encoding(default_encoding)
        self.landed = BatchTable(spark, f"{root}/landed", _LANDED_SCHEMA)
        self.deliveries = BatchTable(spark, f"{root}/deliveries", _DELIVERIES_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        files_df = stream_df.fillna({"file_encoding": self.default_encoding})
        digest = _digest(
            "file_name", "file_encoding", F.sha2("file_bytes", 256).alias("content")
        )
        return files_df.select(digest, "file_name", "file_encoding", "file_bytes")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        seen_df = self.deliveries.read(before_batch=batch_id).select("digest")
        # Select new files by digest alone. A batch's input splits are fixed, so the generated row IDs are stable.
        indexed_df = batch_df.withColumn("place", F.monotonically_increasing_id())
        new_ids = (
            indexed_df.groupBy("digest")
            .agg(F.min("place").alias("place"))
            .join(seen_df, "digest", "left_anti")
        )
        deduped_df = indexed_df.join(
            scratch.stage(new_ids.select("place"), "new-files"), "place", "left_semi"
        )
        with cached(deduped_df.drop("place")) as new_files_df:
            delivery = open_files(new_files_df, HEADER_TO_COLUMN, self.default_encoding)
            manifest_df = delivery.manifest.withColumn(
                "file_bytes", F.when(~is_valid_file(), F.col("file_bytes"))
            )
            file_metrics = self.deliveries.append(
                manifest_df, batch_id, largest=F.max("data_records")
            )
            metrics = self.landed.append(
                to_bronze_lines(delivery.balanced_records(file_metrics["largest"])),
                batch_id,
            )
        log.info(
            "batch %d landed %d records from %d new files",
            batch_id,
            metrics["row_count"],
            file_metrics["row_count"],
        )

    def read(self) -> DataFrame:
        return self.landed.read()

    def quarantined(self) -> DataFrame:
        """Return the invalid files, with their raw bytes and the rejection reason in ``status``."""
        return (
            self.deliveries.read()
            .filter(~is_valid_file())
            .drop("digest", "data_records")
        )


class FolderLanding(StreamJob):
    """Ingests each file from :func:`~tallyhouse.streaming.base.watch_folder` once, splitting large ones across tasks.

    Invalid files are left in place, and ``deliveries`` records the rejection reason.
    """

    def __init__(
        self, spark: SparkSession, root: str, encoding: str = DEFAULT_ENCODING
    ) -> None:
        super().__init__(spark, root)
        self.encoding = normalize_encoding(encoding)
        self.landed = BatchTable(spark, f"{root}/landed", _LANDED_SCHEMA)
        self.deliveries = BatchTable(spark, f"{root}/deliveries", _FILES_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The stream's per-batch file limit bounds this collect. Escape glob metacharacters so paths match literally.
        if paths := [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", row.path) for row in batch_df.collect()
        ]:
            delivery = open_folder(
                self.spark, paths, None, HEADER_TO_COLUMN, self.encoding
            )
            self.deliveries.append(delivery.manifest, batch_id)
            metrics = self.landed.append(to_bronze_lines(delivery.records), batch_id)
            log.info(
                "batch %d landed %d records from %d files",
                batch_id,
                metrics["row_count"],
                len(paths),
            )

    def read(self) -> DataFrame:
        return self.landed.read()


class SilverCleaning(StreamJob):
    """Appends clean lines by load date. Duplicates share a load date, so a batch scans only matching partitions."""

    def __init__(
        self, spark: SparkSession, root: str, rules: CleaningRules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, root)
        self.rules = rules
        self.silver = BatchTable(
            spark, f"{root}/silver", _SILVER_SCHEMA, by_load_date=True
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_parsed_dates(stream_df, self.rules).select(*DEDUP_KEY)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        typed_df = with_parsed_numbers(
            batch_df.distinct().select("*", _digest(*DEDUP_KEY))
        )
        with cached(
            filter_without_pushdown(typed_df, outcome(self.rules) == "kept")
        ) as valid_df:
            seen_df = self.silver.read(
                before_batch=batch_id, load_dates=collect_load_dates(valid_df)
            ).select("digest")
            # Semi-join first so a small batch can be broadcast and the existing digests are not shuffled.
            duplicates_df = seen_df.join(
                valid_df.select("digest"), "digest", "left_semi"
            )
            metrics = self.silver.append(
                valid_df.join(duplicates_df, "digest", "left_anti"), batch_id
            )
        log.info("batch %d added %d clean lines", batch_id, metrics["row_count"])

    def read(self) -> DataFrame:
        return self.silver.read().drop("digest")


def _digest(*columns: Column | str) -> Column:
    """Hash the columns with SHA-256. JSON encoding distinguishes nulls, empty strings and field boundaries."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("digest")
