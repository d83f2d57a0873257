"""Bronze layer: ingest delivered CSV files as string-typed snapshots that record the source order."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.functions.csv_text import is_null_token
from tallyhouse.model import FIELDS, HEADER_TO_COLUMN, LINE_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import (
    INVALID_STATUSES,
    Delivery,
    get_extra_columns,
    with_fields,
)
from tallyhouse.sources.parquet import WriteResult
from tallyhouse.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_MANIFEST_COLUMNS = (
    "file_id",
    "load_date",
    "file_name",
    "status",
    "data_records",
    "short_records",
)
_POSITIONS_PER_FILE = 10**15
_FILES_PER_LOAD = 10**10


def to_bronze_lines(records_df: DataFrame) -> DataFrame:
    """Extract the eight standard fields from each record. Null tokens become null; nothing is trimmed or cast.

    Null extra columns are omitted from ``extra``, making them equivalent to columns missing from the file.
    """
    lines_df = with_fields(records_df, HEADER_TO_COLUMN)
    normalized = {
        name: F.when(~is_null_token(F.col(name)), F.col(name)) for name in FIELDS
    }
    normalized |= {
        name: F.filter(name, lambda column: ~is_null_token(column["value"]))
        for name in get_extra_columns(lines_df)
    }
    return lines_df.withColumns(normalized)


@scratch.scope()
def land(
    delivery: Delivery,
    bronze: SnapshotTable,
    file_log: SnapshotTable,
    fail_on_unsound: bool = False,
) -> WriteResult:
    """Write a bronze snapshot for each load date that has records, and log every file's status.

    An invalid file is rejected entirely. With ``fail_on_unsound``, it fails the run before any bronze data is written.

    A date's file log always matches its bronze snapshot. If a delivery ingests nothing for a date that already has
    a snapshot, both are left unchanged and the files go to the rejected file log (:func:`open_rejected_file_log`).
    """
    status = F.col("status")
    load_date = F.col("load_date")
    rejection_aggs = {
        reason: F.count_if(status == reason) for reason in INVALID_STATUSES
    }
    date_aggs = {
        "delivered": F.collect_set(load_date),
        "filled": F.collect_set(F.when(status == "ok", load_date)),
    }
    files_df = delivery.manifest.select(*_MANIFEST_COLUMNS)
    manifest = scratch.stage_with_metrics(
        files_df,
        "manifest",
        largest=F.max("data_records"),
        **rejection_aggs,
        **date_aggs,
    )
    metrics = manifest.measures

    def write_logs(replaced_dates: Collection[date]) -> None:
        rejected_dates = sorted(
            set(metrics["delivered"])
            .difference(replaced_dates)
            .intersection(bronze.load_dates())
        )
        file_log.write(manifest.rows.filter(~load_date.isin(rejected_dates)))
        if rejected_dates:
            log.warning(
                "nothing lands for %s; the earlier snapshot stays",
                ", ".join(map(str, rejected_dates)),
            )
            open_rejected_file_log(file_log).write(
                manifest.rows.filter(load_date.isin(rejected_dates))
            )

    if rejection_counts := {
        reason: metrics[reason] for reason in rejection_aggs if metrics[reason]
    }:
        message = f"refused {sum(rejection_counts.values())} of {manifest.row_count} files {rejection_counts}; see {file_log.root}"
        if fail_on_unsound:
            write_logs(replaced_dates=())
            raise DataQualityError(message)
        log.warning(message)

    lines_df = to_bronze_lines(delivery.balanced_records(metrics["largest"]))
    lines_df = lines_df.select(
        "file_id", "record_no", "load_date", *FIELDS, *get_extra_columns(lines_df)
    )
    write_result, _ = run_concurrently(
        bronze.spark,
        lambda: bronze.write(lines_df),
        lambda: write_logs(metrics["filled"]),
    )
    log.info("landed %d records in %s", write_result.row_count, bronze.root)
    return write_result


def open_rejected_file_log(file_log: SnapshotTable) -> SnapshotTable:
    """Return the table listing, per load date, the files of the latest delivery that did not replace its snapshot."""
    return SnapshotTable(file_log.spark, f"{file_log.root}_declined")


def with_line_ids(bronze_df: DataFrame, file_ids_per_load: bool = False) -> DataFrame:
    """Encode ``file_id`` and ``record_no`` as one ``line_id`` that sorts in source order, without a shuffle.

    Set ``file_ids_per_load`` when file IDs restart with each load, to prefix the ID with the load date.
    """
    file_id = F.col("file_id")
    if file_ids_per_load:
        file_id += F.unix_date("load_date").cast("bigint") * _FILES_PER_LOAD
    line_id = file_id.cast("decimal(19,0)") * _POSITIONS_PER_FILE + F.col("record_no")
    return bronze_df.withColumn("line_id", line_id).select(
        *LINE_COLUMNS, *get_extra_columns(bronze_df)
    )


def decode_line_id() -> list[Column]:
    """Decode ``line_id`` into ``file_id`` and ``record_no``. Assumes files are numbered globally across loads."""
    record_no = F.pmod("line_id", _POSITIONS_PER_FILE)
    file_id = F.call_function(
        "div", F.col("line_id") - record_no, F.lit(_POSITIONS_PER_FILE)
    )
    return [file_id.alias("file_id"), record_no.cast("bigint").alias("record_no")]
