"""Pipeline stages, driven by a :class:`~tallyhouse.config.Config`.

Stages communicate only through stored tables, so each can run independently. None uses the system clock:
the load date is always passed as an argument or read from the source data.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import Config
from tallyhouse.errors import ConfigError, MissingDataError
from tallyhouse.model import HEADER_TO_COLUMN, StarSchema
from tallyhouse.plans import cleaning, landing
from tallyhouse.plans.backfill import Backfill
from tallyhouse.plans.replay import QuarantineReplay
from tallyhouse.plans.warehouse import RefreshResult, Warehouse
from tallyhouse.quality.losses import log_dropped_lines
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_blocks import open_blocks
from tallyhouse.sources.csv_files import Delivery, open_files
from tallyhouse.sources.csv_folder import open_folder
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


@contextmanager
def _stage_scope(name: str) -> Iterator[None]:
    log.info("stage %s started", name)
    try:
        with scratch.scope():
            yield
    except Exception:
        log.error("stage %s failed", name)
        raise


@_stage_scope("land")
def land(
    spark: SparkSession, config: Config, load_date: date | None = None
) -> list[date]:
    """Land the source in bronze and return the load dates that received records.

    CSV sources require a ``load_date``. Table sources have their own load dates, and ``load_date`` filters to one.
    """
    landed = landing.land(
        _open_source(spark, config, load_date),
        SnapshotTable(spark, config.paths.bronze),
        SnapshotTable(spark, f"{config.paths.logs}/files"),
        fail_on_unsound=config.source.unsound_files == "fail",
    )
    return landed.measures["load_dates"]


@_stage_scope("clean")
def clean(
    spark: SparkSession, config: Config, load_dates: Collection[date] | None = None
) -> cleaning.CleaningResult:
    """Clean the bronze snapshots for ``load_dates`` (default: all) and write them to silver."""
    selected_dates = (
        SnapshotTable(spark, config.paths.bronze).load_dates()
        if load_dates is None
        else load_dates
    )
    lines = _read_bronze_lines(spark, config, selected_dates)
    return cleaning.clean_snapshots(
        lines,
        SnapshotTable(spark, config.paths.silver),
        selected_dates,
        config.cleaning,
    )


@_stage_scope("backfill")
def backfill(spark: SparkSession, config: Config) -> list[date]:
    """Like :func:`clean`, but skip load dates completed by an earlier backfill. Returns the dates processed."""
    job = Backfill(
        SnapshotTable(spark, config.paths.silver),
        f"{config.paths.logs}/backfill",
        config.cleaning,
    )
    return job.run(_read_bronze_lines(spark, config))


@_stage_scope("log-dropped")
def log_dropped(
    spark: SparkSession, config: Config, load_dates: Collection[date] | None = None
) -> DataFrame:
    """Write the raw lines that cleaning drops for ``load_dates`` (default: all) under the logs path."""
    lines = _read_bronze_lines(spark, config, load_dates)
    return log_dropped_lines(
        lines,
        SnapshotTable(spark, f"{config.paths.logs}/dropped_lines"),
        config.cleaning,
    )


@_stage_scope("replay")
def replay(spark: SparkSession, config: Config) -> DataFrame:
    """Restore lines logged by :func:`log_dropped` to silver if they are valid under lenient date parsing."""
    log_tables = (
        SnapshotTable(spark, f"{config.paths.logs}/{name}")
        for name in ("dropped_lines", "replayed_lines")
    )
    job = QuarantineReplay(SnapshotTable(spark, config.paths.silver), *log_tables)
    job.run(_read_bronze_lines(spark, config))
    return job.outcomes()


@_stage_scope("create-tables")
def create_tables(spark: SparkSession, config: Config) -> bool:
    """Create the declared tables that do not exist yet."""
    return open_warehouse(spark, config).create_tables()


@_stage_scope("load")
def load(
    spark: SparkSession, config: Config, load_dates: Collection[date] | None = None
) -> RefreshResult:
    """Rebuild the warehouse from the silver snapshots for ``load_dates`` (default: all)."""
    return open_warehouse(spark, config).refresh(
        SnapshotTable(spark, config.paths.silver).read(load_dates)
    )


def run(
    spark: SparkSession,
    config: Config,
    load_date: date | None = None,
    landed_only: bool = False,
) -> StarSchema:
    """Run the land, clean, create-tables and load stages in order, raising on the first failure.

    The warehouse is rebuilt from all of silver, or only from this run's load dates if ``landed_only`` is set. If no
    records are landed, the warehouse is unchanged; this is an error only if a ``load_date`` was requested.
    """
    landed_dates = land(spark, config, load_date)
    if not landed_dates:
        if load_date:
            raise MissingDataError(f"no sound file has records for {load_date}")
        log.warning("no delivered file has records; there is nothing to load")
        create_tables(spark, config)
        return open_warehouse(spark, config).read()
    clean(spark, config, landed_dates)
    create_tables(spark, config)
    return load(spark, config, landed_dates if landed_only else None).star


def open_warehouse(spark: SparkSession, config: Config) -> Warehouse:
    """Return the warehouse defined by ``config``."""
    return Warehouse(spark, config.paths.warehouse, config.tables, config.calendar)


def _read_bronze_lines(
    spark: SparkSession, config: Config, load_dates: Collection[date] | None = None
) -> DataFrame:
    bronze = SnapshotTable(spark, config.paths.bronze).read(
        load_dates, config.source.extra_columns == "keep"
    )
    return landing.with_line_ids(
        bronze, file_ids_per_load=config.source.format == "csv"
    )


def _open_source(
    spark: SparkSession, config: Config, load_date: date | None
) -> Delivery:
    source = config.source
    keep_extra_columns = config.source.extra_columns == "keep"

    def read_source_table(name: str) -> DataFrame:
        df = read_table(spark, config.paths.source, SCHEMAS[name])
        return df.filter(F.col("load_date") == load_date) if load_date else df

    if source.format == "file_table":
        return open_files(
            read_source_table("invoice_files"),
            HEADER_TO_COLUMN,
            source.encoding,
            keep_extra_columns,
        )
    if source.format == "block_table":
        return open_blocks(
            read_source_table("file_blocks"), HEADER_TO_COLUMN, keep_extra_columns
        )
    if load_date is None:
        raise ConfigError("landing CSV files needs a load date")
    return open_folder(
        spark,
        config.paths.source,
        load_date,
        HEADER_TO_COLUMN,
        source.encoding,
        extra_columns=keep_extra_columns,
    )
