"""Silver layer: typed, deduplicated lines.

The rules apply in this order, each to the rows that passed the previous ones:

1. ``bad_date``: the date cannot be parsed.
2. ``missing_invoice``: the invoice number is null or empty.
3. ``duplicate``: an earlier line in the same load matches on all fields.
4. ``invalid_measure``: quantity or price is not a positive number.

Deduplication runs after dates are parsed but before numbers are, so two formats of the same timestamp
count as duplicates while the prices '4.0' and '4.00' do not.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.errors import MissingDataError
from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.free_form_dates import parse_free_form
from tallyhouse.functions.money import sum_where
from tallyhouse.functions.numbers import parse_number
from tallyhouse.model import FIELDS, LINE_COLUMNS, has_invoice
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.session import cached
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import get_extra_columns
from tallyhouse.sources.parquet import write_folder
from tallyhouse.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

DEDUP_KEY = ("load_date", *FIELDS)
DEFAULT_RULES = CleaningRules()
LINES_PER_STEP = 2_000_000
_LINES_PER_WRITER = 100_000
_INVOICE_BUCKETS = 256
_MAX_SCANS = 3


@dataclass(frozen=True)
class CleaningResult:
    """The silver lines written by a cleaning run, and one :func:`quality_report` row per load date."""

    lines: DataFrame
    report: list[Row]


class LoadDatesWithCounts(list[date]):
    """Load dates with their precomputed :func:`compute_load_stats` rows, so cleaning does not recompute them."""

    def __init__(self, load_dates: Sequence[date], stats_df: DataFrame) -> None:
        super().__init__(load_dates)
        self.census = stats_df.filter(F.col("load_date").isin(*load_dates))


def get_dedup_columns(lines_df: DataFrame) -> list[str]:
    """Return the deduplication key: the load date, the eight standard fields and any extra columns."""
    return [*DEDUP_KEY, *get_extra_columns(lines_df)]


def with_parsed_dates(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse ``invoice_date`` as a timestamp; unparseable values become null."""
    raw_date = F.col("invoice_date")
    timestamp = (
        parse_free_form(raw_date, F.col("load_date"))
        if rules.dates == "free_form"
        else parse_timestamp(raw_date)
    )
    return bronze.withColumn("invoice_date", timestamp)


def with_parsed_numbers(lines_df: DataFrame) -> DataFrame:
    """Parse ``quantity`` and ``price`` as numbers; non-numeric values become null."""
    return lines_df.withColumns(
        {name: parse_number(F.col(name)) for name in ("quantity", "price")}
    )


def has_valid_measures() -> Column:
    """Return whether the parsed quantity and price are both positive; never null."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("price") > 0), F.lit(False))


def is_dedup_candidate(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return whether a line with a parsed date passes the rules that precede deduplication."""
    has_date = F.col("invoice_date").isNotNull()
    return has_date if rules.missing_invoice == "keep" else has_date & has_invoice()


def outcome(rules: CleaningRules = DEFAULT_RULES) -> Column:
    """Return the first row-level rule that a fully parsed line violates, or 'kept'."""
    return (
        F.when(F.col("invoice_date").isNull(), "bad_date")
        .when(~is_dedup_candidate(rules), "missing_invoice")
        .when(~has_valid_measures(), "invalid_measure")
        .otherwise("kept")
    )


def deduplicate_and_classify(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first line of each duplicate group, parsed, with its ``outcome`` and the group size in ``copies``.

    This is the only full-row shuffle in cleaning; silver and all rule counts derive from it. Input already
    partitioned by the ``within`` columns, on which duplicates must match, is not shuffled again.
    """
    deduped_df = deduplicate_with_counts(
        with_parsed_dates(bronze, rules),
        [*within, *get_dedup_columns(bronze)],
        "line_id",
    )
    return with_parsed_numbers(deduped_df).withColumn("outcome", outcome(rules))


def select_silver_lines(classified_df: DataFrame) -> DataFrame:
    """Select the valid lines and silver columns from the output of :func:`deduplicate_and_classify`."""
    return filter_without_pushdown(classified_df, F.col("outcome") == "kept").select(
        *LINE_COLUMNS, *get_extra_columns(classified_df)
    )


def clean_lines(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse, deduplicate and filter bronze lines into silver lines."""
    return select_silver_lines(deduplicate_and_classify(bronze, rules))


def quality_report(classified_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the lines each rule flags or drops per load date. Repeated invoice numbers are counted, not dropped.

    Input partitioned by the ``within`` columns is pre-aggregated without a shuffle. Those columns must not
    split an invoice within a load.
    """
    copies = F.col("copies")
    line_outcome = F.col("outcome")
    is_candidate = line_outcome.isin("invalid_measure", "kept")
    counts = {
        "input_rows": F.sum(copies),
        "bad_dates": sum_where(line_outcome == "bad_date", copies),
        "missing_invoices": sum_where(
            (line_outcome != "bad_date") & ~has_invoice(), copies
        ),
        "repeated_invoice_rows": sum_where(is_candidate, copies),
        "duplicate_rows": sum_where(is_candidate & (copies > 1), copies),
        "duplicates_removed": sum_where(is_candidate, copies - 1),
        "invalid_measures": F.count_if(line_outcome == "invalid_measure"),
        "clean_rows": F.count_if(line_outcome == "kept"),
    }
    by_invoice = classified_df.groupBy(*within, "load_date", "invoice")
    invoice_counts_df = by_invoice.agg(
        *(count.alias(name) for name, count in counts.items())
    )
    totals = {name: F.sum(name) for name in counts}
    totals["repeated_invoice_rows"] = sum_where(
        F.col("repeated_invoice_rows") > 1, F.col("repeated_invoice_rows")
    )
    return invoice_counts_df.groupBy("load_date").agg(
        *(total.alias(name) for name, total in totals.items())
    )


def compute_load_stats(bronze: DataFrame) -> DataFrame:
    """Compute size, partitioning and skew statistics per load date.

    ``lines`` is the row count, ``tasks`` the number of input partitions containing the date, and ``all_tasks``
    the highest of those partition IDs plus one. ``largest_invoice`` is an estimate: the size of the largest
    invoice hash bucket minus the average bucket size.
    """
    bucket = F.pmod(F.hash("invoice"), _INVOICE_BUCKETS)
    bucketed_df = bronze.select(
        "load_date", F.spark_partition_id().alias("task"), bucket.alias("bucket")
    )
    counts_df = bucketed_df.groupingSets(
        [["load_date", "task"], ["load_date", "bucket"]], *bucketed_df.columns
    ).count()
    bucket_size = F.when(F.col("bucket").isNotNull(), F.col("count"))
    return counts_df.groupBy("load_date").agg(
        F.sum(bucket_size).alias("lines"),
        F.count("task").alias("tasks"),
        (F.max("task") + 1).alias("all_tasks"),
        (F.max(bucket_size) - F.sum(bucket_size) / _INVOICE_BUCKETS).alias(
            "largest_invoice"
        ),
    )


@scratch.scope()
def clean_snapshots(
    bronze: DataFrame,
    silver: SnapshotTable,
    load_dates: Collection[date] | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> CleaningResult:
    """Clean the bronze lines for ``load_dates`` (all dates by default) and overwrite their silver snapshots.

    Fails before writing anything if a requested date has no bronze lines. Small loads are batched together and
    large ones run alone, so lines are shuffled once and only one batch is cached at a time.
    """
    selected_df = (
        bronze
        if load_dates is None
        else bronze.filter(F.col("load_date").isin(*load_dates))
    )
    load_stats = (
        load_dates.census
        if isinstance(load_dates, LoadDatesWithCounts)
        else compute_load_stats(selected_df)
    )
    load_stats = sorted(load_stats.collect())
    if missing_dates := sorted(
        set(load_dates or ()) - {load.load_date for load in load_stats}
    ):
        raise MissingDataError(
            f"bronze has no lines for {', '.join(map(str, missing_dates))}"
        )

    batches = _batch_loads(load_stats)
    scan_tasks = sum(max(load.tasks for load in batch) for batch in batches)
    if scan_tasks > _MAX_SCANS * max(
        (load.all_tasks for load in load_stats), default=0
    ) + len(batches):
        # Dates are interleaved across partitions. Stage by load date to avoid a full scan for every batch.
        selected_df = write_folder(
            selected_df,
            scratch.new_scratch_path(silver.spark, "bronze-by-date"),
            ["load_date"],
        ).rows

    report = [
        counts
        for batch in batches
        for counts in _clean_batch(selected_df, silver, batch, rules)
    ]
    for counts in report:
        log.info(
            "cleaned %s",
            ", ".join(f"{name}={value}" for name, value in counts.asDict().items()),
        )
    return CleaningResult(
        silver.read_as(
            clean_lines(bronze, rules).schema, [load.load_date for load in load_stats]
        ),
        report,
    )


def _clean_batch(
    bronze: DataFrame, silver: SnapshotTable, loads: Sequence[Row], rules: CleaningRules
) -> list[Row]:
    """Write the silver snapshots for ``loads`` and return their quality report.

    If every load fits in one write task, lines are partitioned by date, giving one file per date. Larger loads are
    partitioned by invoice. In both cases deduplication, the report and the write share one shuffle. If a single
    invoice would overload its task, lines are shuffled on the full deduplication key instead, which spreads them
    out and collapses large duplicate groups before the shuffle.
    """
    dates = [load.load_date for load in loads]
    line_counts = [load.lines for load in loads]
    lines_df = bronze.filter(F.col("load_date").isin(dates))
    num_partitions = math.ceil(sum(line_counts) / _LINES_PER_WRITER)
    within = []
    if max(line_counts) <= _LINES_PER_WRITER:
        lines_df = lines_df.repartition("load_date")
        num_partitions = len(dates)
    elif max(load.largest_invoice for load in loads) <= _LINES_PER_WRITER / 2:
        lines_df, num_partitions = _repartition_by_invoice(lines_df, dates, line_counts)
        within = ["_writer"]
    with cached(deduplicate_and_classify(lines_df, rules, within)) as classified_df:
        report = sorted(quality_report(classified_df, within).collect())
        silver.write(select_silver_lines(classified_df).coalesce(num_partitions), dates)
    return report


def _repartition_by_invoice(
    lines_df: DataFrame, dates: list[date], line_counts: list[int]
) -> tuple[DataFrame, int]:
    """Repartition by a new ``_writer`` column so each partition holds complete invoices from one load date.

    Returns the repartitioned DataFrame and its partition count.
    """
    partition_counts = [
        math.ceil(line_count / _LINES_PER_WRITER) for line_count in line_counts
    ]
    *offsets, num_partitions = accumulate(partition_counts, initial=0)

    def look_up_by_date(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(dates), F.lit(values))[F.col("load_date")]

    partition_id = look_up_by_date(offsets) + F.pmod(
        F.hash("invoice"), look_up_by_date(partition_counts)
    )
    return (
        lines_df.withColumn("_writer", partition_id).repartitionById(
            num_partitions, "_writer"
        ),
        num_partitions,
    )


def _batch_loads(loads: Sequence[Row]) -> list[list[Row]]:
    """Group consecutive loads into batches of at most ``LINES_PER_STEP`` lines; a larger load gets its own batch."""
    batches, remaining_capacity = [], 0
    for load in loads:
        if load.lines > remaining_capacity:
            batches.append([])
            remaining_capacity = LINES_PER_STEP
        batches[-1].append(load)
        remaining_capacity -= load.lines
    return batches
