"""Reprocess lines quarantined for bad dates with lenient parsing, and restore the valid ones to silver."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.model import LINE_COLUMNS
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.cleaning import (
    get_dedup_columns,
    is_dedup_candidate,
    outcome,
    with_parsed_numbers,
    with_parsed_dates,
)
from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import get_extra_columns
from tallyhouse.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_LENIENT_RULES = CleaningRules(dates="free_form")


class QuarantineReplay:
    """Moves lines from ``quarantine``, written by :func:`~tallyhouse.quality.losses.log_dropped_lines`, to silver.

    Replay is idempotent: a line is inserted into silver and ``history`` only if absent, and is removed from
    quarantine last. An interrupted run can therefore be retried without losing or duplicating lines.
    """

    def __init__(
        self, silver: SnapshotTable, quarantine: SnapshotTable, history: SnapshotTable
    ) -> None:
        self.silver = silver
        self.quarantine = quarantine
        self.history = history

    @scratch.scope()
    def run(self, bronze: DataFrame) -> None:
        """Reprocess every line still quarantined as 'bad_date'. ``bronze`` supplies the raw values for deduplication.

        A line that now fails a different rule stays in quarantine under that rule, with its raw values.
        """
        self.quarantine.recover()
        if not self.quarantine.load_dates():
            return
        reprocessed = _reprocess_quarantined(
            self.quarantine.read().filter(F.col("rule") == "bad_date"), bronze
        )
        is_restored = F.col("outcome") == "restored"
        metrics = {
            "dates": F.collect_set("load_date"),
            "restored": F.count_if(is_restored),
        }
        staged = scratch.stage_with_metrics(reprocessed, "settled", **metrics)
        if not staged.row_count:
            return
        lines = staged.rows
        load_dates = staged.measures["dates"]
        self.silver.add_missing(
            lines.filter(is_restored).select(*LINE_COLUMNS, *get_extra_columns(lines)),
            "line_id",
        )
        invoice_time = F.col("invoice_date").alias("invoice_time")
        self.history.add_missing(
            lines.select("line_id", "load_date", invoice_time, "outcome"), "line_id"
        )

        quarantined = self.quarantine.read(load_dates)
        updated = quarantined.join(
            lines.select("line_id", "outcome", "original"), "line_id", "left"
        ).withColumns(
            {
                "rule": F.coalesce("outcome", "rule"),
                "duplicate_of": F.coalesce("original", "duplicate_of"),
            }
        )
        self.quarantine.rewrite(
            updated.filter(F.col("rule") != "restored").select(*quarantined.columns),
            load_dates,
        )
        log.info(
            "read the dates of %d lines and restored %d of them",
            staged.row_count,
            staged.measures["restored"],
        )

    def outcomes(self) -> DataFrame:
        """Return every line ever quarantined for a bad date, with its ``invoice_time`` and ``outcome``."""
        unparsed = _read_or_empty(self.quarantine, "rule string").filter(
            F.col("rule") == "bad_date"
        )
        replayed = _read_or_empty(
            self.history, "invoice_time timestamp_ntz, outcome string"
        )
        return union_all([replayed, unparsed.withColumnRenamed("rule", "outcome")])


def _read_or_empty(table: SnapshotTable, columns_ddl: str) -> DataFrame:
    empty_df = create_small_df(
        table.spark, [], f"line_id bigint, load_date date, {columns_ddl}"
    )
    return table.read().select(*empty_df.columns) if table.load_dates() else empty_df


def _reprocess_quarantined(quarantined: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return typed lines whose dates now parse, with their ``outcome`` and, for duplicates, the ``original`` id."""
    dedup_columns = get_dedup_columns(quarantined)
    parsed = with_parsed_dates(quarantined, _LENIENT_RULES).select(
        "line_id", *dedup_columns
    )
    parsed = scratch.stage(
        filter_without_pushdown(parsed, F.col("invoice_date").isNotNull()), "redated"
    )

    # When deduplicating, a line that passed strict parsing takes precedence over replayed lines, regardless of position.
    invoice_lookup = Lookup(
        parsed.select("load_date", "invoice").distinct(),
        ["load_date", "invoice"],
        "inner",
    )
    candidates = with_parsed_dates(look_up(bronze, invoice_lookup)).select(
        "line_id", *dedup_columns, F.lit(False).alias("is_replayed")
    )
    first_line_id = F.coalesce(
        F.min(F.when(~F.col("is_replayed"), F.col("line_id"))), F.min("line_id")
    ).alias("first")
    lines = candidates.unionByName(parsed.withColumn("is_replayed", F.lit(True)))
    groups = lines.groupBy(*dedup_columns).agg(
        first_line_id, F.count_if("is_replayed").alias("copies")
    )
    originals = scratch.stage(groups.filter(F.col("copies") > 0), "first-copies")
    typed = with_parsed_numbers(
        look_up(
            parsed,
            Lookup(
                originals, dedup_columns, "inner", match_nulls=True, row_count="copies"
            ),
        )
    )

    is_duplicate = is_dedup_candidate(_LENIENT_RULES) & (
        F.col("line_id") != F.col("first")
    )
    replay_outcome = (
        F.when(is_duplicate, "duplicate")
        .when(outcome(_LENIENT_RULES) == "kept", "restored")
        .otherwise(outcome(_LENIENT_RULES))
    )
    return typed.withColumns(
        {"outcome": replay_outcome, "original": F.when(is_duplicate, F.col("first"))}
    )
