"""Audits of the lines dropped during cleaning and their monetary value."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.config import CleaningRules
from tallyhouse.functions.money import line_total, sum_where
from tallyhouse.model import FIELDS
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.plans.cleaning import (
    DEFAULT_RULES,
    deduplicate_and_classify,
    get_dedup_columns,
    is_dedup_candidate,
    outcome,
    with_parsed_numbers,
    with_parsed_dates,
)
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_files import get_extra_columns
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates

log = logging.getLogger(__name__)

_TYPED_FIELDS = ("quantity", "invoice_date", "price")


def dropped_lines(bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return each line that cleaning drops, with its raw values, failed ``rule`` and, for duplicates, the original's id."""
    dedup_columns = get_dedup_columns(bronze)
    hashed = with_parsed_dates(
        bronze.withColumn("raw", F.struct(*_TYPED_FIELDS)), rules
    ).withColumn("hash", F.xxhash64(*dedup_columns))
    # Use hashes to find duplicate candidates; only lines that share a hash need a field-by-field comparison.
    duplicate_hashes = scratch.stage(
        hashed.groupBy("hash").count().filter(F.col("count") > 1), "shared-hashes"
    )
    parsed = with_parsed_numbers(
        look_up(hashed, Lookup(duplicate_hashes, ["hash"], row_count="count"))
    )
    candidates = filter_without_pushdown(
        parsed, F.col("count").isNotNull() | (outcome(rules) != "kept")
    )
    raw_numbers = {name: F.col("raw")[name] for name in ("quantity", "price")}
    candidates = scratch.stage(candidates.withColumns(raw_numbers), "suspect-lines")

    duplicate_groups = deduplicate_with_counts(
        candidates, dedup_columns, "line_id"
    ).filter(F.col("copies") > 1)
    originals = scratch.stage(
        duplicate_groups.withColumnRenamed("line_id", "first_line_id"), "first-copies"
    )
    typed = with_parsed_numbers(
        look_up(
            candidates,
            Lookup(originals, dedup_columns, match_nulls=True, row_count="copies"),
        )
    )

    is_duplicate = is_dedup_candidate(rules) & (
        F.col("line_id") > F.col("first_line_id")
    )
    classified = typed.select(
        "line_id",
        "load_date",
        F.when(is_duplicate, "duplicate").otherwise(outcome(rules)).alias("rule"),
        F.when(is_duplicate, F.col("first_line_id")).alias("duplicate_of"),
        *(
            F.col("raw")[name].alias(name) if name in _TYPED_FIELDS else name
            for name in FIELDS
        ),
        *get_extra_columns(bronze),
    )
    return filter_without_pushdown(classified, F.col("rule") != "kept")


@scratch.scope()
def log_dropped_lines(
    bronze: DataFrame, target: SnapshotTable, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Write :func:`dropped_lines` partitioned by load date. A load that no longer drops any lines gets an empty log."""
    result = target.write_clustered(
        dropped_lines(bronze, rules), collect_load_dates(bronze)
    )
    log.info("logged %d dropped lines in %s", result.row_count, target.root)
    return result.rows


def reconcile_value(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return line counts and positive and negative value by load and outcome. Counts sum to the bronze row count."""
    original = F.struct(F.col("outcome"), F.lit(1).cast("bigint").alias("lines"))
    duplicate_outcome = F.when(is_dedup_candidate(rules), "duplicate").otherwise(
        F.col("outcome")
    )
    duplicates = F.struct(
        duplicate_outcome.alias("outcome"), (F.col("copies") - 1).alias("lines")
    )
    exploded_outcomes = F.inline(F.array(original, duplicates))
    outcome_counts = deduplicate_and_classify(bronze, rules).select(
        "load_date", line_total().alias("value"), exploded_outcomes
    )

    value, line_count = F.col("value"), F.col("lines")
    return (
        outcome_counts.filter(line_count > 0)
        .groupBy("load_date", "outcome")
        .agg(
            F.sum(line_count).alias("line_count"),
            sum_where(value.isNotNull(), line_count).alias("valued_lines"),
            sum_where(value > 0, value * line_count).alias("positive_value"),
            sum_where(value < 0, value * line_count).alias("negative_value"),
        )
    )
