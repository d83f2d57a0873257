"""Duplicate audits for bronze: repeated invoice numbers, and duplicate lines within and across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import FIELDS
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.filters import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.plans.cleaning import DEDUP_KEY, is_dedup_candidate, with_parsed_dates
from tallyhouse.sources import scratch


def find_repeated_invoices(bronze: DataFrame) -> DataFrame:
    """Find invoice numbers with multiple dated lines in a load, flagging customer, country or timestamp conflicts."""
    consistency_columns = {
        "customers": "customer_id",
        "countries": "country",
        "sale_times": "invoice_date",
    }
    dated_lines = filter_without_pushdown(
        with_parsed_dates(bronze), F.col("invoice_date").isNotNull()
    )
    variants = deduplicate_with_counts(
        dated_lines, ["load_date", "invoice", *consistency_columns.values()], "line_id"
    )
    invoices = variants.groupBy("load_date", "invoice").agg(
        F.min("line_id").alias("first_line_id"),
        F.sum("copies").alias("line_count"),
        # Wrap each column in a struct, which is never null, so that null counts as a distinct value.
        *(
            F.count_distinct(F.struct(column)).alias(name)
            for name, column in consistency_columns.items()
        ),
    )
    is_conflicting = (F.greatest(*consistency_columns) > 1).alias("is_conflicting")
    repeated = invoices.filter(F.col("line_count") > 1)
    return repeated.select(
        "first_line_id",
        "load_date",
        "invoice",
        "line_count",
        *consistency_columns,
        is_conflicting,
    )


def find_duplicate_groups(bronze: DataFrame) -> DataFrame:
    """Find duplicate groups within each load, with the retained line and the number of distinct raw date strings."""
    lines = filter_without_pushdown(
        with_parsed_dates(bronze.withColumn("spelling", F.col("invoice_date"))),
        is_dedup_candidate(),
    )
    groups = lines.groupBy(*DEDUP_KEY).agg(
        F.min("line_id").alias("kept_line_id"),
        F.max("line_id").alias("last_line_id"),
        F.count("*").alias("copies"),
        F.count_distinct("spelling").alias("date_spellings"),
    )
    duplicate_groups = groups.filter(F.col("copies") > 1)
    return duplicate_groups.select(
        "kept_line_id",
        "last_line_id",
        "load_date",
        "invoice",
        "copies",
        "date_spellings",
    )


def find_cross_load_duplicates(bronze: DataFrame) -> DataFrame:
    """Find lines already present in an earlier load, with the first occurrence of each."""
    hashed = filter_without_pushdown(
        with_parsed_dates(bronze), is_dedup_candidate()
    ).withColumn("hash", F.xxhash64(*FIELDS))
    # Prefilter to hashes that appear in multiple loads, so only those lines are compared field by field.
    spans_loads = (F.min("load_date") < F.max("load_date")).alias("spans_loads")
    shared_hashes = (
        hashed.groupBy("hash")
        .agg(F.count("*").alias("count"), spans_loads)
        .filter("spans_loads")
    )
    candidates = look_up(
        hashed,
        Lookup(
            scratch.stage(shared_hashes, "shared-hashes"),
            ["hash"],
            "inner",
            row_count="count",
        ),
    )
    lines = scratch.stage(candidates, "suspect-lines")
    groups = lines.groupBy(*FIELDS).agg(
        F.min(F.struct("load_date", "line_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    duplicate_groups = scratch.stage(
        groups.filter(F.col("copies") > 1), "repeated-lines"
    )
    matched = look_up(
        lines,
        Lookup(duplicate_groups, FIELDS, "inner", match_nulls=True, row_count="copies"),
    )
    return matched.filter(F.col("load_date") > F.col("first.load_date")).select(
        "line_id",
        "load_date",
        "invoice",
        F.col("first.load_date").alias("first_load_date"),
        F.col("first.line_id").alias("first_line_id"),
    )
