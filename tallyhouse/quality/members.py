"""Audits of issues hidden by exact key matching and first-record-wins deduplication, within and across builds."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import revenue
from tallyhouse.model import CUSTOMER, PRODUCT
from tallyhouse.operators.dedup import deduplicate_with_counts
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.reshape import stack_variants, union_all
from tallyhouse.quality.keys import unpivot_natural_keys
from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch
from tallyhouse.sources.snapshots import collect_load_dates


def find_attribute_conflicts(lines: DataFrame) -> DataFrame:
    """Find conflicting customer countries and product descriptions, with the first and most frequent value of each."""
    variants = {
        attribute: {
            "natural_key": F.col(dimension.source_column),
            "value": F.col(attribute),
        }
        for dimension, attribute in ((CUSTOMER, "country"), (PRODUCT, "description"))
    }
    value_counts = deduplicate_with_counts(
        stack_variants(lines, "attribute", variants),
        ["attribute", "natural_key", "value"],
        "line_id",
    )
    members = value_counts.groupBy("attribute", "natural_key").agg(
        F.min("line_id").alias("first_line_id"),
        F.min_by("value", "line_id").alias("first_value"),
        F.min_by("value", F.struct(-F.col("copies"), "line_id")).alias(
            "commonest_value"
        ),
        F.count("*").alias("distinct_values"),
        F.sum("copies").alias("line_count"),
        (F.sum("copies") - F.min_by("copies", "line_id")).alias("differing_lines"),
    )
    leading_columns = ("attribute", "first_line_id", "natural_key")
    return members.filter(F.col("distinct_values") > 1).select(
        *leading_columns, *members.drop(*leading_columns).columns
    )


def find_key_variants(lines: DataFrame) -> DataFrame:
    """Find natural keys that differ from a more frequent key only by padding, case or a spreadsheet's trailing '.0'.

    Each variant becomes a separate dimension member, so its lines and revenue are not attributed to ``usual_key``.
    """
    key_totals = (
        unpivot_natural_keys(lines)
        .groupBy("dimension", "natural_key")
        .agg(F.count("*").alias("line_count"), revenue().alias("revenue"))
        .withColumn(
            "plain_key", F.regexp_replace(F.upper(F.trim("natural_key")), r"\.0\z", "")
        )
    )
    key_totals = scratch.stage(key_totals, "key-spellings")
    canonical_keys = key_totals.groupBy("dimension", "plain_key").agg(
        F.min_by("natural_key", F.struct(-F.col("line_count"), "natural_key")).alias(
            "usual_key"
        )
    )
    joined = look_up(
        key_totals, Lookup(canonical_keys, ["dimension", "plain_key"], "inner")
    )
    variants = joined.filter(F.col("natural_key") != F.col("usual_key"))
    return variants.select(
        "dimension", "natural_key", "usual_key", "line_count", "revenue"
    )


def compute_member_drift(lines: DataFrame) -> DataFrame:
    """Compare each dimension rebuilt from a single load with the same dimension rebuilt from the previous load."""
    members = union_all(
        dimension.first_seen(lines, "load_date")
        .withColumnRenamed(dimension.natural_key, "natural_key")
        .withColumn("dimension", F.lit(dimension.name))
        for dimension in (CUSTOMER, PRODUCT)
    )
    numbered = add_row_numbers(
        members, "number", ["line_id"], within=["load_date", "dimension"]
    )
    load_date_pairs = list(pairwise([None, *collect_load_dates(lines)]))
    loads = create_small_df(
        lines.sparkSession, load_date_pairs, "previous_load date, load_date date"
    )

    state = F.struct(
        "load_date",
        "number",
        F.struct(*CUSTOMER.attributes, *PRODUCT.attributes).alias("attributes"),
    )
    member_window = Window.partitionBy("dimension", "natural_key").orderBy("load_date")
    with_previous_state = look_up(
        numbered, Lookup(loads, ["load_date"], "inner")
    ).withColumns({"now": state, "before": F.lag(state).over(member_window)})
    in_previous_load = F.col("before.load_date") == F.col("previous_load")
    counts = with_previous_state.groupBy("load_date", "dimension").agg(
        F.count("*").alias("members"),
        F.count_if(in_previous_load).alias("stayed"),
        F.count_if(
            in_previous_load
            & ~F.col("now.attributes").eqNullSafe(F.col("before.attributes"))
        ).alias("changed"),
        F.count_if(
            in_previous_load & (F.col("now.number") != F.col("before.number"))
        ).alias("renumbered"),
    )
    previous_member_count = F.lag("members", default=0).over(
        Window.partitionBy("dimension").orderBy("load_date")
    )
    return counts.select(
        "load_date",
        "dimension",
        "members",
        (F.col("members") - F.col("stayed")).alias("added"),
        (previous_member_count - F.col("stayed")).alias("dropped"),
        "changed",
        "renumbered",
    )
