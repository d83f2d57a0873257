"""Level-wise mining of frequent itemsets of any size, extended by one item per pass.

MLlib's FP-growth builds each item's entire conditional tree in a single task's memory. Here the projected
baskets are stored as rows: a ``prefix`` contained in the basket, a ``tail`` of later items that may extend it,
and a ``weight`` counting baskets with the same projection. Rows can spill to disk, be distributed across
tasks, and be partially aggregated before a shuffle.

Arrays contain only frequent items. With a relative minimum support of ``s``, there are at most
``mean basket size / s`` such items, regardless of the size of the dataset or of any single basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.cooccurrence import Baskets, frequent_pairs
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import scratch


def frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each sorted set of two or more ``items`` with a ``baskets`` count of at least ``min_support``."""
    pairs = scratch.stage(frequent_pairs(baskets, min_support), "frequent-pairs")
    adjacency = pairs.groupBy(F.col("item_a").alias("item")).agg(
        F.collect_list("item_b").alias("partners")
    )
    adjacency = scratch.stage(adjacency, "partners")
    itemsets = [pairs.select(F.array("item_a", "item_b").alias("items"), "baskets")]

    # Invariant: in each `frontier` row, the prefix plus any single tail item is a frequent itemset.
    frontier = scratch.stage(
        _expand_frontier(_initial_frontier(baskets, pairs), adjacency), "projections"
    )
    while True:
        candidates = scratch.stage(_expand_frontier(frontier, adjacency), "projections")
        max_fanout = F.max(F.size("extensions"))
        level = scratch.stage_with_metrics(
            _frequent_extensions(candidates, min_support), "itemsets", widest=max_fanout
        )
        extensions = level.rows.select("prefix", F.inline("extensions"))
        itemsets.append(
            extensions.select(
                F.array_append("prefix", F.col("item")).alias("items"), "baskets"
            )
        )
        if (level.measures["widest"] or 0) < 2:
            return union_all(itemsets)
        extendable = look_up(candidates, Lookup(level.rows, ["prefix"], "inner"))
        frontier = extendable.select(
            "prefix",
            F.array_intersect("tail", "extensions.item").alias("tail"),
            "weight",
        )


def _initial_frontier(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return one row per basket, with an empty prefix and a tail of its items that appear in a frequent pair."""
    paired_items = pairs.select(
        F.explode(F.array("item_a", "item_b")).alias("item")
    ).distinct()
    members = look_up(baskets.members, Lookup(paired_items, ["item"], "inner"))
    tails = members.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("tail")
    )
    return tails.select(
        F.slice("tail", 1, 0).alias("prefix"), "tail", F.lit(1).alias("weight")
    )


def _expand_frontier(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item, keeping only the later items that form a frequent pair with it."""
    exploded = frontier.filter(F.size("tail") > 1).withColumn("item", F.explode("tail"))
    projections = look_up(exploded, Lookup(adjacency, ["item"], "inner")).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.array_intersect("tail", "partners").alias("tail"),
        "weight",
    )
    return (
        projections.filter(F.size("tail") > 0)
        .groupBy("prefix", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _frequent_extensions(candidates: DataFrame, min_support: int) -> DataFrame:
    """Return each prefix with the tail items that extend it to a frequent itemset."""
    grouped = candidates.select(
        "prefix", F.explode("tail").alias("item"), "weight"
    ).groupBy("prefix", "item")
    frequent = grouped.agg(F.sum("weight").alias("baskets")).filter(
        F.col("baskets") >= min_support
    )
    return frequent.groupBy("prefix").agg(
        F.collect_list(F.struct("item", "baskets")).alias("extensions")
    )
