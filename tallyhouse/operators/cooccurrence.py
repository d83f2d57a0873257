"""Exact co-occurrence counts for item pairs in baskets of any size.

A regular basket has at most ``block_size`` items, so enumerating its pairs has a bounded cost per item.
Wide baskets are pruned first. To reach a support of ``t``, a pair must also co-occur outside the ``t - 1``
widest baskets of either item, so those are deferred and only probed for pairs found elsewhere. This is
the prefix filter of Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data
Cleaning" (2006). The remaining items of wide baskets are split into blocks distributed across the cluster.

Pairs far outnumber the input rows, so the number of partitions scales with the number of pairs.
Pairs from regular baskets are partitioned by their first item, so most infrequent pairs are pruned locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import get_top_n
from tallyhouse.operators.reshape import union_all
from tallyhouse.session import run_concurrently, get_shuffle_partitions
from tallyhouse.sources import scratch
from tallyhouse.sources.parquet import observe

BLOCK_SIZE = 256
_PAIRS_PER_TASK = 1_000_000
_PAIR_COLUMNS = ("item_a", "item_b")


@dataclass(frozen=True)
class Baskets:
    """Staged baskets and the counts shared by all basket analyses.

    Attributes:
        members: the distinct (``basket``, ``item``) rows.
        supports: each ``item`` with the number of ``baskets`` that contain it.
        count: the number of baskets.
        wide: each ``basket`` with more than ``block_size`` items and its ``size``, or None if there are none.
        block_size: the size limit for regular baskets and the target block size for wide ones.
        ordinary_pairs: the total number of item pairs in regular (non-wide) baskets.
    """

    members: DataFrame
    supports: DataFrame
    count: int
    wide: DataFrame | None
    block_size: int
    ordinary_pairs: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        basket_col: str,
        item_col: str,
        block_size: int = BLOCK_SIZE,
    ) -> Baskets:
        """Group the items in ``rows`` by ``basket_col``, dropping duplicates and nulls."""
        renamed = rows.select(
            F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
        )
        members = scratch.stage(renamed.dropna().distinct(), "basket-members")
        size = F.col("size")
        pair_count = F.sum(F.when(size <= block_size, size * (size - 1) / 2))
        sizes, observation = observe(
            members.groupBy("basket").agg(F.count("*").alias("size")),
            {"pairs": pair_count},
        )
        wide, supports = run_concurrently(
            rows.sparkSession,
            lambda: scratch.stage_with_metrics(
                sizes.filter(size > block_size), "wide-baskets"
            ),
            lambda: scratch.stage(
                members.groupBy("item").agg(F.count("*").alias("baskets")),
                "item-supports",
            ),
        )
        count = observation.get["row_count"]
        regular_pair_count = int(observation.get["pairs"] or 0)
        return cls(
            members,
            supports,
            count,
            wide.rows if wide.row_count else None,
            block_size,
            regular_pair_count,
        )


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return each pair ``item_a < item_b`` found in at least ``min_support`` baskets, with its ``baskets`` count."""
    frequent_items = baskets.supports.filter(F.col("baskets") >= min_support)
    members = look_up(
        baskets.members, Lookup(frequent_items, ["item"], "inner", row_count="baskets")
    )
    if baskets.wide is None:
        pair_counts = _sum_pair_counts(
            _count_regular_basket_pairs(members, baskets, F.lit(min_support))
        )
    else:
        pair_counts = _count_with_wide_baskets(members, baskets, min_support)
    return pair_counts.filter(F.col("baskets") >= min_support)


def with_supports(pairs: DataFrame, baskets: Baskets) -> DataFrame:
    """Add the support counts of each pair's items as ``baskets_a`` and ``baskets_b``."""
    return look_up(
        scratch.stage(pairs, "frequent-pairs"),
        Lookup(baskets.supports.toDF("item_a", "baskets_a"), ["item_a"], "inner"),
        Lookup(baskets.supports.toDF("item_b", "baskets_b"), ["item_b"], "inner"),
    )


def _count_regular_basket_pairs(
    members: DataFrame, baskets: Baskets, min_count: Column
) -> DataFrame:
    """Return partial ``baskets`` counts per pair, pruning pairs below their first item's ``min_count``.

    A hot item's baskets are salted across shards. No shard sees the full count, so those pairs are not pruned.
    """
    num_shards = F.ceil(F.col("baskets") * baskets.block_size / _PAIRS_PER_TASK)
    shard = F.pmod(F.xxhash64("basket"), num_shards).alias("shard")
    entry = F.struct(
        "item", shard, F.when(num_shards > 1, 1).otherwise(min_count).alias("needed")
    )
    grouped = members.groupBy("basket").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    exploded = grouped.select(
        F.col("entries.item").alias("items"),
        F.posexplode("entries").alias("index", "first"),
    )
    tails = exploded.select("first.*", _later_items().alias("tail")).withColumnRenamed(
        "item", "item_a"
    )

    cores = members.sparkSession.sparkContext.defaultParallelism
    partitioned = tails.repartition(
        max(cores, math.ceil(baskets.ordinary_pairs / _PAIRS_PER_TASK)),
        "item_a",
        "shard",
    )
    pairs = partitioned.withColumn("item_b", F.explode("tail"))
    pair_counts = pairs.groupBy(*_PAIR_COLUMNS, "shard", "needed").agg(
        F.count("*").alias("baskets")
    )
    return pair_counts.filter(F.col("baskets") >= F.col("needed")).select(
        *_PAIR_COLUMNS, "baskets"
    )


def _count_with_wide_baskets(
    members: DataFrame, baskets: Baskets, min_support: int
) -> DataFrame:
    sized = look_up(members, Lookup(baskets.wide, ["basket"], row_count="size"))
    wide = scratch.stage(sized.filter(F.col("size").isNotNull()), "wide-members")
    deferred = scratch.stage(
        get_top_n(wide, min_support - 1, [F.desc("size"), "basket"], ["item"]),
        "held-back",
    )

    wide_counts = wide.groupBy("item", F.col("baskets").alias("support")).agg(
        F.count("*").alias("in_wide")
    )
    wide_counts = Lookup(
        scratch.stage(wide_counts, "wide-supports"), ["item"], row_count="support"
    )
    min_count = min_support - F.coalesce("in_wide", F.lit(0))
    regular = _count_regular_basket_pairs(
        look_up(sized.filter(F.col("size").isNull()), wide_counts), baskets, min_count
    )
    wide_pairs = _pairs_by_block(
        wide.join(deferred, ["basket", "item"], "left_anti"), baskets.block_size
    )
    counts = scratch.stage(
        _sum_pair_counts(regular.union(wide_pairs.withColumn("baskets", F.lit(1)))),
        "listed-pairs",
    )
    return _add_deferred_counts(counts, deferred, wide, min_support)


def _pairs_by_block(members: DataFrame, block_size: int) -> DataFrame:
    """Split wide baskets into blocks and enumerate the item pairs within and across blocks."""
    members = members.select("basket", "item")
    sizes = scratch.stage(
        members.groupBy("basket").agg(F.count("*").alias("size")), "listed-sizes"
    )
    sized = look_up(members, Lookup(sizes, ["basket"], "inner", row_count="size"))
    block = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / block_size))
    blocks = _collect_blocks(sized.withColumn("block", block), "block")

    lower_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1)).alias("block")
    replicated = blocks.filter(F.col("block") > 0).select(
        "basket", lower_block, F.col("items").alias("others")
    )
    # Each row explodes into many pairs, so set the partition count explicitly instead of sizing it by bytes.
    replicated = replicated.repartition(
        get_shuffle_partitions(members.sparkSession), "basket", "block"
    )
    joined = replicated.join(blocks, ["basket", "block"]).select(
        F.explode("items").alias("item"), "others"
    )
    joined = joined.select("item", F.explode("others").alias("other"))
    return _pairs_within_blocks(blocks).union(
        joined.select(F.least("item", "other"), F.greatest("item", "other"))
    )


def _add_deferred_counts(
    pair_counts: DataFrame, deferred: DataFrame, wide: DataFrame, min_support: int
) -> DataFrame:
    """Add to each candidate pair's count the baskets that contain both items and were deferred for either."""
    per_item = scratch.stage(
        deferred.groupBy("item").agg(F.collect_list("basket").alias("held")),
        "held-per-item",
    )
    pairs = look_up(
        pair_counts,
        Lookup(per_item.toDF("item_a", "held_a"), ["item_a"]),
        Lookup(per_item.toDF("item_b", "held_b"), ["item_b"]),
    )
    deferred_a = F.coalesce("held_a", F.array())
    deferred_b_only = F.array_except(F.coalesce("held_b", F.array()), deferred_a)
    candidates = pairs.filter(
        F.col("baskets") + F.size(deferred_a) + F.size(deferred_b_only) >= min_support
    )
    candidates = scratch.stage(candidates, "candidate-pairs")

    probes = union_all(
        candidates.select(
            *_PAIR_COLUMNS,
            F.explode(basket_ids).alias("basket"),
            F.col(other_col).alias("item"),
        )
        for basket_ids, other_col in (
            (deferred_a, "item_b"),
            (deferred_b_only, "item_a"),
        )
    )
    hits = look_up(
        probes, Lookup(wide.select("basket", "item"), ["basket", "item"], "inner")
    )
    return _sum_pair_counts(
        candidates.select(*_PAIR_COLUMNS, "baskets").union(
            hits.select(*_PAIR_COLUMNS, F.lit(1))
        )
    )


def _collect_blocks(members: DataFrame, *block_cols: str) -> DataFrame:
    return members.groupBy("basket", *block_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", F.posexplode("items").alias("index", "item_a"))
    return exploded.select("item_a", F.explode(_later_items()).alias("item_b"))


def _later_items() -> Column:
    return F.slice("items", F.col("index") + 2, F.size("items"))


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
