"""Product recommendations from clusters of products that customers buy on the same day.

Clusters are learned from all purchases by label propagation on the bipartite graph of products and customer-days
(Raghavan et al., 2007). No step enumerates product pairs or cross joins customers with the catalogue, so the cost
is linear in the number of purchases and large wholesale orders need no special handling.

Products are identified by popularity ``rank`` throughout, so tie-breaking and fallbacks need no extra join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_row_numbers, get_top_n
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import scratch
from tallyhouse.sources.parquet import WriteResult

_CUSTOMER_DAY_KEYS = ("customer_key", "sale_day")
_RANKS_PER_ROW = 10_000


def recommend(
    purchases: DataFrame, count: int = 10, exclude_top: int = 50, iterations: int = 4
) -> DataFrame:
    """Recommend ``count`` unpurchased products per customer, excluding the ``exclude_top`` best sellers.

    A product's score is its share of its cluster's buyers times the number of products the customer bought from
    that cluster. Popularity breaks ties and orders the fallback products from other clusters. ``iterations`` is
    the number of label propagation rounds.
    """
    deduped = scratch.stage(
        purchases.select("customer_key", "sale_day", "product_key").distinct(),
        "purchases",
    )
    ranking = _rank_by_buyers(deduped)
    ranked = look_up(deduped, Lookup(ranking.rows, ["product_key"], "inner")).select(
        *_CUSTOMER_DAY_KEYS, "rank"
    )
    ranked = scratch.stage(ranked, "ranked-purchases")
    products = scratch.stage(
        ranking.rows.join(_cluster_products(ranked, iterations), "rank"),
        "grouped-products",
    )
    owned = scratch.stage(ranked.select("customer_key", "rank").distinct(), "owned")

    candidates = _top_products_in_customer_groups(owned, products, exclude_top, count)
    max_rank = F.least(F.count("*") + exclude_top + count, F.lit(ranking.row_count))
    fallbacks = _explode_range(
        owned.groupBy("customer_key").agg(max_rank.alias("end")),
        exclude_top + 1,
        "rank",
    )
    scored = (
        union_all([candidates, fallbacks, owned.withColumn("is_owned", F.lit(True))])
        .groupBy("customer_key", "rank")
        .agg(F.max("score").alias("score"), F.count("is_owned").alias("owned"))
        .filter(F.col("owned") == 0)
    )
    top_n = get_top_n(
        scored, count, [F.desc_nulls_last("score"), "rank"], within=["customer_key"]
    )
    top_n = scratch.stage(
        top_n.select("customer_key", "place", "rank"), "recommendations"
    )
    return look_up(top_n, Lookup(ranking.rows, ["rank"], "inner")).select(
        "customer_key", "place", "product_key"
    )


def _rank_by_buyers(purchases: DataFrame) -> WriteResult:
    buyer_counts = purchases.groupBy("product_key").agg(
        F.count_distinct("customer_key").alias("buyers")
    )
    ranks = add_row_numbers(buyer_counts, "rank", [F.desc("buyers"), "product_key"])
    return scratch.stage_with_metrics(ranks, "ranks")


def _cluster_products(purchases: DataFrame, iterations: int) -> DataFrame:
    """Assign each product a ``group`` by propagating initially unique labels between products and customer-days."""
    products = (
        purchases.groupBy("rank")
        .agg(F.count("*").alias("size"))
        .withColumn("group", F.col("rank"))
    )
    products = scratch.stage(products, "groups")
    # Down-weight popular products, which carry little signal. Decimals keep the sums independent of row order.
    weight = (1 / F.sqrt("size")).cast("decimal(9,8)")
    for _ in range(iterations):
        customer_days = _propagate_labels(
            purchases, products, ["rank"], _CUSTOMER_DAY_KEYS, weight
        )
        products = _propagate_labels(
            purchases, customer_days, _CUSTOMER_DAY_KEYS, ["rank"], F.lit(1)
        )
    return products.drop("size")


def _propagate_labels(
    purchases: DataFrame,
    labels: DataFrame,
    source_keys: Sequence[str],
    target_keys: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Assign each target node a ``group`` by weighted vote over its purchases. ``size`` is its purchase count."""
    labelled = look_up(
        purchases, Lookup(labels, source_keys, "inner", row_count="size")
    )
    votes = labelled.groupBy(*target_keys, "group").agg(
        F.sum(weight).alias("votes"), F.count("*").alias("size")
    )
    top_label = F.max(F.struct("votes", "group"))["group"].alias("group")
    return scratch.stage(
        votes.groupBy(*target_keys).agg(F.sum("size").alias("size"), top_label),
        "groups",
    )


def _top_products_in_customer_groups(
    owned: DataFrame, products: DataFrame, exclude_top: int, count: int
) -> DataFrame:
    """Score enough top products per customer and cluster that ``count`` remain after excluding owned products."""
    eligible = F.col("rank") > exclude_top
    groups = products.groupBy("group").agg(
        F.sum("buyers").alias("group_buyers"), F.count_if(eligible).alias("offers")
    )
    groups = Lookup(
        scratch.stage(groups, "group-sizes"),
        ["group"],
        "inner",
        row_count="group_buyers",
    )
    group_ranks = scratch.stage(
        add_row_numbers(products.filter(eligible), "shelf", ["rank"], ["group"]),
        "shelves",
    )

    labelled = look_up(owned, Lookup(products, ["rank"], "inner", row_count="buyers"))
    affinities = look_up(
        labelled.groupBy("customer_key", "group").agg(F.count("*").alias("owned")),
        groups,
    )
    slots = _explode_range(
        affinities.withColumn("end", F.least(F.col("owned") + count, "offers")),
        1,
        "shelf",
    )
    candidates = look_up(
        scratch.stage(slots, "wanted-shelves"),
        Lookup(group_ranks, ["group", "shelf"], "inner"),
    )
    return candidates.select(
        "customer_key", "rank", F.expr("owned * buyers / group_buyers").alias("score")
    )


def _explode_range(df: DataFrame, first: int, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to its ``end``, inclusive.

    A customer who owns most of the catalogue needs a long range, so ranges are chunked and repartitioned.
    """
    chunk_starts = F.explode(F.sequence(F.lit(first), "end", F.lit(_RANKS_PER_ROW)))
    chunks = (
        df.filter(F.col("end") >= first)
        .withColumn("start", chunk_starts)
        .repartition(*df.columns, "start")
    )
    numbers = F.sequence("start", F.least("end", F.col("start") + (_RANKS_PER_ROW - 1)))
    return chunks.withColumn(name, F.explode(numbers)).drop("start", "end")
