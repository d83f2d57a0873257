"""Market basket analysis. A basket is the set of distinct stock codes for an invoice number, across all loads."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.model import has_invoice
from tallyhouse.operators.cooccurrence import Baskets, frequent_pairs, with_supports
from tallyhouse.operators.graphs import page_rank
from tallyhouse.operators.itemsets import frequent_itemsets


def build_invoice_baskets(lines: DataFrame) -> Baskets:
    """Build baskets from the silver lines that have an invoice number."""
    return Baskets.of(lines.filter(has_invoice()), "invoice", "stock_code")


def compute_pair_affinity(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs in at least ``min_baskets`` baskets."""
    pair_count = F.col("baskets")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return with_supports(frequent_pairs(baskets, min_baskets), baskets).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        pair_count.alias("pair_baskets"),
        count_a,
        count_b,
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count / count_a * baskets.count / count_b).alias("lift"),
    )


def find_product_bundles(
    baskets: Baskets, min_baskets: int = 10, min_support: Fraction = Fraction(1, 500)
) -> DataFrame:
    """Return all itemsets of two or more products that meet both ``min_baskets`` and ``min_support``."""
    itemsets = frequent_itemsets(
        baskets, max(min_baskets, math.ceil(baskets.count * min_support))
    )
    return itemsets.select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(baskets.count)).alias("support"),
    )


def compute_product_page_rank(baskets: Baskets, min_baskets: int = 5) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    edges = frequent_pairs(baskets, min_baskets).toDF("node", "neighbour", "weight")
    return page_rank(edges).withColumnRenamed("node", "stock_code")
