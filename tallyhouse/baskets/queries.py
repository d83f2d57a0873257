"""Named queries for product relationships in a data directory's silver lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.baskets import affinity, aliases
from tallyhouse.sources.tables import InputTables


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-selling candidates: product pairs that co-occur on at least five invoices.

    Returns one row per pair. A ``lift`` above 1 means the pair co-occurs more often than expected by chance.
    """
    return affinity.compute_pair_affinity(
        affinity.build_invoice_baskets(InputTables(spark, data_dir).silver)
    )


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: itemsets that appear on at least ten invoices and have at least 0.2% support.

    Returns one row per itemset of two or more products, with no size limit. Subsets of a bundle are included.
    """
    return affinity.find_product_bundles(
        affinity.build_invoice_baskets(InputTables(spark, data_dir).silver)
    )


def anchor_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify anchor products by running PageRank on the co-purchase graph.

    Returns one row per product that co-occurs with another on at least five invoices. Scores sum to 1.
    """
    return affinity.compute_product_page_rank(
        affinity.build_invoice_baskets(InputTables(spark, data_dir).silver)
    )


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes that refer to the same product, based on shared descriptions.

    Returns one row per stock code, with the minimum code in its group.
    """
    return aliases.find_alias_groups(InputTables(spark, data_dir).silver)
