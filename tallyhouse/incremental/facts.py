"""Incremental fact table maintenance: append new loads and remap surrogate keys without a full rebuild."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import line_total
from tallyhouse.incremental.upserts import add_members
from tallyhouse.model import CUSTOMER, FACT_KEYS, PRODUCT, Dimensions, StarSchema
from tallyhouse.operators.dimensions import Dimension
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.plans.facts import add_surrogate_keys, lowest_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.parquet import WriteResult
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

_APPENDED_COLUMNS = ("load_date", *FACT_KEYS, "quantity", "price", "line_total")


class IncrementalStarSchema:
    """A star schema that is seeded from an existing one and appends one fact partition per load."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.spark = spark
        self.dates = Table(spark, f"{base_path}/dates")
        self.customers = Table(spark, f"{base_path}/customers")
        self.products = Table(spark, f"{base_path}/products")
        self.opening_facts = Table(spark, f"{base_path}/opening_facts")
        self.appended_facts = SnapshotTable(spark, f"{base_path}/appended_facts")

    def start(self, source: StarSchema) -> None:
        """Seed each table from ``source``, skipping tables that already exist."""
        typed_columns = {
            "load_date": F.lit(None).cast("date"),
            "quantity": F.col("quantity").cast("double"),
        }
        initial_facts_df = source.facts.withColumns(typed_columns).withColumn(
            "line_total", line_total()
        )
        run_concurrently(
            self.spark,
            lambda: self.dates.seeded(source.dates),
            lambda: self.customers.seeded(source.customers),
            lambda: self.products.seeded(source.products),
            lambda: self.opening_facts.seeded(
                initial_facts_df.select(*_APPENDED_COLUMNS)
            ),
        )

    def append(self, lines: DataFrame) -> WriteResult:
        """Append the loads in ``lines``. Reprocessing a load overwrites its partition.

        New customers and products are inserted into their dimensions first to preserve referential integrity.
        """
        dimension_dfs = run_concurrently(
            self.spark,
            self.dates.read,
            lambda: add_members(self.customers, CUSTOMER, lines),
            lambda: add_members(self.products, PRODUCT, lines),
        )
        facts_df = add_surrogate_keys(lines, lowest_keys(Dimensions(*dimension_dfs)))
        result = self.appended_facts.write_clustered(
            facts_df.select(*_APPENDED_COLUMNS)
        )
        log.info("appended %d fact rows", result.row_count)
        return result

    def facts(self) -> DataFrame:
        """Return the full fact table. Rows from the initial seed have a null ``load_date``."""
        seed_df = self.opening_facts.read()
        return (
            seed_df.unionByName(self.appended_facts.read())
            if self.appended_facts.load_dates()
            else seed_df
        )


def build_key_mapping(
    existing_df: DataFrame, rebuilt_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Map each existing surrogate key to its ``new_<key>`` in ``rebuilt_df``, or null if the member is missing."""
    new_keys_df = rebuilt_df.select(
        dimension.natural_key, F.col(dimension.key).alias(f"new_{dimension.key}")
    )
    old_keys_df = existing_df.select(dimension.key, dimension.natural_key)
    return look_up(
        old_keys_df, Lookup(new_keys_df, [dimension.natural_key], match_nulls=True)
    ).drop(dimension.natural_key)


@scratch.scope()
def remap_keys(
    facts: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    lines: DataFrame,
    target: TableGroup,
) -> WriteResult:
    """Rebuild the dimensions from ``lines``, then publish the key mappings and ``facts`` with old and new keys."""
    with target.replacing() as staging:

        def write_key_mapping(existing_df: DataFrame, dimension: Dimension) -> Lookup:
            rebuilt_df = scratch.stage(
                dimension.build(lines), f"rebuilt-{dimension.name}s"
            )
            old_to_new = staging.write(
                f"{dimension.name}_keys",
                build_key_mapping(existing_df, rebuilt_df, dimension),
            )
            return Lookup(old_to_new.rows, [dimension.key])

        lookups = run_concurrently(
            target.spark,
            lambda: write_key_mapping(customers, CUSTOMER),
            lambda: write_key_mapping(products, PRODUCT),
        )
        new_keys = ("new_customer_key", "new_product_key")
        unmapped_counts = {
            f"without_{key}": F.count_if(F.col(key).isNull()) for key in new_keys
        }
        result = staging.write(
            "facts",
            look_up(facts, *lookups).select(*facts.columns, *new_keys),
            **unmapped_counts,
        )
    log.info("rekeyed %d facts: %s", result.row_count, result.measures)
    return result
