"""Named queries that merge a data directory's silver lines into working copies of its existing tables.

The copies are written to ``output_dir``, where later calls resume from them, or to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import facts, history, restatement, upserts
from tallyhouse.model import CUSTOMER, PRODUCT
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.tables import InputTables


def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the customer dimension, preserving the surrogate keys that facts reference.

    Returns all members, each marked 'inserted', 'updated' or 'unchanged'. The country comes from the latest load.
    """
    tables = InputTables(spark, data_dir)
    target = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "customers")
    ).seeded(tables.customers)
    return upserts.upsert_members(target, CUSTOMER, tables.silver).rows


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the product dimension, preserving the surrogate keys that facts reference.

    Returns all members, each marked 'inserted', 'updated' or 'unchanged'. Name and price come from the latest load.
    """
    tables = InputTables(spark, data_dir)
    target = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "products")
    ).seeded(tables.products)
    return upserts.upsert_members(target, PRODUCT, tables.silver).rows


def calendar_extension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend the date dimension so that no pending sale falls back to the default date.

    Returns all dates. Existing dates keep their keys; new dates are numbered after the maximum key in date order.
    """
    tables = InputTables(spark, data_dir)
    target = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "calendar")
    ).seeded(tables.dates)
    return upserts.extend_calendar(target, tables.silver)


def customer_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge customer country changes into an SCD Type 2 history, versioned by load date.

    Returns one row per version. Seeded versions have a null ``effective_date``, current ones a null ``end_date``.
    """
    tables = InputTables(spark, data_dir)
    customers = history.Scd2Dimension(
        spark,
        output_dir or scratch.new_scratch_path(spark, "customer-history"),
        CUSTOMER,
    )
    customers.start(tables.customers)
    customers.merge(tables.silver)
    return customers.read()


def product_history_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of product names and prices, versioned by sale day rather than load date.

    Returns one row per version. A product's validity periods have no gaps or overlaps.
    """
    target = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "product-history")
    )
    return history.rebuild_history(InputTables(spark, data_dir).silver, PRODUCT, target)


def fact_point_in_time_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each sale to the customer's country as of the sale day, since it can change over time.

    Returns each dated fact with a matching customer. ``seen_on`` is null when falling back to the dimension's country.
    """
    tables = InputTables(spark, data_dir)
    return history.add_country_at_sale(
        tables.facts, tables.dates, tables.customers, tables.silver
    )


def fact_incremental_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append pending loads to an existing star schema, inserting any missing dimension members.

    Returns the full fact table. Rows from the initial seed have a null ``load_date``.
    """
    tables = InputTables(spark, data_dir)
    star = facts.IncrementalStarSchema(
        spark, output_dir or scratch.new_scratch_path(spark, "growing-star")
    )
    star.start(tables.star)
    star.append(tables.silver)
    return star.facts()


def fact_key_remap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remap existing facts to the surrogate keys assigned by a dimension rebuild.

    Returns each existing fact with its new keys, which are null where the member no longer exists.
    """
    tables = InputTables(spark, data_dir)
    target = TableGroup(spark, output_dir or scratch.new_scratch_path(spark, "remap"))
    return facts.remap_keys(
        tables.facts, tables.customers, tables.products, tables.silver, target
    ).rows


def invoice_restatement_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge resent invoices as corrections, keeping only the latest delivery of each invoice.

    Returns all current lines, including those from earlier merges. Lines with no invoice number are always kept.
    """
    store = restatement.CurrentLinesStore(
        spark, output_dir or scratch.new_scratch_path(spark, "current-lines")
    )
    result = store.merge(InputTables(spark, data_dir).silver)
    return store.read() if store.lines.load_dates() else result.rows


def monthly_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track how each load restates previously reported monthly revenue.

    Returns one row per sale month and contributing load, with the month's running total after that load.
    """
    summary = Table(
        spark, output_dir or scratch.new_scratch_path(spark, "monthly-revenue")
    )
    return restatement.update_monthly_revenue(
        summary, InputTables(spark, data_dir).silver
    )
