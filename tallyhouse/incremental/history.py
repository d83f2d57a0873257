"""Slowly changing dimensions (SCD Type 2) and point-in-time attribute lookups."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.model import CUSTOMER, sale_day
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.dimensions import Dimension, max_surrogate_key
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.versions import (
    validate_version_continuity,
    build_scd2_versions,
)
from tallyhouse.reports.base import get_dated_facts
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import create_load_dates_df, collect_load_dates

log = logging.getLogger(__name__)

_VALIDITY_COLUMNS = ("effective_date", "end_date", "is_current")


class Scd2Dimension:
    """An incrementally merged SCD Type 2 dimension. Versions take effect on load dates and have stable keys.

    The versions and the list of merged loads are published together to keep them consistent.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, dimension: Dimension
    ) -> None:
        self.tables = TableGroup(spark, base_path)
        self.dimension = dimension

    def read(self) -> DataFrame:
        """Return all versions."""
        return self.tables.read("versions")

    def start(self, seed_df: DataFrame) -> None:
        """Create each member's initial version using its lowest existing key. No-op if the history exists."""
        if self.tables.exists():
            return
        spec = self.dimension
        initial_versions_df = first_per_key(
            seed_df, [spec.natural_key], spec.attributes, spec.key
        ).withColumns(
            {
                "version_key": F.col(spec.key).cast("bigint"),
                "version_no": F.lit(1),
                "effective_date": F.lit(None).cast("date"),
                "end_date": F.lit(None).cast("date"),
                "is_current": F.lit(True),
            }
        )
        self._publish(initial_versions_df, [])

    @scratch.scope()
    def merge(self, lines: DataFrame) -> list[date]:
        """Merge all unprocessed loads in ``lines`` in a single pass and return their load dates.

        A member's attributes come from its first line in each load. A new load older than the latest merged
        load is rejected, because it would rewrite versions that facts may reference.
        """
        merged_dates = collect_load_dates(self.tables.read("loads"))
        pending_dates = sorted(set(collect_load_dates(lines)) - set(merged_dates))
        if not pending_dates:
            return []
        if merged_dates and pending_dates[0] < merged_dates[-1]:
            raise DataQualityError(
                f"the load of {pending_dates[0]} arrives after that of {merged_dates[-1]} has been merged"
            )

        spec, existing_df = self.dimension, self.read()
        updates_df = spec.first_seen(
            lines.filter(F.col("load_date").isin(pending_dates)), "load_date"
        )
        states_df = existing_df.unionByName(
            updates_df.withColumnRenamed("load_date", "effective_date"),
            allowMissingColumns=True,
        )
        versions_df = scratch.stage(
            build_scd2_versions(states_df, spec.natural_key, spec.attributes),
            "versions",
        )

        is_new = F.col("version_key").isNull()
        new_versions_df = versions_df.filter(is_new).drop("version_key")
        keyed_df = add_row_numbers(
            new_versions_df,
            "version_key",
            [spec.position],
            after=max_surrogate_key(existing_df, "version_key"),
        )
        self._publish(
            versions_df.filter(~is_new).unionByName(keyed_df),
            merged_dates + pending_dates,
        )
        log.info("merged %d loads into the %s history", len(pending_dates), spec.name)
        return pending_dates

    def _publish(self, versions_df: DataFrame, load_dates: Collection[date]) -> None:
        spec = self.dimension
        columns = (
            spec.natural_key,
            "version_no",
            "version_key",
            *spec.attributes,
            *_VALIDITY_COLUMNS,
        )
        with self.tables.replacing() as staging:
            staged_df = staging.write("versions", versions_df.select(*columns)).rows
            validate_version_continuity(
                staged_df, f"the {spec.name} history", spec.natural_key
            )
            staging.write("loads", create_load_dates_df(self.tables.spark, load_dates))


@scratch.scope()
def rebuild_history(lines: DataFrame, dimension: Dimension, target: Table) -> DataFrame:
    """Overwrite ``target`` with an SCD Type 2 dimension versioned by sale day to handle late-arriving lines.

    A member's attributes come from its first line of each day. Version keys are assigned in source line order.
    """
    natural_key = dimension.natural_key
    states_df = dimension.first_seen(
        lines.withColumn("effective_date", sale_day()), "effective_date"
    )
    keyed_df = add_row_numbers(
        build_scd2_versions(states_df, natural_key, dimension.attributes),
        "version_key",
        [dimension.position],
    )
    versions_df = keyed_df.select(
        "version_key",
        natural_key,
        "version_no",
        *dimension.attributes,
        *_VALIDITY_COLUMNS,
    )
    return target.replace(
        versions_df,
        lambda df: validate_version_continuity(
            df, f"the {dimension.name} history", natural_key
        ),
    ).rows


def add_country_at_sale(
    facts: DataFrame, dates: DataFrame, customers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Enrich each dated fact with its customer's latest country in ``lines`` on or before the sale day.

    Falls back to the country in ``customers`` when no such line exists. The as-of join runs once per
    customer and day, not once per fact.
    """
    sales_df = get_dated_facts(facts, dates)
    daily_counts_df = sales_df.groupBy("customer_key", "sale_day").agg(
        F.count("*").alias("facts")
    )
    customer_days_df = daily_counts_df.join(
        customers.select("customer_key", "customer_id", "country"), "customer_key"
    )
    customer_lines_df = lines.filter(F.col("customer_id").isNotNull()).withColumn(
        "sale_day", sale_day()
    )
    history_df = CUSTOMER.first_seen(customer_lines_df, "sale_day").drop("line_id")

    as_of_match = F.col("seen")
    resolved_df = as_of_join(
        customer_days_df, history_df, ["customer_id"], "sale_day", "seen"
    ).select(
        "customer_key",
        "sale_day",
        "facts",
        as_of_match["sale_day"].alias("seen_on"),
        F.when(as_of_match.isNull(), F.col("country"))
        .otherwise(as_of_match["country"])
        .alias("country"),
    )
    country_lookup = Lookup(
        scratch.stage(resolved_df, "countries"),
        ["customer_key", "sale_day"],
        "inner",
        row_count="facts",
    )
    return look_up(sales_df, country_lookup).select(
        "customer_key",
        "product_key",
        "sale_day",
        "quantity",
        "price",
        "seen_on",
        "country",
    )
