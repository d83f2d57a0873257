"""Gold layer: the star schema, fully rebuilt from silver and published only if every check passes."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.config import (
    DATE_PARTS,
    DEFAULT_TABLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    KEY_COLUMNS,
    CalendarSettings,
    TableDefinitions,
    build_star_schemas,
)
from tallyhouse.errors import DataQualityError, MissingDataError
from tallyhouse.functions.dates import date_parts
from tallyhouse.functions.money import line_total
from tallyhouse.model import (
    CUSTOMER,
    DEFAULT_DATE,
    FACT_KEYS,
    PRODUCT,
    Dimensions,
    StarSchema,
)
from tallyhouse.operators.calendar import days_between
from tallyhouse.operators.checks import require_unique
from tallyhouse.operators.dimensions import Dimension, aggregate_members
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.facts import add_surrogate_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.declarations import (
    build_declared_schema,
    describe_table,
    has_lossy_casts,
    validate_lossless_casts,
    with_working_names,
    write_declared,
)
from tallyhouse.sources.parquet import WriteResult, no_rows
from tallyhouse.sources.published import Draft, Table, TableGroup

log = logging.getLogger(__name__)

DEFAULT_DATE_KEY = 1
DEFAULT_CALENDAR = CalendarSettings()


@dataclass(frozen=True)
class RefreshResult:
    """What a refresh published: the tables, their row counts, and how many facts took the default date."""

    star: StarSchema
    row_counts: dict[str, int]
    default_date_rows: int


def date_dimension(
    spark: SparkSession, calendar: CalendarSettings = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension: the default member with key 1, followed by every day of ``calendar`` in order."""
    default_member = days_between(spark, DEFAULT_DATE, DEFAULT_DATE, "invoice_date")
    days = default_member.union(
        days_between(spark, calendar.first_day, calendar.last_day, "invoice_date")
    )
    days_since_first = F.datediff("invoice_date", F.lit(calendar.first_day))
    date_key = DEFAULT_DATE_KEY + F.greatest(days_since_first + 1, F.lit(0))
    return days.select(
        date_key.alias("date_key"), "invoice_date", *date_parts("invoice_date")
    )


class Warehouse:
    """Manages the tables under one root path, stored with their declared names and types.

    A load replaces the four star schema tables together. Tables in ``others`` are only created; other jobs populate them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tables: TableDefinitions = DEFAULT_TABLES,
        calendar: CalendarSettings = DEFAULT_CALENDAR,
    ) -> None:
        self.spark = spark
        self.tables = TableGroup(spark, root)
        self.schemas = build_star_schemas(tables)
        self.calendar = calendar
        self._declared = tables
        self.others = {
            name: Table(spark, f"{root}/others/{name}")
            for name in tables
            if name not in self.schemas
        }

    def create_tables(self) -> bool:
        """Create an empty table for each declared table that is missing. Returns whether any were created."""

        def build_empty_df(name: str) -> DataFrame:
            return no_rows(
                self.spark, build_declared_schema(name, self._declared[name])
            )

        created = [name for name, table in self.others.items() if not table.exists()]
        run_concurrently(
            self.spark,
            *(
                partial(self.others[name].replace, build_empty_df(name))
                for name in created
            ),
        )
        if not self.tables.exists():
            with self.tables.replacing() as draft:
                run_concurrently(
                    self.spark,
                    *(
                        partial(draft.write, name, build_empty_df(name))
                        for name in self.schemas
                    ),
                )
            created += self.schemas
        if created:
            log.info("created %s in %s", ", ".join(created), self.tables.root)
        return bool(created)

    def inventory(self) -> DataFrame:
        """Return the type, row count and null count of every column in every stored table."""
        stored_tables = dict(
            zip(self.schemas, self.tables.read_together(*self.schemas), strict=True)
        )
        stored_tables |= {name: table.read() for name, table in self.others.items()}
        return union_all(
            describe_table(name, table) for name, table in stored_tables.items()
        )

    def read(self) -> StarSchema:
        """Read the published star schema."""
        dates, *rest = map(
            with_working_names,
            self.tables.read_together(DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT),
        )
        return StarSchema(_ensure_date_column(dates), *rest)

    @scratch.scope()
    def refresh(self, lines: DataFrame) -> RefreshResult:
        """Rebuild all four star schema tables from the stored silver ``lines``, which are scanned several times.

        Declared types, key uniqueness and referential integrity are validated before any published table
        changes. A failed check raises :class:`DataQualityError` and leaves the previous version in place.
        """
        validate_lossless_casts(
            lines.withColumn("line_total", line_total()), FACT, self.schemas[FACT]
        )
        member_aggregates = aggregate_members(lines, CUSTOMER, PRODUCT)
        with self.tables.replacing() as draft:
            dates, customers, products = run_concurrently(
                self.spark,
                lambda: _write_draft_dimension(
                    draft,
                    DIM_DATE,
                    date_dimension(self.spark, self.calendar),
                    self.schemas,
                ),
                lambda: _write_draft_dimension(
                    draft,
                    DIM_CUSTOMER,
                    CUSTOMER.build(member_aggregates[CUSTOMER]),
                    self.schemas,
                ),
                lambda: _write_draft_dimension(
                    draft,
                    DIM_PRODUCT,
                    PRODUCT.build(member_aggregates[PRODUCT]),
                    self.schemas,
                ),
            )
            draft_dimensions = Dimensions(dates.rows, customers.rows, products.rows)
            keyed_lines = add_surrogate_keys(
                lines, draft_dimensions, self.calendar.match, member_aggregates
            )
            facts = _write_draft_fact(draft, keyed_lines, self.schemas)

        write_results = {
            DIM_DATE: dates,
            DIM_CUSTOMER: customers,
            DIM_PRODUCT: products,
            FACT: facts,
        }
        result = RefreshResult(
            star=StarSchema(dates.rows, customers.rows, products.rows, facts.rows),
            row_counts={name: table.row_count for name, table in write_results.items()},
            default_date_rows=facts.measures["default_date_rows"],
        )
        log.info(
            "published %s; %d facts took the default date",
            result.row_counts,
            result.default_date_rows,
        )
        return result

    def refresh_from_snapshot(
        self, silver: DataFrame, load_date: date
    ) -> RefreshResult:
        """Rebuild the warehouse from a single load date. Raises if silver has no lines for that date."""
        lines = silver.filter(F.col("load_date") == load_date)
        if lines.isEmpty():
            raise MissingDataError(f"silver has no lines for {load_date}")
        return self.refresh(lines)

    def catch_up(self, silver: DataFrame) -> dict[date, str]:
        """Refresh from the ``silver`` snapshots in date order. Returns the error for each attempt that was rejected.

        Each refresh overwrites the previous one, so snapshots older than the latest with no lossy casts are skipped.
        """
        lines = silver.withColumn("line_total", line_total())
        lossy_by_date = dict(
            lines.groupBy("load_date")
            .agg(has_lossy_casts(lines, self.schemas[FACT]))
            .collect()
        )
        start_date = max(
            (
                load_date
                for load_date, is_lossy in lossy_by_date.items()
                if not is_lossy
            ),
            default=date.min,
        )
        rejected = {}
        for load_date in sorted(
            load_date for load_date in lossy_by_date if load_date >= start_date
        ):
            try:
                self.refresh_from_snapshot(silver, load_date)
            except DataQualityError as error:
                rejected[load_date] = str(error)
                log.warning("the snapshot of %s was refused: %s", load_date, error)
        return rejected


@scratch.scope()
def publish_dimension(
    lines: DataFrame,
    dimension: Dimension,
    name: str,
    target: TableGroup,
    tables: TableDefinitions = DEFAULT_TABLES,
) -> DataFrame:
    """Build a standalone dimension, validate its keys, and publish it as the only table in ``target``."""
    with target.replacing() as draft:
        return _write_draft_dimension(
            draft, name, dimension.build(lines), build_star_schemas(tables)
        ).rows


def _ensure_date_column(dates: DataFrame) -> DataFrame:
    """Derive ``invoice_date`` from the date parts if the date dimension was declared without it."""
    if "invoice_date" in dates.columns:
        return dates
    return dates.withColumn("invoice_date", F.make_date(*DATE_PARTS))


def _write_draft_dimension(
    draft: Draft, name: str, members: DataFrame, schemas: Mapping[str, StructType]
) -> WriteResult:
    result = write_declared(draft, name, members, schemas[name])
    if name == DIM_DATE:
        result = replace(result, rows=_ensure_date_column(result.rows))
    require_unique(result.rows, name, *KEY_COLUMNS[name])
    return result


def _write_draft_fact(
    draft: Draft, keyed_lines: DataFrame, schemas: Mapping[str, StructType]
) -> WriteResult:
    default_date_count = F.count_if(F.col("date_key") == DEFAULT_DATE_KEY)
    null_key_counts = {
        f"without_{key}": F.count_if(F.col(key).isNull()) for key in FACT_KEYS
    }
    # Sort by date so that date-range queries can skip most of each file.
    sorted_lines = keyed_lines.sortWithinPartitions("date_key")
    result = write_declared(
        draft,
        FACT,
        sorted_lines,
        schemas[FACT],
        default_date_rows=default_date_count,
        **null_key_counts,
    )
    if orphan_counts := {
        name: result.measures[name] for name in null_key_counts if result.measures[name]
    }:
        raise DataQualityError(f"{FACT} breaks referential integrity: {orphan_counts}")
    return result
