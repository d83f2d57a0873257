"""Named queries that run part of the pipeline on a directory of input tables and return the stored result.

Output is written under ``output_dir``, or to a new scratch directory if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import (
    DEFAULT_TABLES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT,
    CalendarSettings,
    CleaningRules,
    Config,
    TableDefinitions,
    Paths,
    SourceSettings,
)
from tallyhouse.model import CUSTOMER, FACT_KEYS, FIELDS, HEADER_TO_COLUMN, PRODUCT
from tallyhouse.plans import (
    cleaning,
    export,
    facts,
    landing,
    privacy,
    stages,
    warehouse,
)
from tallyhouse.plans.replay import QuarantineReplay
from tallyhouse.quality.losses import log_dropped_lines
from tallyhouse.session import run_concurrently
from tallyhouse.sources import scratch
from tallyhouse.sources.csv_blocks import open_blocks
from tallyhouse.sources.csv_files import EXTRA, open_files
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import InputTables

# The default star schema with fewer columns, plus a promotion dimension that no load populates.
PROMOTIONS_MODEL: TableDefinitions = {
    **DEFAULT_TABLES,
    DIM_DATE: {
        name: dtype
        for name, dtype in DEFAULT_TABLES[DIM_DATE].items()
        if name != "InvoiceDate"
    },
    FACT: {
        name: dtype for name, dtype in DEFAULT_TABLES[FACT].items() if name != "Price"
    },
    "Dim_Promotion": {
        "PromotionKey": "int32",
        "Name": "string",
        "StartsAt": "timestamp[s]",
    },
}


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full nightly pipeline, from source CSV files to a published star schema.

    Returns the fact table: one row per record that passes cleaning, with newly assigned surrogate keys.
    """
    root = output_dir or scratch.new_scratch_path(spark, "load")
    paths = Paths.under(root, source=InputTables(spark, data_dir).path("invoice_files"))
    return stages.run(spark, Config(paths, SourceSettings(format="file_table"))).facts


def bronze_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the source files in bronze as raw text so that cleaning can always be rerun.

    Returns each data record from the valid files, with its file and position. Invalid files produce no rows.
    """
    root = output_dir or scratch.new_scratch_path(spark, "landing")
    delivery = open_files(InputTables(spark, data_dir).files, HEADER_TO_COLUMN)
    return landing.land(
        delivery,
        SnapshotTable(spark, f"{root}/bronze"),
        SnapshotTable(spark, f"{root}/file_log"),
    ).rows


def silver_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean raw bronze lines into typed, validated silver lines.

    Returns the stored lines that pass the four rules in :mod:`tallyhouse.plans.cleaning`.
    """
    bronze = InputTables(spark, data_dir).bronze
    silver = SnapshotTable(
        spark, output_dir or scratch.new_scratch_path(spark, "silver")
    )
    return cleaning.clean_snapshots(bronze, silver).lines


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts with cleaning outcomes to explain why rows were dropped.

    Returns one row per load date, whose dropped and clean counts sum to its input row count.
    """
    return cleaning.quality_report(
        cleaning.deduplicate_and_classify(InputTables(spark, data_dir).bronze)
    )


def warehouse_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from all of silver and publish it if validation passes.

    Returns the stored fact rows joined to their dimensions.
    """
    target = warehouse.Warehouse(
        spark, output_dir or scratch.new_scratch_path(spark, "warehouse")
    )
    joined = export.join_dimensions(
        target.refresh(InputTables(spark, data_dir).silver).star
    )
    dimension_columns = (
        F.col("invoice_date").alias("calendar_date"),
        "customer_id",
        "country",
        "product_id",
        "description",
    )
    return joined.select(
        *FACT_KEYS, *dimension_columns, "quantity", "price", "line_total"
    )


def customer_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each customer id a surrogate key in order of first appearance.

    The country comes from the customer's first line. Guests share a single member with a null id.
    """
    target = TableGroup(
        spark, output_dir or scratch.new_scratch_path(spark, "customers")
    )
    return warehouse.publish_dimension(
        InputTables(spark, data_dir).silver, CUSTOMER, DIM_CUSTOMER, target
    )


def product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each stock code a surrogate key in order of first appearance.

    Description and price both come from the code's first line, even if its description is null.
    """
    target = TableGroup(
        spark, output_dir or scratch.new_scratch_path(spark, "products")
    )
    return warehouse.publish_dimension(
        InputTables(spark, data_dir).silver, PRODUCT, DIM_PRODUCT, target
    )


def fact_invoice_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load sales facts against existing dimensions, accepting or rejecting each load date as a whole.

    Returns the facts for load dates where every customer and product matches. Rejected dates are logged.
    """
    tables = InputTables(spark, data_dir)
    target = SnapshotTable(
        spark, output_dir or scratch.new_scratch_path(spark, "facts")
    )
    return facts.load_facts(tables.silver, tables.dimensions, target).facts


def warehouse_literal_mode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emulate a loader that keeps lines with no invoice number and joins dates on the full timestamp, for comparison.

    Returns the fact table. Any sale not timestamped at midnight is assigned the default date.
    """
    root = output_dir or scratch.new_scratch_path(spark, "literal-load")
    bronze = InputTables(spark, data_dir).bronze
    rules = CleaningRules(missing_invoice="keep")
    cleaned = cleaning.clean_snapshots(
        bronze, SnapshotTable(spark, f"{root}/silver"), rules=rules
    )
    target = warehouse.Warehouse(
        spark, f"{root}/warehouse", calendar=CalendarSettings(match="timestamp")
    )
    return target.refresh(cleaned.lines).star.facts.drop("line_total")


def guarded_snapshot_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest snapshot whose quantities cast losslessly to integers, rejecting any later ones.

    Returns the published fact table, which is empty if no snapshot qualifies.
    """
    fact_columns = {"LoadDate": "date", **DEFAULT_TABLES[FACT], "Quantity": "int32"}
    root = output_dir or scratch.new_scratch_path(spark, "warehouse")
    target = warehouse.Warehouse(spark, root, {**DEFAULT_TABLES, FACT: fact_columns})
    target.create_tables()
    target.catch_up(InputTables(spark, data_dir).silver)
    return target.read().facts


def star_flat_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a denormalised table, partitioned by year and month, for tools that cannot join.

    Returns the exported rows. Facts with orphan keys are excluded and their count is logged.
    """
    target = Table(spark, output_dir or scratch.new_scratch_path(spark, "export"))
    return export.export_flat(InputTables(spark, data_dir).star, target).rows


def personal_data_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    column: str = "customer_id",
    secret: bytes | None = None,
) -> DataFrame:
    """Pseudonymise silver for sharing by replacing customer ids with keyed tokens.

    Returns the shareable lines. The token-to-id mapping is stored only in a separate, restricted table.
    """
    root = output_dir or scratch.new_scratch_path(spark, "split")
    return privacy.split_personal_data(
        InputTables(spark, data_dir).silver,
        (
            privacy.get_or_create_secret(spark, f"{root}/personal_data")
            if secret is None
            else secret
        ),
        shareable=SnapshotTable(spark, f"{root}/shareable"),
        restricted=Table(spark, f"{root}/personal_data"),
        column=column,
        token_column=f"{column.removesuffix('_id')}_token",
    )


def flexible_source_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land and clean large source exports in any supported encoding, preserving extra columns.

    Returns the silver lines with their file and position, and the names and values of their extra columns.
    """
    root = output_dir or scratch.new_scratch_path(spark, "flexible-load")
    bronze, silver, file_log = (
        SnapshotTable(spark, f"{root}/{name}")
        for name in ("bronze", "silver", "file_log")
    )
    with scratch.scope():
        delivery = open_blocks(
            InputTables(spark, data_dir).blocks, HEADER_TO_COLUMN, extra_columns=True
        )
        landed = landing.land(delivery, bronze, file_log)
    lines = cleaning.clean_snapshots(landing.with_line_ids(landed.rows), silver).lines
    extra_columns = (
        F.col(EXTRA)[field].alias(f"extra_{field}s") for field in ("name", "value")
    )
    return lines.select(*landing.decode_line_id(), "load_date", *FIELDS, *extra_columns)


def declared_model_deployment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: TableDefinitions = PROMOTIONS_MODEL,
) -> DataFrame:
    """Create every table in a declared model, load the star schema, and profile the stored tables.

    Returns one row per column with its type, row count and null count. Tables outside the star schema stay empty.
    """
    target = warehouse.Warehouse(
        spark, output_dir or scratch.new_scratch_path(spark, "deployment"), tables
    )
    target.create_tables()
    target.refresh(InputTables(spark, data_dir).silver)
    return target.inventory()


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover sales whose free-form dates fail strict parsing, without introducing duplicates.

    Returns each line quarantined for a bad date, with its timestamp and whether it was restored to silver.
    """
    root = output_dir or scratch.new_scratch_path(spark, "replay")
    lines = InputTables(spark, data_dir).keyed
    job = QuarantineReplay(
        *(
            SnapshotTable(spark, f"{root}/{name}")
            for name in ("silver", "quarantine", "replayed")
        )
    )
    run_concurrently(
        spark,
        lambda: cleaning.clean_snapshots(lines, job.silver),
        lambda: log_dropped_lines(lines, job.quarantine),
    )
    job.run(lines)
    return job.outcomes()
