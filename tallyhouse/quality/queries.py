"""Named data quality queries over a directory of tables. Any logs are written under ``output_dir`` or to scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reshape import union_all
from tallyhouse.quality import feeds, files, keys, losses, members, repeats, values
from tallyhouse.sources import scratch
from tallyhouse.sources.published import TableGroup
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import InputTables


def source_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file can be ingested, and report the reason if it cannot.

    Returns one row per file. ``first_copy_id`` differs from ``file_id`` if an earlier file is byte-identical.
    """
    return files.validate_files(InputTables(spark, data_dir).files)


def null_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null tokens to detect real values, such as the country 'NA', that ingestion would read as null.

    Returns one row per header name and null token found in the valid files.
    """
    return files.count_null_tokens(InputTables(spark, data_dir).files)


def timestamp_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw date is parsed, and where a day-first date would be misinterpreted.

    Returns one row per line. ``ambiguous`` flags dates such as 3/4/2010, valid as both day-first and month-first.
    """
    return values.audit_date_parsing(InputTables(spark, data_dir).bronze)


def free_form_date_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover sales with free-form dates such as '3 Feb 10 2pm', which strict cleaning drops.

    Returns one row per line; ``reading`` is 'recovered' where only the lenient parser succeeds.
    """
    return values.audit_lenient_date_parsing(InputTables(spark, data_dir).bronze)


def numeric_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw quantity and price is parsed; non-numeric text becomes null.

    Returns one row per line. ``is_valid`` indicates whether both are positive.
    """
    return values.audit_number_parsing(InputTables(spark, data_dir).bronze)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load's columns to detect changes in the source export.

    Returns one row per load date and field, with exact counts of null, blank, padded and distinct values.
    """
    return values.profile_columns(InputTables(spark, data_dir).bronze)


def declared_type_conformance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split lines by whether their quantity can be cast to an integer without loss.

    Returns every line, either with its integer quantity or with the ``problem`` it was quarantined for.
    """
    target = TableGroup(
        spark, output_dir or scratch.new_scratch_path(spark, "conformance")
    )
    return values.quarantine_non_integer_quantities(
        InputTables(spark, data_dir).silver, target
    )


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely decimal point errors: prices over four times or under a quarter of the product's median.

    Returns the outlier lines of products with at least ten lines.
    """
    return values.find_price_outliers(InputTables(spark, data_dir).silver)


def repeated_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that lines sharing an invoice number agree on customer, country and timestamp.

    Returns one row per load and invoice number with multiple dated lines, flagging any conflict.
    """
    return repeats.find_repeated_invoices(InputTables(spark, data_dir).bronze)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate groups so that deduplication results can be reviewed.

    Returns one row per group of two or more identical lines in a load, identified by the retained line.
    """
    return repeats.find_duplicate_groups(InputTables(spark, data_dir).bronze)


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales that the warehouse double-counts because they appear in multiple loads.

    Returns each later duplicate with the load date and line id of its first occurrence.
    """
    return repeats.find_cross_load_duplicates(InputTables(spark, data_dir).bronze)


def quality_issue_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log the lines dropped by cleaning, in their raw form, so that they can be corrected.

    Returns each dropped line with the first rule it failed. These lines and silver account for bronze exactly.
    """
    target = SnapshotTable(
        spark, output_dir or scratch.new_scratch_path(spark, "quality-log")
    )
    return losses.log_dropped_lines(InputTables(spark, data_dir).bronze, target)


def cleaning_value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse and source revenue by measuring the value that each cleaning rule removes.

    Returns one row per load date and outcome, with its line count and positive and negative value.
    """
    return losses.reconcile_value(InputTables(spark, data_dir).bronze)


def dimension_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored dimensions have unique keys and are safe to join.

    Returns one row for each of the six key columns, whether it passes or fails.
    """
    tables = InputTables(spark, data_dir)
    checks = (
        (tables.dates, "stored_dates", ("date_key", "invoice_date")),
        (tables.customers, "stored_customers", ("customer_key", "customer_id")),
        (tables.products, "stored_products", ("product_key", "product_id")),
    )
    return union_all(
        keys.check_key_uniqueness(df, name, column)
        for df, name, columns in checks
        for column in columns
    )


def lookup_fanout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the join fan-out that duplicate dimension members would cause.

    Returns one row per duplicated natural key; ``surplus_rows`` counts the extra rows a plain join would produce.
    """
    tables = InputTables(spark, data_dir)
    return keys.compute_lookup_fanout(tables.silver, tables.dimensions)


def unmatched_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dimension members that must be added before pending silver lines can be loaded.

    Returns one row per unmatched customer id or stock code, with its first line and the affected revenue.
    """
    tables = InputTables(spark, data_dir)
    return keys.find_unmatched_keys(tables.silver, tables.customers, tables.products)


def fact_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stored sales that reports omit because of orphaned foreign keys.

    Returns one row per key column and orphaned value, with nulls grouped. Empty if referential integrity holds.
    """
    return keys.find_orphan_keys(InputTables(spark, data_dir).star)


def default_date_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales that fall back to the default date under each of the two date matching strategies.

    Returns one row per load date, with the lines and revenue that would be reported in January 1999.
    """
    tables = InputTables(spark, data_dir)
    return keys.summarize_default_date_usage(tables.silver, tables.dates)


def member_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the first-record-wins rule for members with conflicting countries or descriptions.

    Returns one row per conflicting member, with the selected value and the most frequent value.
    """
    return members.find_attribute_conflicts(InputTables(spark, data_dir).silver)


def refresh_member_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the dimensions would drift under a full refresh from each load.

    Returns one row per load date and dimension, compared with a rebuild from the previous load.
    """
    return members.compute_member_drift(InputTables(spark, data_dir).silver)


def member_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find formatting variants of customer ids and stock codes, which split one member's sales across several.

    Returns one row per variant, with the most frequent form as ``usual_key``.
    """
    return members.find_key_variants(InputTables(spark, data_dir).silver)


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or rejected files from gaps in the invoice numbers.

    Returns one row per gap in each series, indicating whether that series is numbered consecutively.
    """
    return feeds.find_invoice_number_gaps(InputTables(spark, data_dir).bronze)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving sales to help decide when a month can be closed.

    Returns one row per load date and number of calendar months since the sale.
    """
    return feeds.compute_arrival_delays(InputTables(spark, data_dir).silver)


def garbled_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect mojibake from UTF-8 files ingested as Latin-1, which never raises a decoding error.

    Returns one row per garbled description, with its repaired text.
    """
    return feeds.find_mojibake_descriptions(InputTables(spark, data_dir).bronze)
