"""Validate and parse CSV files stored in a table with one file per row.

Each file is validated within its own row, so rejecting an entire file requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text, encodings

DEFAULT_ENCODING = "latin1"
ROW_ENCODINGS = ("latin1", "utf-8")
EXTRA = "extra"
EXTRA_TYPE = "array<struct<name: string, value: string>>"
RECORDS_PER_TASK = 50_000
INVALID_STATUSES = (
    "undecodable",
    "open_quote",
    "no_header",
    "bad_header",
    "long_record",
)


@dataclass(frozen=True)
class Delivery:
    """A batch of CSV files split into records.

    Attributes:
        manifest: one row per file with its ``status`` and, for valid files, the counts of ``data_records``
            and ``short_records`` (records with missing trailing fields).
        records: one row per data record of a valid file, with its 1-based ``record_no``, the ``record``
            text and the file's ``layout``: the index of each expected column. If extra columns are
            allowed, ``extra_layout`` holds their names and indices.
        is_spread: whether the records of a large file are already distributed across partitions.
    """

    manifest: DataFrame
    records: DataFrame
    is_spread: bool = False

    def balanced_records(self, max_file_records: int | None) -> DataFrame:
        """Return ``records``, repartitioned if ``max_file_records`` (the manifest's maximum) would cause skew."""
        if self.is_spread or (max_file_records or 0) <= RECORDS_PER_TASK:
            return self.records
        return self.records.repartition(
            F.spark_partition_id(), F.floor(F.col("record_no") / RECORDS_PER_TASK)
        )


def open_files(
    files: DataFrame,
    expected_columns: Collection[str],
    default_encoding: str = DEFAULT_ENCODING,
    extra_columns: bool = False,
) -> Delivery:
    """Split ``file_bytes`` into records. The header must contain ``expected_columns``, in any order.

    A non-null ``file_encoding`` must exactly match one of ``ROW_ENCODINGS`` or the default, which can be any
    supported encoding.
    """
    content, declared_encoding, charset, records = map(
        F.col, ("file_bytes", "file_encoding", "charset", "records")
    )
    default = encodings.normalize_encoding(default_encoding)
    encoding = F.when(declared_encoding.isNull(), default).when(
        declared_encoding.isin(*ROW_ENCODINGS, default), declared_encoding
    )
    text = encodings.decode_text(F.col("unmarked"), charset, [*ROW_ENCODINGS, default])
    parsed_df = (
        files.withColumn(
            "charset", encodings.resolve_charset(encoding, content.substr(1, 1))
        )
        .withColumn("unmarked", encodings.strip_bom(content, charset))
        .withColumn("records", csv_text.split_records(text))
        .withColumn("counts", F.transform(records, csv_text.count_fields))
        .withColumns(
            {
                "undecodable": records.isNull(),
                "open_quote": csv_text.ends_inside_quotes(
                    F.try_element_at(records, F.lit(-1))
                ),
                "header": parse_header(F.get(records, 0)),
                "widths": tally(F.col("counts")),
            }
        )
    )
    classified_df = add_file_status(parsed_df, expected_columns, extra_columns)

    manifest = classified_df.select(
        *files.columns, "status", "data_records", "short_records"
    )
    layout_columns = ["layout", "extra_layout"] if extra_columns else ["layout"]
    data_records = F.posexplode(
        F.when(F.col("status") == "ok", F.slice(records, 2, F.size(records)))
    )
    exploded_df = classified_df.select(
        *files.drop("file_bytes").columns,
        *layout_columns,
        data_records.alias("record_no", "record"),
    )
    return Delivery(
        manifest,
        exploded_df.withColumn("record_no", F.col("record_no").cast("bigint") + 1),
    )


def add_file_status(
    files: DataFrame, expected_columns: Collection[str], extra_columns: bool
) -> DataFrame:
    """Add the manifest and layout columns of :class:`Delivery`. ``status`` is the first failed check, or 'ok'.

    ``files`` must have the ``undecodable`` and ``open_quote`` flags, the ``header``, and ``widths``, a field
    count histogram from :func:`tally`. With ``extra_columns``, the header may contain additional unique names.
    """
    header = F.col("header")
    expected_header = F.lit(list(expected_columns))
    header_width = F.size(header)

    def count_records(predicate: Callable[[Column], Column]) -> Column:
        counts = F.filter("widths", lambda entry: predicate(entry["width"]))["count"]
        return F.aggregate(
            counts, F.lit(0).cast("bigint"), lambda total, count: total + count
        )

    expected_width = (
        F.size(F.array_distinct(header)) if extra_columns else len(expected_columns)
    )
    data_record_count = count_records(lambda width: width > 0) - 1
    status = (
        F.when(F.col("undecodable"), "undecodable")
        .when(F.col("open_quote"), "open_quote")
        .when(header.isNull(), "no_header")
        .when(
            (F.size(F.array_except(expected_header, header)) > 0)
            | (header_width != expected_width),
            "bad_header",
        )
        .when(count_records(lambda width: width > header_width) > 0, "long_record")
        .when(data_record_count == 0, "no_rows")
        .otherwise("ok")
    )

    def get_column_index(name: Column) -> Column:
        return (F.array_position(header, name) - 1).cast("int")

    new_columns = {
        "data_records": F.when(is_valid_file(), data_record_count),
        "short_records": F.when(
            is_valid_file(), count_records(lambda width: width < header_width)
        ),
        "layout": F.transform(expected_header, get_column_index),
    }
    if extra_columns:
        extra_names = F.sort_array(F.array_except(header, expected_header))
        new_columns["extra_layout"] = F.transform(
            extra_names,
            lambda name: F.struct(
                name.alias("name"), get_column_index(name).alias("at")
            ),
        )
    return files.withColumn("status", status).withColumns(new_columns)


def is_valid_file() -> Column:
    """Return whether a file in the manifest is well formed, even if it has no data records."""
    return ~F.col("status").isin(*INVALID_STATUSES)


def tally(field_counts: Column) -> Column:
    """Build a histogram of (``width``, ``count``) structs from an array of per-record field counts."""

    def build_entry(width: Column) -> Column:
        count = F.size(field_counts) - F.size(F.array_remove(field_counts, width))
        return F.struct(width.alias("width"), count.alias("count"))

    return F.transform(F.array_distinct(field_counts), build_entry)


def parse_header(record: Column) -> Column:
    """Parse a header record into an array of column names."""
    return F.transform(csv_text.split_fields(record), csv_text.unquote)


def with_fields(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a string column for each header name in ``columns``. Missing trailing fields are null.

    If extra columns were allowed, ``extra`` lists the ``name`` and ``value`` of each, sorted by name.
    """
    target_columns = list(columns.values())
    split_df = records.withColumn("fields", csv_text.split_fields(F.col("record")))

    def extract_extra_field(entry: Column) -> Column:
        return F.struct(
            entry["name"].alias("name"),
            csv_text.unquote(F.get("fields", entry["at"])).alias("value"),
        )

    if "extra_layout" in records.columns:
        split_df = split_df.withColumn(
            EXTRA, F.transform("extra_layout", extract_extra_field)
        )
    return (
        split_df.withColumns(
            {
                name: F.get("fields", F.col("layout")[index])
                for index, name in enumerate(target_columns)
            }
        )
        .withColumns({name: csv_text.unquote(F.col(name)) for name in target_columns})
        .drop("layout", "extra_layout", "record", "fields")
    )


def get_extra_columns(df: DataFrame) -> list[str]:
    """Return ``[EXTRA]`` if ``df`` has the column for extra source fields, otherwise an empty list."""
    return [EXTRA] if EXTRA in df.columns else []
