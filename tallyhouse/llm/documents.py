"""Shared conventions and helpers for document DataFrames.

Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Additional columns may have any name and
are passed through, unless an output column of the same name overwrites them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Composite key that identifies a document and defines the corpus order, even with null or duplicate ids.
KEY = ["doc", "variant"]
_MAX_ID = 2**63 - 1


def text_of(column: Column | str = "text") -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_name = f"_{uuid.uuid4().hex}"
    with_struct = rows.withColumn(temp_name, struct_col)
    return with_struct.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in with_struct.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def keyed(docs: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and add the :data:`KEY` columns.

    The key sorts documents by ``doc_id`` with nulls last, then by text hash. The hash needs 64 bits, since
    a large part of a corpus may have the same id or a null id.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64("text").alias("variant"),
        F.struct("*").alias("row"),
    )


def deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`keyed` rows by id and text, keeping the row whose other columns sort first as JSON."""
    row_number = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    return (
        rows.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
    )


def restore_input_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the input columns of :func:`keyed` rows, appending or overwriting columns from ``results``."""
    row = F.col("row")
    for name, result in results.items():
        row = row.withField(name, result)
    return rows.select(row.alias("row")).select("row.*")
