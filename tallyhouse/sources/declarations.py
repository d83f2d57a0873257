"""Declared schemas: the column names and types used to store a table.

Jobs use snake_case working names internally. A declared schema may use the names that reporting tools expect,
such as ``CustomerID`` for ``customer_id``.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.errors import ConfigError, DataQualityError
from tallyhouse.sources.parquet import WriteResult, observe
from tallyhouse.sources.published import Draft

# Type names supported in a declared schema.
TYPES = {
    "int8": ByteType(),
    "int16": ShortType(),
    "int32": IntegerType(),
    "int64": LongType(),
    "float64": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp[s]": TimestampNTZType(),
}
# Type suffix marking a column that has no source and is intentionally left null.
UNMAPPED_SUFFIX = " unfed"


def build_declared_schema(
    table_name: str, column_types: Mapping[str, str]
) -> StructType:
    """Build a schema from a mapping of column names to type names, each with an optional ' unfed' suffix."""
    if not column_types:
        raise ConfigError(f"{table_name} declares no columns")
    schema = StructType()
    for name, declared in column_types.items():
        if (type_name := declared.removesuffix(UNMAPPED_SUFFIX)) not in TYPES:
            raise ConfigError(
                f"{table_name}.{name} has the unknown type {declared!r}; use one of {', '.join(TYPES)}"
            )
        schema.add(name, TYPES[type_name])
    return schema


def validate_column_sources(
    table_name: str, column_types: Mapping[str, str], source_columns: Collection[str]
) -> None:
    """Raise if a declared column's working name is missing from ``source_columns``, unless it is marked ' unfed'."""
    if unmapped := [
        name
        for name, type_name in column_types.items()
        if working_name(name) not in source_columns and UNMAPPED_SUFFIX not in type_name
    ]:
        raise ConfigError(
            f"nothing feeds {', '.join(unmapped)} in {table_name}; to keep it null, add '{UNMAPPED_SUFFIX}' to its type"
        )


def describe_table(table_name: str, stored: DataFrame) -> DataFrame:
    """Profile a stored table: one row per column with its position, declaration type name, row count and null count."""
    type_names = {data_type: type_name for type_name, data_type in TYPES.items()}
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(type_names.get(field.dataType, field.dataType.simpleString())).alias(
                "stored_type"
            ),
            F.count("*").alias("row_count"),
            F.count_if(stored[position - 1].isNull()).alias("null_count"),
        )
        for position, field in enumerate(stored.schema, 1)
    )
    return stored.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def working_name(declared: str) -> str:
    """Convert a declared name to snake_case, e.g. ``CustomerID`` to ``customer_id``."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", declared).lower()


def reporting_name(working: str) -> str:
    """Convert a working name to PascalCase, e.g. ``customer_id`` to ``CustomerID``."""
    return "".join(
        "ID" if word == "id" else word.capitalize() for word in working.split("_")
    )


def with_working_names(stored: DataFrame) -> DataFrame:
    """Rename a stored table's columns to the snake_case names that jobs use."""
    return stored.toDF(*map(working_name, stored.columns))


def validate_lossless_casts(
    rows: DataFrame, table_name: str, schema: StructType
) -> None:
    """Raise if casting ``rows`` to ``schema`` would change a value. Reads only columns whose type changes."""
    if lossy_cast_aggs := _count_lossy_casts(rows, schema):
        counts = rows.agg(
            *(count.alias(name) for name, count in lossy_cast_aggs.items())
        ).first()
        _raise_on_lossy_casts(table_name, schema, counts.asDict())


def has_lossy_casts(rows: DataFrame, schema: StructType) -> Column:
    """Return an aggregate expression that is true if a group of ``rows`` fails :func:`validate_lossless_casts`."""
    return sum(_count_lossy_casts(rows, schema).values(), start=F.lit(0)) > 0


def write_declared(
    draft: Draft,
    table_name: str,
    rows: DataFrame,
    schema: StructType,
    **metrics: Column,
) -> WriteResult:
    """Write a table to ``draft`` with its declared schema. Declared columns with no source column are null.

    Raises if a value would be truncated or overflow. ``metrics`` and the returned rows use working names.
    """
    lossy_cast_aggs = _count_lossy_casts(rows, schema)
    observed_df, observation = observe(rows, {**metrics, **lossy_cast_aggs})
    result = draft.write(
        table_name,
        observed_df.select(*(_cast_to_declared_type(rows, field) for field in schema)),
    )
    metric_values = observation.get
    _raise_on_lossy_casts(
        table_name, schema, {name: metric_values[name] for name in lossy_cast_aggs}
    )
    return WriteResult(
        with_working_names(result.rows),
        result.row_count,
        {name: metric_values[name] for name in metrics},
    )


def _cast_to_declared_type(rows: DataFrame, field: StructField) -> Column:
    name = working_name(field.name)
    value = F.col(name) if name in rows.columns else F.lit(None)
    return value.try_cast(field.dataType).alias(field.name)


def _count_lossy_casts(rows: DataFrame, schema: StructType) -> dict[str, Column]:
    """For each column whose type changes, build an aggregate counting values altered by a round-trip cast."""
    source_types = {field.name: field.dataType for field in rows.schema}
    counts = {}
    for field in schema:
        name = working_name(field.name)
        if source_types.get(name, field.dataType) != field.dataType:
            round_trip = (
                F.col(name).try_cast(field.dataType).try_cast(source_types[name])
            )
            counts[field.name] = F.count_if(~round_trip.eqNullSafe(F.col(name)))
    return counts


def _raise_on_lossy_casts(
    table_name: str, schema: StructType, counts: Mapping[str, int]
) -> None:
    if violations := [
        f"{n} in {name} ({schema[name].dataType.simpleString()})"
        for name, n in counts.items()
        if n
    ]:
        raise DataQualityError(
            f"{table_name} has values that do not fit their declared type: {', '.join(violations)}"
        )
