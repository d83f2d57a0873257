"""Key uniqueness checks. Null is treated as a regular value, so two nulls count as duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count ``occurrences`` per ``column_name`` and ``value`` (cast to string) for all columns in a single pass."""
    as_strings = df.select(*(F.col(name).cast("string") for name in columns))
    unpivoted = as_strings.unpivot([], list(columns), "column_name", "value")
    return unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("occurrences")
    )


def repeated_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the :func:`value_counts` rows for duplicate values."""
    return value_counts(df, *columns).filter(F.col("occurrences") > 1)


def require_unique(df: DataFrame, table: str, *columns: str) -> None:
    """Raise ``DataQualityError`` unless each of ``columns`` is individually unique."""
    require_no_violations(repeated_values(df, *columns), f"{table} repeats a key")


def unique_key_audit(table: str, *columns: str) -> Callable[[DataFrame], None]:
    """Return an audit callback that runs :func:`require_unique` on a table before it is published."""
    return lambda df: require_unique(df, table, *columns)


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with an example row if ``violations`` is not empty."""
    if (example := violations.first()) is not None:
        raise DataQualityError(f"{message}, for example {example.asDict()}")
