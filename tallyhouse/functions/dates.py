"""Parse ISO and slash-separated sale timestamps, and extract date parts.

Timestamps are timezone-naive. Results do not depend on the session time zone or the current date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_SLASHED_END = rf"/(\d\d?)/({_YEAR})((?: \d\d?:\d\d(?::\d\d)?)?)\s*\z"

_ISO = rf"\A\s*{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)?\s*\z"
_MONTH_FIRST = rf"\A\s*(1[0-2]|0?\d){_SLASHED_END}"
_DAY_FIRST = rf"\A\s*(1[3-9]|[23]\d){_SLASHED_END}"


def parse_timestamp(text: Column) -> Column:
    """Parse ``text`` as a timestamp, returning null on failure.

    Accepts ``yyyy-MM-dd`` and ``M/d/yyyy``, each with an optional time. A slash-separated date is parsed as
    day-first if its first number exceeds 12. Invalid dates and times return null instead of rolling over.
    """
    iso_text = (
        F.when(
            text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
        )
        .when(text.rlike(_ISO), text)
        .when(text.rlike(_DAY_FIRST), F.regexp_replace(text, _DAY_FIRST, "$3-$2-$1$4"))
    )
    return iso_text.try_cast("timestamp_ntz")


def classify_date_format(text: Column, parsed: Column) -> Column:
    """Classify how ``text`` was parsed: 'missing', 'unreadable', 'iso', 'day_first' or 'month_first'."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "unreadable")
        .when(~text.contains("/"), "iso")
        .when(text.rlike(_DAY_FIRST), "day_first")
        .otherwise("month_first")
    )


def is_midnight(timestamp: Column) -> Column:
    """Check whether a timezone-naive timestamp is exactly midnight."""
    return timestamp == timestamp.cast("date").cast("timestamp_ntz")


def year_and_month(date_col: Column | str) -> list[Column]:
    """Return ``year`` and ``month`` columns cast to the warehouse types."""
    return [
        F.year(date_col).cast("smallint").alias("year"),
        F.month(date_col).cast("tinyint").alias("month"),
    ]


def date_parts(date_col: Column | str) -> list[Column]:
    """Return ``year``, ``month`` and ``day`` columns cast to the warehouse types."""
    return [
        *year_and_month(date_col),
        F.dayofmonth(date_col).cast("tinyint").alias("day"),
    ]


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start_date(month_index: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.make_date(F.floor(month_index / 12), F.pmod(month_index, 12) + 1, F.lit(1))
