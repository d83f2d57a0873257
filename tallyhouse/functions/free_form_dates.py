"""Parse free-form timestamps with month names, dot separators, ordinals, two-digit years and AM/PM.

The time of day is extracted first; the remainder must contain two or three date parts. Ambiguous dates are
parsed as month-first, as in :mod:`tallyhouse.functions.dates`. The system clock is never used: missing
parts come from a reference date supplied by the caller, such as the load date.
Time zone names and offsets are ignored because sale timestamps are in local time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_timestamp

# Start of the 100-year window for two-digit years when no reference date is given.
TWO_DIGIT_YEAR_START = 1969

# English month and weekday names.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

_MONTH = "|".join([*MONTH_NAMES, "sept", *(name[:3] for name in MONTH_NAMES)])
_WEEKDAY = "|".join([*_WEEKDAYS, "tues", "thurs?", *(name[:3] for name in _WEEKDAYS)])
_FILLER_WORD = f"{_WEEKDAY}|at|of|on|the"

# Compact formats without separators: '20091201' or '091201', and '200912010745' with optional seconds.
_START = rf"\A\s*(?:(?:{_WEEKDAY})[\s,]*)?"
_COMPACT_DATE = _START + r"(\d\d|\d{4})(\d\d)(\d\d)(?!\d)"
_COMPACT_DATETIME = _START + r"(\d{8})(?=(?:\d{4}|\d{6})(?!\d))"

# Time of day. Capture groups are hour, minute, second, and 'a' or 'p'; a bare hour requires AM/PM.
_MINUTE_AND_SECOND = r"[:h](\d\d?)(?::(\d\d?(?:[.,]\d+)?)?)?"
_AM_PM_SUFFIX = r"\.?m(?=(?:z|[a-z]{3,4})?\b)"
_AM_PM_LOOKAHEAD = rf"(?=\s*[ap]{_AM_PM_SUFFIX})"
_AM_PM = rf"(?:\s*([ap]){_AM_PM_SUFFIX}\.?)?"
# Treat a short word after the time as a time zone abbreviation, unless it is a month or a filler word.
_ZONE_NAME = rf"(?!(?:{_MONTH}|{_FILLER_WORD})\b)[a-z]{{1,5}}\b"
_ZONE = rf"(?:\s*{_ZONE_NAME})?(?:\s*[+-]\d\d?(?::?\d\d)?\b)?(?:\s*\([a-z]+\))?"
_TIME = rf"(?<![\d:])(\d\d?)(?:{_MINUTE_AND_SECOND}|{_AM_PM_LOOKAHEAD}){_AM_PM}{_ZONE}"

# Ignored tokens: filler words, ordinal suffixes and the 't' separator between an ISO date and time.
_FILLER = rf"\b(?:{_FILLER_WORD})\b|(?<=\d)(?:st|nd|rd|th|t)\b"

# A date part is a number or a month name.
_PART = rf"\d{{1,4}}+(?!\d)|(?:{_MONTH})(?![a-z])"
_SEPARATORS = r"[\s,./'-]*+"
_ONLY_PARTS = rf"\A{_SEPARATORS}(?:(?:{_PART}){_SEPARATORS}){{2,3}}\z"

# A time without colons is only recognized after a full date: ' 0745', or also '07' and '074500' after a 't'.
_FULL_DATE = rf"\A((?:(?:[\s,./'-]|{_FILLER})*+(?:{_PART})){{3}})"
_COMPACT_TIME = rf"{_FULL_DATE}(?:t|,?\s+(?:at\s+)?(?=\d{{4}}))(\d\d)(\d\d)?+(\d\d)?+(?![\d:]|h\d|\s*[ap]{_AM_PM_SUFFIX})"
_DECIMAL_NUMBER = r"\A\s*[+-]?\d*\.\d*\s*\z"


def parse_free_form(text: Column, today: Column | None = None) -> Column:
    """Parse ``text`` as a free-form timestamp, returning null on failure. The strict parser takes precedence.

    A missing year or day is taken from ``today``, with the day clamped to the end of the month. Two-digit years
    resolve to between 50 years before ``today`` and 49 years after. Without ``today``, a missing day defaults to
    the 1st and a missing year yields null. Decimal numbers such as '12.50' are never parsed as dates.
    """
    today = F.lit(None).cast("date") if today is None else today
    lenient_ts = _let(
        _expand_compact_datetime(F.lower(text)),
        lambda normalized: _read(normalized, today),
    )
    return F.coalesce(
        parse_timestamp(text), F.when(~text.rlike(_DECIMAL_NUMBER), lenient_ts)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however many times ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _expand_compact_datetime(text: Column) -> Column:
    """Insert separators into compact formats such as '20091201t0745'."""
    hyphenated = F.regexp_replace(
        F.regexp_replace(text, _COMPACT_DATETIME, "$1t"), _COMPACT_DATE, "$1-$2-$3"
    )
    return F.replace(
        F.regexp_replace(hyphenated, _COMPACT_TIME, "$1 $2:$3:$4"),
        F.lit("::"),
        F.lit(":00"),
    )


def _read(text: Column, today: Column) -> Column:
    date_text = F.regexp_replace(text, rf"(?s){_TIME}(?<tail>.*)", " ${tail}")
    parts = _let(F.regexp_replace(date_text, _FILLER, " "), _extract_date_parts)
    iso_date = _let(
        _let(parts, _resolve_year_month_day), lambda ymd: _format_iso_date(ymd, today)
    )
    return F.concat(iso_date, F.lit(" "), _format_iso_time(text)).try_cast(
        "timestamp_ntz"
    )


def _extract_date_parts(text: Column) -> Column:
    return F.when(text.rlike(_ONLY_PARTS), F.regexp_extract_all(text, F.lit(_PART), 0))


def _resolve_year_month_day(parts: Column) -> Column:
    """Order date parts as [year, month, day]. With only two, one must be a month name or a four-digit year."""
    first, second, third = (F.get(parts, index) for index in range(3))

    def is_month_name(part: Column) -> Column:
        return part.rlike(r"\A[a-z]")

    def is_year(part: Column) -> Column:
        return part.rlike(r"\A(?:\d{3,}|3[2-9]|[4-9]\d)\z")

    def exceeds_twelve(part: Column) -> Column:
        return part.rlike(r"\A(?:1[3-9]|[23]\d)\z")

    def is_year_month(year: Column, month: Column) -> Column:
        return (F.length(year) == 4) & ~is_month_name(year) | is_year(
            year
        ) & is_month_name(month)

    missing = F.lit(None).cast("string")
    two_part_ymd = (
        F.when(is_year_month(first, second), F.array(first, second, missing))
        .when(is_year_month(second, first), F.array(second, first, missing))
        .when(is_month_name(first), F.array(missing, first, second))
        .when(is_month_name(second), F.array(missing, second, first))
    )
    return (
        F.when(third.isNull(), two_part_ymd)
        .when(is_year(first) & is_month_name(third), F.array(first, third, second))
        .when(is_year(first), F.array(first, second, third))
        .when(
            is_month_name(second) | exceeds_twelve(first), F.array(third, second, first)
        )
        .otherwise(F.array(third, first, second))
    )


def _format_iso_date(ymd: Column, today: Column) -> Column:
    year, month, day = ymd[0], ymd[1], ymd[2]
    min_year = F.coalesce(F.year(today) - 50, F.lit(TWO_DIGIT_YEAR_START))
    full_year = (
        F.when(year.isNull(), F.year(today).cast("string"))
        .when(
            year.rlike(r"\A\d\d\z"),
            (min_year + F.pmod(year.try_cast("int") - min_year, 100)).cast("string"),
        )
        .when(year.rlike(r"\A(?!0000)\d{4}\z"), year)
    )
    month_from_name = F.array_position(
        F.lit([name[:3] for name in MONTH_NAMES]), F.substring(month, 1, 3)
    )
    month_number = F.when(
        month_from_name > 0, month_from_name.cast("string")
    ).otherwise(month)

    def append_day(year_month: Column) -> Column:
        last_day = F.dayofmonth(F.last_day(year_month.try_cast("date")))
        default_day = F.least(F.coalesce(F.dayofmonth(today), F.lit(1)), last_day)
        return F.concat(
            year_month, F.lit("-"), F.coalesce(day, default_day.cast("string"))
        )

    return _let(F.concat(full_year, F.lit("-"), month_number), append_day)


def _format_iso_time(text: Column) -> Column:
    hour, minute, second, am_pm = (
        F.regexp_extract(text, _TIME, group) for group in range(1, 5)
    )

    def zero_if_empty(digits: Column) -> Column:
        return F.regexp_replace(digits, r"\A\z", "0")

    def to_24_hour(raw_hour: Column) -> Column:
        pm_offset = F.when(am_pm == "p", 12).otherwise(0)
        return (
            F.when(am_pm == "", raw_hour)
            .when(raw_hour <= 12, raw_hour % 12 + pm_offset)
            .cast("string")
        )

    hour_24 = _let(zero_if_empty(hour).cast("int"), to_24_hour)
    return F.concat(
        hour_24,
        F.lit(":"),
        zero_if_empty(minute),
        F.lit(":"),
        F.translate(zero_if_empty(second), ",", "."),
    )
