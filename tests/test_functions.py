"""Test column expressions against hand-picked cases and independent reference parsers."""

import hmac
import math
from datetime import datetime, timedelta
from random import Random

import pytest
from dateutil import parser
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tallyhouse.errors import ConfigError
from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.free_form_dates import parse_free_form
from tallyhouse.functions.numbers import integer_cast_error, parse_number
from tallyhouse.functions.tokens import hmac_sha256
from tallyhouse.session import create_small_df
from tests import brute_force, odd_tables
from tests.support import get_physical_plan, settings


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = create_small_df(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    ).repartition(2)
    return (
        input_df.select("position", column_fn(F.col("value")))
        .toArrow()
        .sort_by("position")[1]
        .to_pylist()
    )


def generate_mutations(seeds, alphabet, count):
    rng = Random(1)
    for _ in range(count):
        text = rng.choice(seeds)
        offset = rng.randrange(len(text) + 1)
        yield text[:offset] + rng.choice(["", *alphabet]) + text[
            offset + rng.randrange(2) :
        ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Pacific/Apia"])
def test_parse_timestamp_matches_reference_in_any_time_zone(spark, zone):
    texts = [
        *odd_tables.PARSEABLE_DATES,
        *odd_tables.UNPARSEABLE_DATES,
        "12/30/2011 12:00",
    ]
    texts += generate_mutations(
        odd_tables.PARSEABLE_DATES, "0123456789/-: T\x0b\x0c\x85\x1f", 3000
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(spark, parse_timestamp, texts) == list(
            map(brute_force.read_time, texts)
        )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_matches_reference(spark, ansi):
    texts = [
        *odd_tables.NUMBERS,
        *odd_tables.BAD_NUMBERS,
        "9" * 400,
        "1" * 50_000 + "x",
    ]
    texts += generate_mutations(
        odd_tables.NUMBERS, "0123456789+-.eEdf \x0b\x85\x00", 2000
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_number, texts) == list(
            map(brute_force.read_number, texts)
        )


def test_integer_cast_error_flags_fractional_and_out_of_range_values(spark):
    cases = {
        0.0: None,
        -(2.0**31): None,
        2.0**31 - 1: None,
        -2.5: "fraction",
        2.0**31 - 0.5: "out_of_range",
        -math.inf: "out_of_range",
        math.nan: "out_of_range",
    }
    assert evaluate(
        spark, lambda value: integer_cast_error(value, IntegerType()), cases, "double"
    ) == list(cases.values())


def test_parse_free_form_matches_dateutil(spark):
    date_formats = [
        *(
            "%b %-d, %Y",
            "%B %-d %Y",
            "%-d %b %Y",
            "%d-%b-%y",
            "%d%b%Y",
            "%A, %B %-d, %Y",
            "%a %-d %B %Y",
        ),
        *(
            "%-d.%-m.%Y",
            "%d.%m.%y",
            "%m-%d-%Y",
            "%-m/%-d/%y",
            "%Y/%m/%d",
            "%Y.%-m.%-d",
            "%Y-%b-%d",
            "%Y%m%d",
        ),
        *("%-dth of %B %Y", "%Y %B %-d", "%b %-d '%y", "%b. %-d, %y"),
    ]
    time_formats = [
        *(
            "",
            " %H:%M",
            " %-H:%M:%S",
            " %-I:%M %p",
            " %-I%p",
            " at %-I:%M:%S%p",
            " %H:%M:%S.%f",
            " %Hh%M",
        ),
        *(" %H:%M UTC", " %H:%M:%S +02:00", "T%H:%M:%SZ"),
    ]
    datetime_formats = [
        "%a %b %d %H:%M:%S %Y",
        "%Y%m%dT%H%M%S",
        "%Y%m%d%H%M",
        "%H:%M %-d %b %Y",
        "%-I:%M %p on %B %-d, %Y",
    ]
    rng = Random(2)
    texts = [
        (datetime(1995, 1, 1) + timedelta(days=rng.uniform(0, 30 * 365))).strftime(fmt)
        for fmt in [
            date_fmt + time_fmt
            for date_fmt in date_formats
            for time_fmt in time_formats
        ]
        + datetime_formats
        for _ in range(6)
    ]
    parsed = dict(zip(texts, evaluate(spark, parse_free_form, texts), strict=True))
    assert parsed == {text: parser.parse(text, ignoretz=True) for text in texts}


def test_parse_free_form_does_not_depend_on_current_date(spark):
    cases = {
        "December 2009": datetime(2009, 12, 1),
        "2009-12": datetime(2009, 12, 1),
        "1/2/68": datetime(2068, 1, 2),
        "1/2/69": datetime(1969, 1, 2),
        "SEPT 3RD 2010 12 A.M.": datetime(2010, 9, 3),
        "December 1": None,
        "7:45": None,
        "Tuesday": None,
    }
    assert evaluate(spark, parse_free_form, cases) == list(cases.values())


def test_parse_free_form_handles_time_zones_and_compact_times(spark):
    texts = [
        "12/1/2009 7:45 AEST",
        "1 Dec 2009 07:45 JST",
        "2009-12-01 07:45:00,123",
        "2009-12-01T07",
    ]
    texts += [
        "1 Dec 2009 0745",
        "Tue, 01 Dec 2009 07:45:00 +0000 (UTC)",
        "20091201T074530+0100",
        "20091201 0745",
    ]
    texts += [
        "1st of Dec, 2009 at 0745 CET",
        "2009.12.1T0745Z",
        "Dec 1 2009, 7 p.m. EST",
    ]
    assert evaluate(spark, parse_free_form, texts) == [
        parser.parse(text, ignoretz=True) for text in texts
    ]


def test_parse_free_form_fills_missing_parts_from_reference_date(spark):
    cases = {
        "3rd of March": datetime(2010, 3, 3),
        "Sept. 12": datetime(2010, 9, 12),
        "Feb 2009": datetime(2009, 2, 28),
        "3/2009": datetime(2009, 3, 31),
        "2008-02": datetime(2008, 2, 29),
        "1-2-59": datetime(2059, 1, 2),
        "1.2.60 0745": datetime(1960, 1, 2, 7, 45),
        **dict.fromkeys(
            ["29 Feb", "13/2009", "12.50", "5.99", "12.2009", "12/50", "May June"]
        ),
    }
    reference_date = F.lit(datetime(2010, 1, 31).date())
    assert evaluate(
        spark, lambda text: parse_free_form(text, reference_date), cases
    ) == list(cases.values())


def test_parse_free_form_returns_null_for_invalid_dates_without_raising(spark):
    invalid_dates = [
        None,
        "",
        "########",
        "not recorded",
        "2/30/2010 10:15",
        "0000-00-00 00:00:00",
        "6/9/2010 25:10",
    ]
    invalid_dates += ["13/13/2009", "Feb 29, 2009", "1 May June", "1 2 3 2009"]
    invalid_dates += ["1 Dec 2009 13:00 pm", "1 Dec 2009 7:45 8:00"]
    assert set(evaluate(spark, parse_free_form, invalid_dates)) == {None}

    mutated_dates = list(
        generate_mutations(
            ["Dec 1st, 2009 7:45 pm", *odd_tables.PARSEABLE_DATES],
            "0123456789/-:., ahmpt\n٣",
            3000,
        )
    )
    for text, parsed in zip(
        mutated_dates, evaluate(spark, parse_free_form, mutated_dates), strict=True
    ):
        assert brute_force.read_time(text) in (None, parsed)


# These are dummy secrets used only for testing.
@pytest.mark.parametrize(
    "secret", [b"made-up", b"longer than one block of the hash " * 3]
)
def test_hmac_sha256_matches_standard_library(spark, secret):
    texts = ["17", "17 ", "", "É\U0001f375"]
    tokens = evaluate(
        spark, lambda text: hmac_sha256(spark, text, secret), [*texts, None]
    )
    assert tokens == [
        *(hmac.digest(secret, text.encode(), "sha256").hex() for text in texts),
        None,
    ]


def test_hmac_key_is_not_exposed_in_physical_plan(spark):
    secret = b"made-up"
    plan = get_physical_plan(
        spark.range(3).select(hmac_sha256(spark, F.col("id").cast("string"), secret))
    )
    assert bytes(byte ^ 0x36 for byte in secret).hex() not in plan.lower()
    with pytest.raises(ConfigError):
        hmac_sha256(spark, F.lit("17"), b"")
