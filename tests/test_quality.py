"""Tests for data quality audits, covering cases that SQL cannot express or the shared test tables lack."""

from datetime import datetime

from dateutil import parser

from tallyhouse.quality.feeds import (
    find_mojibake_descriptions,
    find_invoice_number_gaps,
)
from tallyhouse.quality.members import find_key_variants
from tallyhouse.quality.queries import free_form_date_parsing
from tallyhouse.quality.values import find_price_outliers
from tests import brute_force
from tests.support import (
    FEB,
    JAN,
    assert_same_rows,
    bronze,
    read_records,
    collect_tuples,
    silver,
)


def test_lenient_date_parsing_matches_dateutil_on_sample_data(spark, sample_data):
    def parse_with_status(text: str | None) -> tuple[datetime | None, str]:
        if text is None:
            return None, "missing"
        try:
            return parser.parse(text), (
                "strict" if brute_force.read_time(text) else "recovered"
            )
        except ValueError:
            return None, "unreadable"

    lines = read_records(sample_data / "sf0.01", "bronze_lines")
    expected = [
        (
            line["line_id"],
            line["invoice_date"],
            *parse_with_status(line["invoice_date"]),
        )
        for line in lines
    ]
    assert {row[-1] for row in expected} == {
        "strict",
        "recovered",
        "unreadable",
        "missing",
    }
    assert_same_rows(
        free_form_date_parsing(spark, str(sample_data / "sf0.01")), expected
    )


def test_repairs_only_mojibake_descriptions(spark):
    # The garbled descriptions are synthetic test data.
    mug, teacup = (
        text.encode().decode("latin1") for text in ("CAFÉ MUG", "茶碗 \U0001f375")
    )
    unaffected = [None, "", "PLAIN", "CAFÉ MUG", "茶碗", "SÃO PAULO", f"{mug} €"]
    lines = [{"description": text} for text in (mug, teacup, *unaffected)] + [
        {"description": mug, "load_date": FEB}
    ]
    expected = [
        (mug, 2, JAN, FEB, "CAFÉ MUG"),
        (teacup, 1, JAN, JAN, "茶碗 \U0001f375"),
    ]
    assert_same_rows(
        find_mojibake_descriptions(bronze(spark, *lines).repartition(2)), expected
    )


def test_finds_invoice_number_gaps_per_series(spark, as_on_a_cluster):
    invoices = [
        "1",
        "2",
        "2",
        "04 ",
        "5",
        "9",
        "C3",
        "C6",
        "9" * 18,
        "9" * 19,
        "7-a",
        "",
        None,
    ]
    gaps_df = find_invoice_number_gaps(
        bronze(spark, *({"invoice": invoice} for invoice in invoices))
    )
    missing_ranges = [
        ("", 3, 3),
        ("", 6, 8),
        ("", 10, 10**18 - 2),
        ("", 10**18, 10**19 - 2),
        ("C", 4, 5),
    ]
    expected = [
        (series, first, last, last - first + 1, None)
        for series, first, last in missing_ranges
    ]
    actual = collect_tuples(
        gaps_df.drop("density", "is_consecutive").orderBy("series", "first_missing")
    )
    assert actual == [(None, None, None, None, 1), *expected]


def test_distinguishes_missing_sales_invoices_from_sparse_credit_notes(spark):
    invoices = [
        *map(str, range(100, 140)),
        *map(str, range(160, 200)),
        "C103",
        "C150",
        "C151",
        "C198",
    ]
    gaps_df = find_invoice_number_gaps(
        bronze(spark, *({"invoice": invoice} for invoice in invoices))
    )
    assert collect_tuples(gaps_df.filter("is_consecutive")) == [
        ("", 140, 159, 20, 0.8, True, None)
    ]
    assert (
        collect_tuples(gaps_df.filter("NOT is_consecutive").select("series", "density"))
        == [("C", 4 / 96)] * 2
    )


def test_key_variants_map_to_most_frequent_spelling(spark):
    ids = ["17.0", "17.0", " 17", "170", "17.00", None]
    variants_df = find_key_variants(
        silver(spark, *({"customer_id": id_} for id_ in ids))
    )
    assert_same_rows(variants_df, [("customer", " 17", "17.0", 1, 2.0)])


def test_price_at_threshold_is_not_an_outlier(spark):
    prices = [0.49, 0.5, 1.0, 1.0, 1.5, 2.5, 3.0, 3.0, 8.0, 8.01]
    outliers_df = find_price_outliers(
        silver(spark, *({"price": price} for price in prices))
    )
    assert_same_rows(
        outliers_df, [(1, "A", 0.49, 2.0, "low"), (10, "A", 8.01, 2.0, "high")]
    )
