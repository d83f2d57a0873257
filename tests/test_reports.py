"""Tests for report ties and thresholds, where floating-point summation error could change the result."""

from tallyhouse.reports import products, sales
from tallyhouse.session import create_small_df
from tallyhouse.sources.tables import SCHEMAS, InputTables
from tests.support import APR, FEB, JAN, MAR, get_physical_plan, collect_tuples


def facts(spark, *prices_by_key):
    """Build one fact row of quantity 1 per price, using the index of its price list as the date and product key."""
    rows = [
        (key, 1, key, 1, price)
        for key, prices in enumerate(prices_by_key)
        for price in prices
    ]
    return create_small_df(spark, rows, SCHEMAS["stored_facts"])


def test_best_months_ignores_float_error_and_breaks_ties_by_earliest_month(spark):
    dates_df = create_small_df(
        spark, list(enumerate([JAN, FEB, MAR, APR])), SCHEMAS["stored_dates"]
    )
    best_months_df = sales.best_months(
        facts(spark, [0.3], [0.3], [0.1, 0.2], [0.3001]), dates_df
    )
    assert [month for _, month, _ in collect_tuples(best_months_df)] == [4, 1, 2]


def test_product_starting_at_abc_threshold_gets_lower_class(spark):
    products_df = create_small_df(
        spark,
        [(key, str(key), None, None) for key in range(3)],
        SCHEMAS["stored_products"],
    )

    def classify(*prices_by_key):
        return [
            row[-1]
            for row in sorted(
                collect_tuples(
                    products.abc_classes(facts(spark, *prices_by_key), products_df)
                )
            )
        ]

    assert classify([0.24], [0.045], [0.015]) == ["A", "B", "C"]
    assert classify([0.2399], [0.045], [0.0151]) == ["A", "A", "B"]
    assert classify([1.0], [-1.0]) == [None, None]


def test_month_filter_is_pushed_down_to_fact_scan(spark, sample_data):
    tables = InputTables(spark, str(sample_data / "sf0.001"))
    plan = get_physical_plan(sales.month_revenue(tables.facts, tables.dates, 2009, 12))
    assert "GreaterThanOrEqual(date_key" in plan
    assert "ReadSchema: struct<date_key:bigint,quantity:int,price:double>" in plan
