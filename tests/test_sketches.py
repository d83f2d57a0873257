"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.sketches import estimates, queries
from tallyhouse.sources.published import Table
from tallyhouse.sources.tables import InputTables
from tests.support import MAR, assert_same_rows, bronze, read_records, collect_tuples


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.1")


def test_member_growth_is_within_five_percent(spark, data_dir):
    values = defaultdict(set)
    for line in read_records(data_dir, "bronze_lines"):
        for column in estimates.KEY_COLUMNS:
            values[line["load_date"], column].add(line[column])

    estimated = sorted(collect_tuples(queries.approx_member_growth(spark, data_dir)))
    assert [row[:2] for row in estimated] == sorted(values)
    cumulative_values = defaultdict(set)
    for load_date, column, load_estimate, cumulative_estimate in estimated:
        cumulative_values[column] |= values[load_date, column]
        assert load_estimate == pytest.approx(
            len(values[load_date, column] - {None}), rel=0.05
        )
        assert cumulative_estimate == pytest.approx(
            len(cumulative_values[column] - {None}), rel=0.05
        )


def test_incremental_sketch_updates_match_full_recompute(spark, odd_dir, tmp_path):
    bronze_df = InputTables(spark, odd_dir).bronze
    sketches = Table(spark, str(tmp_path))
    for load_filter in (
        F.col("load_date") < MAR,
        F.col("load_date") >= MAR,
        F.col("load_date") >= MAR,
    ):
        estimates.update_member_sketches(sketches, bronze_df.filter(load_filter))
    assert_same_rows(
        estimates.estimate_member_growth(sketches.read()),
        queries.approx_member_growth(spark, odd_dir),
    )


def test_product_reach_is_within_ten_percent(spark, data_dir):
    buyers = defaultdict(list)
    for line in read_records(data_dir, "silver_lines"):
        if line["stock_code"] is not None:
            for year in (line["invoice_date"].year, None):
                buyers[line["stock_code"], year].append(line["customer_id"])

    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_product_reach(spark, data_dir))
    }
    assert estimated == {
        key: (len(ids), pytest.approx(len(set(ids) - {None}), rel=0.1))
        for key, ids in buyers.items()
    }


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    dates_by_key = {
        row["date_key"]: row["invoice_date"]
        for row in read_records(data_dir, "stored_dates")
    }
    by_month = defaultdict(list)
    for fact in read_records(data_dir, "stored_facts"):
        if day := dates_by_key.get(fact["date_key"]):
            by_month[day.year, day.month].append(fact["quantity"] * fact["price"])

    estimated = collect_tuples(queries.approx_line_value_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimated) == sorted(
        (*month, len(values)) for month, values in by_month.items()
    )
    for year, month, count, *quantiles in estimated:
        values, tolerance = sorted(by_month[year, month]), 0.002 * count + 1
        for percentile, value in zip(estimates.PERCENTILES, quantiles, strict=True):
            first_rank = bisect_left(values, value) + 1
            last_rank = bisect_right(values, value)
            assert first_rank <= last_rank
            assert (
                first_rank - tolerance
                <= percentile / 100 * count
                <= last_rank + tolerance
            )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_ones(spark, data_dir):
    lines = read_records(data_dir, "bronze_lines")
    counts = Counter(
        (column, line[column]) for line in lines for column in estimates.KEY_COLUMNS
    )

    reported = {
        row[:2]: row[2:]
        for row in collect_tuples(queries.approx_heavy_keys(spark, data_dir))
    }
    assert {
        key for key, count in counts.items() if count >= 0.01 * len(lines)
    } <= reported.keys()
    assert ("customer_id", None) in reported
    for key, (estimate, total) in reported.items():
        assert total == len(lines)
        assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = F.col("id") % 1000
    value = (
        F.when(bucket < 10, "heavy")
        .when(bucket < 14, "light")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(1_000_000, numPartitions=40).select(value.alias("invoice"))
    heavy_hitters_df = estimates.find_heavy_hitters(df, columns=["invoice"])
    assert collect_tuples(heavy_hitters_df) == [
        ("invoice", "heavy", pytest.approx(10_000, abs=1_000), 1_000_000)
    ]


def test_all_null_column_has_one_heavy_hitter(spark):
    heavy_hitters_df = estimates.find_heavy_hitters(
        bronze(spark, {"invoice": None}, {"invoice": None}), columns=["invoice"]
    )
    assert collect_tuples(heavy_hitters_df) == [("invoice", None, 2, 2)]
