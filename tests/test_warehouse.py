"""Tests for star schema data quality checks and warehouse state after a failed check."""

import dataclasses
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.config import DEFAULT_TABLES, DIM_CUSTOMER, FACT, CalendarSettings
from tallyhouse.errors import DataQualityError, MissingDataError
from tallyhouse.model import CUSTOMER, DEFAULT_DATE, PRODUCT, Dimensions
from tallyhouse.plans import warehouse
from tallyhouse.plans.export import export_flat
from tallyhouse.plans.facts import add_surrogate_keys, load_facts
from tallyhouse.plans.warehouse import Warehouse, date_dimension
from tallyhouse.quality.values import quarantine_non_integer_quantities
from tallyhouse.session import create_small_df
from tallyhouse.sources import scratch
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import SCHEMAS, InputTables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    collect_tuples,
    count_rows_read,
    settings,
    silver,
)

INTEGER_QUANTITY_TABLES = {
    **DEFAULT_TABLES,
    FACT: {**DEFAULT_TABLES[FACT], "Quantity": "int32"},
}
SALE = {
    "invoice_date": datetime(2025, 7, 28),
    "customer_id": "C001",
    "stock_code": "P100",
    "quantity": 5.0,
}


def read_table_rows(target):
    return [
        sorted(collect_tuples(table), key=repr)
        for table in vars(target.read()).values()
    ]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    target = Warehouse(
        spark, str(tmp_path_factory.mktemp("warehouse")), INTEGER_QUANTITY_TABLES
    )
    target.refresh(silver(spark, {}))
    return target


@pytest.fixture
def guarded(loaded):
    """Yield a loaded warehouse and assert on teardown that its rows are unchanged."""
    rows_before = read_table_rows(loaded)
    yield loaded
    assert read_table_rows(loaded) == rows_before


@pytest.fixture
def stored(spark):
    return Dimensions(
        create_small_df(
            spark, [(1, DEFAULT_DATE), (2, date(2025, 7, 28))], SCHEMAS["stored_dates"]
        ),
        create_small_df(spark, [(1, "C001", None, "US")], SCHEMAS["stored_customers"]),
        create_small_df(
            spark,
            [(1, "P100", "Widget", 2.0), (5, "P100", "Gadget", 3.0)],
            SCHEMAS["stored_products"],
        ),
    )


def test_date_dimension_covers_calendar_range(spark):
    dates_by_key = {
        row.date_key: tuple(row)[1:] for row in date_dimension(spark).collect()
    }
    assert sorted(dates_by_key) == list(range(1, 9135))
    assert dates_by_key[1] == (DEFAULT_DATE, 1999, 1, 1)
    assert dates_by_key[3624] == (date(2009, 12, 1), 2009, 12, 1)
    assert dates_by_key[9134] == (date(2025, 1, 1), 2025, 1, 1)
    assert date_dimension(spark, CalendarSettings(JAN, FEB)).count() == 33


def test_stored_tables_match_declared_schemas(spark, loaded):
    for name, schema in loaded.schemas.items():
        assert spark.read.parquet(loaded.tables.location(name)).schema == schema


@pytest.mark.parametrize("quantity", [2.5, 2.0**31, float("nan")])
def test_refresh_rejects_non_int32_quantity(spark, guarded, quantity):
    with pytest.raises(DataQualityError, match="1 in Quantity"):
        guarded.refresh(silver(spark, SALE, {"quantity": quantity}))


def test_refresh_rejects_duplicate_dimension_key(spark, guarded, monkeypatch):
    monkeypatch.setattr(
        warehouse,
        "date_dimension",
        lambda *_: date_dimension(spark).withColumn("date_key", F.lit(1)),
    )
    with pytest.raises(DataQualityError, match="Dim_Date repeats a key"):
        guarded.refresh(silver(spark, SALE))


def test_refresh_rejects_fact_with_missing_foreign_key(spark, guarded, monkeypatch):
    monkeypatch.setattr(
        warehouse,
        "date_dimension",
        lambda *_: date_dimension(spark).filter("date_key > 1"),
    )
    with pytest.raises(DataQualityError, match="without_date_key"):
        guarded.refresh(silver(spark, SALE))


def test_refresh_from_missing_snapshot_raises(spark, guarded):
    with pytest.raises(MissingDataError):
        guarded.refresh_from_snapshot(silver(spark, SALE), FEB)


def test_catch_up_keeps_latest_valid_snapshot(spark, tmp_path):
    target = Warehouse(spark, str(tmp_path), INTEGER_QUANTITY_TABLES)
    lines = silver(
        spark,
        {},
        {"load_date": FEB, "quantity": 2.0},
        {"load_date": MAR, "quantity": 0.5},
    )
    rejected_loads = target.catch_up(lines)
    assert list(rejected_loads) == [MAR]
    assert "Quantity" in rejected_loads[MAR]
    assert collect_tuples(target.read().facts.select("quantity")) == [(2,)]


def test_refresh_rejects_surrogate_key_overflow(spark, tmp_path):
    int8_key_tables = {
        name: {**DEFAULT_TABLES[name], "CustomerKey": "int8"}
        for name in (DIM_CUSTOMER, FACT)
    }
    target = Warehouse(spark, str(tmp_path), {**DEFAULT_TABLES, **int8_key_tables})
    with pytest.raises(DataQualityError, match="1 in CustomerKey"):
        target.refresh(silver(spark, *({"customer_id": str(i)} for i in range(128))))
    assert not target.tables.exists()


@pytest.mark.parametrize(("planning", "passes"), [({}, 2), (CLUSTER_LIKE_SETTINGS, 3)])
def test_refresh_scans_lines_once_for_dimensions_and_once_for_facts(
    spark, tmp_path, planning, passes
):
    """When even the date dimension is not broadcast, an extra scan detects skewed dates."""
    sales = [
        {"customer_id": f"C{i % 7}", "stock_code": f"P{i % 11}"} for i in range(5000)
    ]
    lines = scratch.stage(silver(spark, *sales), "silver")
    target = Warehouse(spark, str(tmp_path), calendar=CalendarSettings(JAN, FEB))
    with settings(spark, planning):
        assert (
            count_rows_read(spark, lambda: target.refresh(lines)) // len(sales)
            == passes
        )


# Synthetic data: null and empty keys and strings, a duplicate line, and dimension attributes that change and revert.
EDGE_CASE_SALES = [
    {"line_id": 9, "description": "CUP", "price": 9.0, "country": "FR"},
    {"line_id": 2, "description": None, "price": 3.0, "country": None},
    {"line_id": 2, "description": None, "price": 3.0, "country": None},
    {"line_id": 12, "description": None, "price": 1.0, "country": None},
    {
        "line_id": 5,
        "stock_code": None,
        "description": None,
        "price": None,
        "customer_id": "",
    },
    {"line_id": 6, "stock_code": None, "customer_id": None, "country": None},
    {"line_id": 7, "stock_code": "", "description": "", "customer_id": None},
    {"line_id": None, "stock_code": "C1", "customer_id": "A"},
]


@pytest.mark.parametrize("sales", [EDGE_CASE_SALES, EDGE_CASE_SALES[:4], []])
def test_refresh_builds_each_dimension_member_from_its_first_line(
    spark, tmp_path, sales
):
    lines = silver(spark, *sales)
    result = Warehouse(spark, str(tmp_path)).refresh(lines)
    assert result.row_counts[FACT] == len(sales)
    for dimension, dimension_df in (CUSTOMER, result.star.customers), (
        PRODUCT,
        result.star.products,
    ):
        columns = [dimension.key, dimension.natural_key, *dimension.attributes]
        assert_same_rows(
            dimension_df.select(columns), dimension.build(lines).select(columns)
        )


def test_add_surrogate_keys_resolves_date_customer_and_product(spark, stored):
    dimensions = dataclasses.replace(stored, products=stored.products.limit(1))
    fact_df = add_surrogate_keys(silver(spark, SALE), dimensions)
    assert collect_tuples(
        fact_df.select(
            "date_key", "customer_key", "product_key", "quantity", "price", "line_total"
        )
    ) == [(2, 1, 1, 5, 2.0, 10.0)]


def test_load_facts_rejects_only_loads_with_unknown_dimension_members(
    spark, stored, tmp_path
):
    unknown_product = SALE | {"load_date": FEB, "stock_code": "P999"}
    unknown_customer = SALE | {"load_date": MAR, "customer_id": None}
    lines = silver(
        spark, SALE, SALE | {"load_date": FEB}, unknown_product, unknown_customer
    )
    target = SnapshotTable(spark, str(tmp_path))

    result = load_facts(lines, stored, target)
    assert result.refused == {FEB: ["unknown products"], MAR: ["unknown customers"]}
    assert collect_tuples(result.facts) == [(1, JAN, 2, 1, 1, 5.0, 2.0, 10.0)]
    assert target.load_dates() == [JAN]


@pytest.mark.parametrize(
    ("table", "damage", "reason"),
    [
        (
            "dates",
            lambda df: df.filter("date_key > 1"),
            "the calendar lacks its default day",
        ),
        ("dates", lambda df: df.union(df), "the calendar repeats a day"),
        ("customers", lambda df: df.union(df), "a customer id is stored twice"),
    ],
)
def test_load_facts_rejects_all_loads_when_dimension_is_invalid(
    spark, stored, tmp_path, table, damage, reason
):
    invalid_dimensions = dataclasses.replace(
        stored, **{table: damage(getattr(stored, table))}
    )
    result = load_facts(
        silver(spark, SALE), invalid_dimensions, SnapshotTable(spark, str(tmp_path))
    )
    assert (result.row_count, result.refused) == (0, {JAN: [reason]})


def test_export_partitions_by_month_and_counts_excluded_facts(spark, odd_dir, tmp_path):
    star = InputTables(spark, odd_dir).star
    export = export_flat(star, Table(spark, str(tmp_path)))
    assert 0 < export.facts_left_out == star.facts.count() - export.rows.count()
    assert list(tmp_path.glob("slot_*/rows/year=1999/month=1/*.parquet"))


def test_non_integer_quantities_are_quarantined_unchanged(spark, tmp_path):
    target = TableGroup(spark, str(tmp_path))
    quarantine_non_integer_quantities(
        silver(spark, {"quantity": 3.0}, {"quantity": 2.5}), target
    )
    assert dict(target.read("conforming").dtypes)["quantity"] == "int"
    assert_same_rows(
        target.read("quarantine").select("line_id", "source_quantity", "problem"),
        [(2, 2.5, "fraction")],
    )
