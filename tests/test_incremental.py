"""Test that incremental merges are idempotent and match a single merge of all loads."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.incremental import queries
from tallyhouse.incremental.facts import IncrementalStarSchema, remap_keys
from tallyhouse.incremental.history import Scd2Dimension
from tallyhouse.incremental.restatement import CurrentLinesStore, update_monthly_revenue
from tallyhouse.incremental.upserts import extend_calendar, upsert_members
from tallyhouse.model import CUSTOMER, PRODUCT, StarSchema
from tallyhouse.quality.keys import find_orphan_keys
from tallyhouse.sources.published import Table, TableGroup
from tallyhouse.sources.snapshots import SnapshotTable, collect_load_dates
from tallyhouse.sources.tables import InputTables
from tallyhouse.specs import load_spec_sql
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    get_file_mtimes,
    collect_tuples,
    run_sql,
    silver,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return InputTables(spark, odd_dir)


@pytest.fixture(scope="module")
def batches(tables):
    """Split the silver table into three batches of two load dates each, oldest first."""
    load_dates = collect_load_dates(tables.silver)
    return [
        tables.silver.filter(F.col("load_date").isin(load_dates[start : start + 2]))
        for start in (0, 2, 4)
    ]


@pytest.mark.parametrize(
    ("dimension", "stored"), [(CUSTOMER, "customers"), (PRODUCT, "products")]
)
def test_upsert_members_is_idempotent(spark, tables, tmp_path, dimension, stored):
    table = Table(spark, str(tmp_path)).seeded(getattr(tables, stored))
    first_run = upsert_members(table, dimension, tables.silver)
    second_run = upsert_members(table, dimension, tables.silver)
    assert first_run.measures["inserted"] > 0
    assert first_run.measures["updated"] > 0
    assert second_run.measures == {"inserted": 0, "updated": 0}
    assert_same_rows(second_run.rows.drop("action"), first_run.rows.drop("action"))


def test_extend_calendar_is_idempotent(spark, tables, tmp_path):
    table = Table(spark, str(tmp_path)).seeded(tables.dates)
    first_df = extend_calendar(table, tables.silver)
    second_df = extend_calendar(table, tables.silver)
    assert second_df.filter("is_new").isEmpty()
    assert_same_rows(second_df.drop("is_new"), first_df.drop("is_new"))


def test_scd2_version_keys_are_stable_across_merges(
    spark, odd_dir, tables, batches, tmp_path
):
    history = Scd2Dimension(spark, str(tmp_path), CUSTOMER)
    history.start(tables.customers)
    previous_keys = set()
    for batch_df in batches:
        assert len(history.merge(batch_df)) == 2
        keys = set(
            collect_tuples(
                history.read().select("version_key", "customer_id", "version_no")
            )
        )
        assert previous_keys <= keys
        assert len({key for key, _, _ in keys}) == len(keys)
        previous_keys = keys

    mtimes_before = get_file_mtimes(tmp_path)
    assert history.merge(tables.silver) == []
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = run_sql(odd_dir, load_spec_sql(queries.customer_history_merge))
    assert_same_rows(
        history.read().drop("version_key"), expected.drop_columns("version_key")
    )


def test_scd2_rejects_out_of_order_load(spark, tables, batches, tmp_path):
    history = Scd2Dimension(spark, str(tmp_path), CUSTOMER)
    history.start(tables.customers)
    history.merge(batches[1])
    with pytest.raises(DataQualityError, match="arrives after"):
        history.merge(batches[0])


def test_append_preserves_existing_facts_without_creating_duplicates(
    spark, tables, batches, tmp_path
):
    star = IncrementalStarSchema(spark, str(tmp_path))
    star.start(tables.star)
    star.append(batches[0])
    mtimes_before = get_file_mtimes(tmp_path / "opening_facts") | get_file_mtimes(
        next(tmp_path.glob("appended_facts/load_date=*"))
    )
    star.append(batches[1].union(batches[2]))
    all_facts = collect_tuples(star.facts())

    star.start(tables.star)
    appended_df = star.append(batches[1]).rows
    assert_same_rows(star.facts(), all_facts)
    assert len(all_facts) == tables.facts.count() + tables.silver.count()
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert find_orphan_keys(
        StarSchema(
            star.dates.read(), star.customers.read(), star.products.read(), appended_df
        )
    ).isEmpty()


def test_remap_keys_publishes_mappings_and_counts_unmapped_rows(
    spark, tables, tmp_path
):
    target = TableGroup(spark, str(tmp_path))
    result = remap_keys(
        tables.facts, tables.customers, tables.products, tables.silver, target
    )
    assert target.read("product_keys").count() == tables.products.count()
    assert (
        0
        < result.measures["without_new_customer_key"]
        == result.rows.filter("new_customer_key IS NULL").count()
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 0, 2, 1)])
def test_current_lines_are_independent_of_merge_order(
    spark, odd_dir, batches, tmp_path, order
):
    store = CurrentLinesStore(spark, str(tmp_path))
    for index in order:
        store.merge(batches[index])
    assert_same_rows(
        store.read(), run_sql(odd_dir, load_spec_sql(queries.invoice_restatement_merge))
    )


def test_restated_invoice_rewrites_only_affected_partitions(spark, tmp_path):
    store = CurrentLinesStore(spark, str(tmp_path))
    store.merge(
        silver(
            spark,
            {"invoice": "1"},
            {"invoice": "1"},
            {"load_date": FEB, "invoice": "2"},
        )
    )
    february_mtimes = get_file_mtimes(tmp_path / "lines" / f"load_date={FEB}")

    result = store.merge(
        silver(spark, {"line_id": 4, "load_date": MAR, "invoice": "1"})
    )
    assert result.measures == {"load_dates": [JAN, MAR], "superseded": 2}
    assert_same_rows(store.read().select("line_id", "deliveries"), [(3, 1), (4, 2)])
    assert february_mtimes == get_file_mtimes(tmp_path / "lines" / f"load_date={FEB}")


def test_incremental_merge_returns_full_table(spark, tmp_path):
    for line in ({"invoice": "1"}, {"line_id": 2, "load_date": FEB, "invoice": "2"}):
        data_dir = write_tables(
            tmp_path / line["invoice"], silver_lines=collect_tuples(silver(spark, line))
        )
        current_df = queries.invoice_restatement_merge(
            spark, data_dir, f"{tmp_path}/current"
        )
    assert_same_rows(current_df.select("load_date"), [(JAN,), (FEB,)])


def test_merge_retry_after_failed_partition_overwrite_loses_no_rows(
    spark, tmp_path, monkeypatch
):
    store = CurrentLinesStore(spark, str(tmp_path))
    original_write = SnapshotTable.write
    store.merge(silver(spark, {"invoice": "1"}, {"invoice": "2"}))
    february_df = silver(spark, {"line_id": 3, "load_date": FEB, "invoice": "1"})

    def clear_partitions_and_fail(table, rows, load_dates=()):
        if table != store.lines:
            return original_write(table, rows, load_dates)
        original_write(table, rows.limit(0), load_dates)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(SnapshotTable, "write", clear_partitions_and_fail)
        store.merge(february_df)
    store.merge(february_df)
    assert_same_rows(store.read().select("line_id", "deliveries"), [(2, 1), (3, 2)])


def test_update_monthly_revenue_is_order_independent_and_idempotent(
    spark, odd_dir, batches, tmp_path
):
    summary = Table(spark, str(tmp_path))
    for index in (1, 2, 0, 1):
        update_monthly_revenue(summary, batches[index])
    assert_same_rows(
        summary.read(),
        run_sql(odd_dir, load_spec_sql(queries.monthly_revenue_restatement)),
    )
