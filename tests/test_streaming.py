"""Tests for the streaming jobs. Restart tests add files out of order over three runs and replay the second batch."""

import shutil
from pathlib import Path
from urllib.parse import unquote

import pytest

from tallyhouse.session import create_small_df
from tallyhouse.sources.tables import SCHEMAS, InputTables
from tallyhouse.specs import load_spec_sql
from tallyhouse.streaming import queries
from tallyhouse.streaming.base import read_stream, watch_folder
from tallyhouse.streaming.ingest import FileLanding, FolderLanding
from tallyhouse.streaming.star import DimensionUpsert, FactLoad
from tallyhouse.streaming.totals import BestSellers, DailyRevenue
from tests import brute_force
from tests.support import (
    HEADER_LINE,
    assert_same_rows,
    read_records,
    collect_tuples,
    run_sql,
    settings,
    silver,
    write_tables,
)


def run_with_restarts(spark, query, table, source_dir, work_dir):
    """Run the query three times, adding one input file each time, and return the result of each run."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (data_dir / f"{table}.parquet").mkdir()
    results = []
    for part in (2, 0, 1):
        shutil.copy(
            Path(source_dir) / f"{table}.parquet" / f"{part}.parquet",
            data_dir / f"{table}.parquet",
        )
        results.append(collect_tuples(query(spark, str(data_dir), str(output_dir))))
        if len(results) == 2:
            # Simulate a crash between the batch write and its checkpoint commit, so the next run replays the batch.
            for name in ("1", ".1.crc"):
                (output_dir / "checkpoint" / "commits" / name).unlink()
    return results


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.stream_silver_cleaning, "bronze_lines"),
        (queries.stream_quality_counts, "bronze_lines"),
        (queries.stream_fact_load, "silver_lines"),
        (queries.stream_daily_revenue, "silver_lines"),
        (queries.stream_best_sellers, "stored_facts"),
    ],
)
def test_restarts_and_replays_do_not_change_result(
    spark, odd_dir, tmp_path, query, table
):
    first, _, last = run_with_restarts(spark, query, table, odd_dir, tmp_path)
    assert first != last
    assert_same_rows(last, run_sql(odd_dir, load_spec_sql(query)))


def test_surrogate_keys_are_consecutive_and_stable(spark, sample_data, tmp_path):
    lines = [
        tuple(line.values())
        for line in read_records(sample_data / "sf0.001", "silver_lines")[::7]
    ]
    source_dir = write_tables(tmp_path / "source", silver_lines=lines)
    results = run_with_restarts(
        spark, queries.stream_dimension_upsert, "silver_lines", source_dir, tmp_path
    )

    first, second, last = (
        {(dimension, key, member) for dimension, _, key, member, *_ in rows}
        for rows in results
    )
    assert first < second < last
    for name in ("customer", "product"):
        keys = sorted(key for dimension, key, _ in last if dimension == name)
        assert keys == list(range(1, len(keys) + 1))
    expected = run_sql(
        source_dir, load_spec_sql(queries.stream_dimension_upsert)
    ).drop_columns("member_key")
    assert_same_rows([row[:2] + row[3:] for row in results[-1]], expected)


def test_ingests_each_file_once_and_quarantines_invalid_files(spark, odd_dir, tmp_path):
    ingested = run_with_restarts(
        spark, queries.stream_file_landing, "invoice_files", odd_dir, tmp_path
    )[-1]

    rows_by_file = {}
    for file in read_records(odd_dir, "invoice_files"):
        encoding = "latin1" if file["file_encoding"] is None else file["file_encoding"]
        status = brute_force.read_file(file["file_bytes"], encoding)[0]
        rows_by_file[file["file_name"], encoding, status, file["file_bytes"]] = (
            brute_force.landed(file)
        )

    assert_same_rows(
        ingested,
        [(name, *row) for (name, *_), rows in rows_by_file.items() for row in rows],
    )
    quarantined_df = FileLanding(spark, f"{tmp_path}/output").quarantined()
    assert_same_rows(
        quarantined_df,
        [file_key for file_key in rows_by_file if file_key[2] not in ("ok", "no_rows")],
    )


def test_ingests_csv_files_as_they_arrive_in_watched_directory(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    job = FolderLanding(spark, f"{tmp_path}/output", "utf-8")
    file_names = ("a.csv", "b at 100% [v2].csv")
    for name in file_names:
        (input_dir / name).write_bytes(f"{HEADER_LINE}\n1,A,CAFÉ".encode())
        ingested_df = job.catch_up(watch_folder(spark, str(input_dir)))
    actual = [
        (unquote(Path(line.file_name).name), line.description)
        for line in ingested_df.collect()
    ]
    assert_same_rows(actual, [(name, "CAFÉ") for name in file_names])


def test_unmatched_lines_are_quarantined_with_missing_key_names(
    spark, odd_dir, tmp_path
):
    tables = InputTables(spark, odd_dir)
    job = FactLoad(spark, str(tmp_path), tables.dimensions)
    facts_df = job.catch_up(
        read_stream(
            spark,
            tables.path("silver_lines"),
            SCHEMAS["silver_lines"],
            files_per_batch=2,
        )
    )

    quarantined_df = job.quarantine.read()
    assert_same_rows(
        facts_df.select("line_id").union(quarantined_df.select("line_id")),
        tables.silver.select("line_id"),
    )
    reasons = {row.missing_keys for row in quarantined_df.collect()}
    assert reasons == {"customer_key", "product_key", "customer_key,product_key"}


def test_job_runs_with_processing_time_trigger_on_single_file(
    spark, sample_data, tmp_path
):
    tables = InputTables(spark, str(sample_data / "sf0.001"))
    job = DailyRevenue(spark, str(tmp_path))
    query = job.start(
        read_stream(spark, tables.path("silver_lines"), SCHEMAS["silver_lines"]),
        every="1 second",
    )
    query.processAllAvailable()
    query.stop()
    assert_same_rows(
        job.read(),
        run_sql(tables.data_dir, load_spec_sql(queries.stream_daily_revenue)),
    )


def test_large_backlog_is_split_into_micro_batches(spark, odd_dir, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        cleaned_df = queries.stream_silver_cleaning(spark, odd_dir, str(tmp_path))
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 3
    assert_same_rows(
        cleaned_df, run_sql(odd_dir, load_spec_sql(queries.stream_silver_cleaning))
    )


@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("stream_")]
)
def test_empty_source_directory_returns_no_rows(spark, empty_dir, tmp_path, name):
    for table in SCHEMAS:
        (tmp_path / f"{table}.parquet").mkdir()
    query = getattr(queries, name)
    result = query(spark, str(tmp_path)).toArrow()
    assert result.num_rows == 0
    if sql := load_spec_sql(query):
        assert result.schema.types == run_sql(empty_dir, sql).schema.types


def test_dimension_upsert_writes_only_new_members(spark, tmp_path):
    job = DimensionUpsert(spark, str(tmp_path))
    job.write_batch(silver(spark, *({"customer_id": f"C{i}"} for i in range(20))), 0)
    job.write_batch(
        silver(spark, {"line_id": 50}, {"line_id": 51, "customer_id": "new"}), 1
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/customers/batch=1"), [("new", 21, 51, "UK")]
    )
    assert not (tmp_path / "products" / "batch=1").exists()


def test_best_sellers_handle_compaction_and_decrease_in_top_product_total(
    spark, tmp_path
):
    products_df = create_small_df(
        spark,
        [(key, f"P{key}", None, None) for key in (1, 2, 3)],
        SCHEMAS["stored_products"],
    )
    job = BestSellers(spark, str(tmp_path), products_df, count=1)
    top_sellers = []
    job.units.batches_per_base = 2
    for batch_id, units_by_product in enumerate(
        [{1: 9, 2: 5}, {3: 4}, {3: 2}, {1: -8}, {2: 2}]
    ):
        facts = [
            (1, 1, key, quantity, 1.0) for key, quantity in units_by_product.items()
        ]
        job.write_batch(
            create_small_df(spark, facts, SCHEMAS["stored_facts"]), batch_id
        )
        top_sellers += collect_tuples(
            job.read().select("product_id", "total_units_sold")
        )
    assert top_sellers == [("P1", 9), ("P1", 9), ("P1", 9), ("P3", 6), ("P2", 7)]
    assert job.units.entries().count() == 3
