"""Test source file ingestion against Python's CSV reader. The malformed files are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tallyhouse.errors import DataQualityError, MissingDataError
from tallyhouse.functions.csv_text import NULL_TOKENS
from tallyhouse.model import FIELDS, HEADER_TO_COLUMN
from tallyhouse.plans.landing import open_rejected_file_log, land, to_bronze_lines
from tallyhouse.plans.queries import bronze_landing, warehouse_end_to_end
from tallyhouse.quality.queries import null_token_counts, source_file_validation
from tallyhouse.session import create_small_df
from tallyhouse.sources import csv_files
from tallyhouse.sources.csv_files import open_files
from tallyhouse.sources.csv_folder import open_folder
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    FEB,
    HEADER_LINE,
    JAN,
    assert_same_rows,
    read_records,
    collect_tuples,
    settings,
    get_shuffle_write_bytes,
    get_staged_bytes,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.01")


@pytest.fixture
def small_splits(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def expected_status_and_counts(content, encoding):
    status, records = brute_force.read_file(content, encoding)
    if status not in ("ok", "no_rows"):
        return status, None, None
    return (
        status,
        len(records),
        sum(len(record) < len(HEADER_TO_COLUMN) for record in records),
    )


def make_delivery(spark, *files):
    rows = [
        (file_id, load_date, "f.csv", None, text.encode())
        for file_id, (load_date, text) in enumerate(files)
    ]
    return open_files(
        create_small_df(spark, rows, SCHEMAS["invoice_files"]), HEADER_TO_COLUMN
    )


def test_bronze_landing_matches_reference(spark, data_dir):
    expected = [
        (file["file_id"], record_no, file["load_date"], *fields)
        for file in read_records(data_dir, "invoice_files")
        for record_no, *fields in brute_force.landed(file)
    ]
    assert_same_rows(bronze_landing(spark, data_dir), expected)


def test_source_file_validation_matches_reference(spark, data_dir):
    files = sorted(
        read_records(data_dir, "invoice_files"), key=lambda file: file["file_id"]
    )
    first_id_by_content = {
        file["file_bytes"]: file["file_id"] for file in reversed(files)
    }
    expected = [
        (
            file["file_id"],
            *expected_status_and_counts(file["file_bytes"], file["file_encoding"]),
            first_id_by_content[file["file_bytes"]],
        )
        for file in files
    ]
    assert_same_rows(source_file_validation(spark, data_dir), expected)


def test_null_token_counts(spark, data_dir):
    occurrences = defaultdict(list)
    for file in read_records(data_dir, "invoice_files"):
        for record in brute_force.read_file(file["file_bytes"], file["file_encoding"])[
            1
        ]:
            for column, text in record.items():
                if text in NULL_TOKENS:
                    occurrences[column, text].append(file["file_id"])
    expected = [
        (*key, len(file_ids), len(set(file_ids)))
        for key, file_ids in occurrences.items()
    ]
    assert_same_rows(null_token_counts(spark, data_dir), expected)


def test_end_to_end_load_matches_reference_and_is_idempotent(spark, data_dir, tmp_path):
    expected = brute_force.fact_from_files(read_records(data_dir, "invoice_files"))
    for _ in range(2):
        assert_same_rows(warehouse_end_to_end(spark, data_dir, str(tmp_path)), expected)


def test_long_fields_and_files_are_not_truncated(spark):
    description = 'say "hi",\n' * 100_000
    long_field_csv = f'{HEADER_LINE}\n1,A,"{description.replace(chr(34), 2 * chr(34))}"'
    many_records_csv = HEADER_LINE + '\n\n1,"A",B' * 100_000
    lines_df = to_bronze_lines(
        make_delivery(spark, (JAN, long_field_csv), (FEB, many_records_csv)).records
    )
    assert (
        lines_df.filter("file_id = 0").select("description").first().description
        == description
    )
    assert lines_df.filter("file_id = 1").count() == 100_000


def test_large_file_is_landed_by_multiple_tasks(
    spark, as_on_a_cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_TASK", 10)
    bronze = SnapshotTable(spark, f"{tmp_path}/bronze")
    file_log = SnapshotTable(spark, f"{tmp_path}/log")
    landed_df = land(
        make_delivery(spark, (JAN, "\n".join([HEADER_LINE, *map(str, range(1, 301))]))),
        bronze,
        file_log,
    ).rows
    assert len(landed_df.inputFiles()) > 4
    assert_same_rows(
        landed_df.select("record_no", "invoice"),
        [(record_no, str(record_no)) for record_no in range(1, 301)],
    )


def test_rejected_files_are_logged_and_rerun_preserves_other_partitions(
    spark, tmp_path, caplog
):
    bronze = SnapshotTable(spark, f"{tmp_path}/bronze")
    file_log = SnapshotTable(spark, f"{tmp_path}/log")
    land(
        make_delivery(
            spark,
            (JAN, f"{HEADER_LINE}\n1"),
            (FEB, f"{HEADER_LINE}\n2"),
            (FEB, "a,b\n3"),
        ),
        bronze,
        file_log,
    )
    assert "refused 1 of 3 files {'bad_header': 1}" in caplog.text
    assert_same_rows(file_log.read([FEB]).select("status"), [("ok",), ("bad_header",)])

    land(make_delivery(spark, (FEB, f"{HEADER_LINE}\n4")), bronze, file_log)
    assert_same_rows(
        bronze.read().select("load_date", "invoice"), [(JAN, "1"), (FEB, "4")]
    )


def test_invalid_file_fails_landing_when_configured(spark, tmp_path):
    bronze = SnapshotTable(spark, f"{tmp_path}/bronze")
    file_log = SnapshotTable(spark, f"{tmp_path}/log")
    with pytest.raises(DataQualityError, match="open_quote"):
        land(
            make_delivery(spark, (JAN, f"{HEADER_LINE}\n1"), (JAN, '"')),
            bronze,
            file_log,
            fail_on_unsound=True,
        )
    assert bronze.load_dates() == []


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(MissingDataError):
        bronze_landing(spark, str(tmp_path))
    with pytest.raises(MissingDataError):
        open_folder(spark, f"{tmp_path}/absent.csv", JAN, HEADER_TO_COLUMN)


def test_empty_delivery_keeps_bronze_and_file_log_consistent(spark, tmp_path):
    bronze = SnapshotTable(spark, f"{tmp_path}/bronze")
    file_log = SnapshotTable(spark, f"{tmp_path}/log")
    land(make_delivery(spark, (JAN, f"{HEADER_LINE}\n1")), bronze, file_log)
    land(make_delivery(spark, (JAN, HEADER_LINE), (FEB, HEADER_LINE)), bronze, file_log)
    assert_same_rows(bronze.read().select("load_date", "invoice"), [(JAN, "1")])
    assert_same_rows(
        file_log.read().select("load_date", "data_records"), [(JAN, 1), (FEB, 0)]
    )
    assert_same_rows(
        open_rejected_file_log(file_log).read().select("load_date", "status"),
        [(JAN, "no_rows")],
    )


def test_large_file_content_is_not_shuffled_or_staged(spark, as_on_a_cluster, tmp_path):
    rng = Random(0)
    descriptions = (
        rng.randbytes(200).hex() + "\n" * (index % 9 == 0) for index in range(10_000)
    )
    records = [
        f'{index},A,"{description}"' for index, description in enumerate(descriptions)
    ]
    file_size = (tmp_path / "large.csv").write_text("\n".join([HEADER_LINE, *records]))
    bronze = SnapshotTable(spark, f"{tmp_path}/bronze")
    file_log = SnapshotTable(spark, f"{tmp_path}/log")
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    staged_bytes_before = get_staged_bytes(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        delivery = open_folder(
            spark, f"{tmp_path}/large.csv", JAN, HEADER_TO_COLUMN, piece_bytes=100_000
        )
    assert land(delivery, bronze, file_log).row_count == len(records)
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < file_size / 20
    assert get_staged_bytes(spark) - staged_bytes_before < file_size / 10
    assert bronze.read().filter("record_no - 1 != invoice").isEmpty()


def generate_quote_heavy_file(rng):
    """Generate CSV bytes with most lines inside quoted fields, many resembling records or the start of a field."""

    def generate_field():
        text = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "a", "é", "\ufeff"], k=rng.randrange(8)
            )
        )
        return rng.choice(['"' + text.replace('"', '""') + '"', '7" wide', ""])

    records = [
        ",".join(generate_field() for _ in range(rng.choice([3, 8]))) for _ in range(60)
    ]
    return "\n".join([HEADER_LINE, *records]).encode()


@pytest.mark.parametrize("piece_bytes", [1, 100, 100_000])
def test_open_folder_is_independent_of_split_boundaries(
    spark, odd_dir, tmp_path, piece_bytes, small_splits
):
    contents = [file["file_bytes"] for file in read_records(odd_dir, "invoice_files")]
    contents += [generate_quote_heavy_file(Random(seed)) for seed in range(5)]
    for file_id, content in enumerate(contents, 1):
        (tmp_path / f"{file_id:03} at 100% [v2].csv").write_bytes(content)

    delivery = open_folder(
        spark, str(tmp_path), JAN, HEADER_TO_COLUMN, "utf-8", piece_bytes
    )
    manifest_df = delivery.manifest.orderBy("file_id").select(
        "status", "data_records", "short_records"
    )
    assert collect_tuples(manifest_df) == [
        expected_status_and_counts(content, "utf-8") for content in contents
    ]
    expected = [
        (file_id, *record)
        for file_id, content in enumerate(contents, 1)
        for record in brute_force.landed(
            {"file_bytes": content, "file_encoding": "utf-8"}
        )
    ]
    assert_same_rows(
        to_bronze_lines(delivery.records).select("file_id", "record_no", *FIELDS),
        expected,
    )
