"""Tests for alternative encodings, extra columns and block-stored files. All test files are synthetic."""

from datetime import datetime
from random import Random

import pytest

from tallyhouse.functions.encodings import ENCODINGS
from tallyhouse.model import FIELDS, HEADER_TO_COLUMN
from tallyhouse.plans.landing import to_bronze_lines
from tallyhouse.plans.queries import flexible_source_load
from tallyhouse.session import create_small_df
from tallyhouse.sources import csv_pieces
from tallyhouse.sources.csv_blocks import open_blocks
from tallyhouse.sources.csv_files import open_files
from tallyhouse.sources.csv_folder import open_folder
from tallyhouse.sources.snapshots import SnapshotTable
from tallyhouse.sources.tables import SCHEMAS
from tests import brute_force
from tests.support import (
    HEADER_LINE,
    JAN,
    assert_same_rows,
    read_records,
    collect_tuples,
    write_tables,
)
from tests.test_landing import generate_quote_heavy_file

# In UTF-16, these characters contain newline bytes, either within a character or across character boundaries.
MULTIBYTE_EDGE_CASE_CHARS = "\u0a05\u0100\u0a0a\u010a\U0001f30a"


def split_into_blocks(files, rng):
    """Split each file into randomly sized blocks, some empty, and interleave blocks from different files."""
    remaining = {file_id: content for file_id, (_, content) in enumerate(files)}
    blocks = []
    while remaining:
        file_id, size = rng.choice(list(remaining)), rng.choice([0, 1, 3, 20, 101])
        blocks.append(
            (
                len(blocks) - 50,
                file_id,
                JAN,
                files[file_id][0],
                remaining[file_id][:size],
            )
        )
        remaining[file_id] = remaining[file_id][size:]
        if not remaining[file_id]:
            del remaining[file_id]
    return blocks


def test_sample_exports_match_reference(spark, sample_data, tmp_path):
    blocks = read_records(sample_data / "sf0.01", "file_blocks")
    result_df = flexible_source_load(spark, str(sample_data / "sf0.01"), str(tmp_path))
    assert_same_rows(result_df, brute_force.silver_from_blocks(blocks))
    assert "extra" in SnapshotTable(spark, f"{tmp_path}/bronze").read().columns


def test_parsing_is_independent_of_block_boundaries(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "BROADCAST_BYTES", -1)
    rng = Random(1)
    quote_heavy_csv = (
        generate_quote_heavy_file(rng)
        .decode()
        .replace("a\r", MULTIBYTE_EDGE_CASE_CHARS + "\r")
    )
    wide_csv = f'Note,{HEADER_LINE},"A ""B"""\r\n"€,\n",1,A\r\n\r\nNA,2,,,,,,,,é'
    files = [
        ("UTF8", ("\ufeff\n" + quote_heavy_csv).encode()),
        *(
            ("utf-16", f"\ufeff{text}".encode(codec))
            for codec in ("utf-16le", "utf-16be")
            for text in (quote_heavy_csv, wide_csv)
        ),
        *((codec, wide_csv.encode(codec)) for codec in ("Windows-1252", "ISO-8859-15")),
        ("cp1252", wide_csv.encode("cp1252") + b"\x81"),
        *(
            ("utf-16", wide_csv.encode("utf-16") + suffix)
            for suffix in (b"x", b"\x00\xd8")
        ),
        ("utf-8", wide_csv.encode()[:-1]),
        ("no such encoding", wide_csv.encode()),
        *(
            ("latin1", text.encode())
            for text in (
                "",
                "\n",
                HEADER_LINE,
                "a,b\n1",
                f"{wide_csv},",
                f'{wide_csv}\n"open\n\n',
            )
        ),
    ]
    blocks_df = create_small_df(
        spark, split_into_blocks(files, rng), SCHEMAS["file_blocks"]
    )
    delivery = open_blocks(
        blocks_df, HEADER_TO_COLUMN, extra_columns=True, blocks_per_piece=3
    )

    reference_results = [
        brute_force.read_export(content, encoding) for encoding, content in files
    ]
    assert collect_tuples(delivery.manifest.orderBy("file_id").select("status")) == [
        (status,) for status, _ in reference_results
    ]
    expected = [
        (
            file_id,
            record_no,
            *fields,
            [{"name": name, "value": value} for name, value in extra],
        )
        for file_id, (_, records) in enumerate(reference_results)
        for record_no, (fields, extra) in enumerate(records, 1)
    ]
    assert_same_rows(
        to_bronze_lines(delivery.records).select(
            "file_id", "record_no", *FIELDS, "extra"
        ),
        expected,
    )


def test_deduplication_compares_extra_columns_and_treats_missing_as_null(
    spark, tmp_path
):
    sale = "1,A,MUG,1,12/1/2009,2,C1,UK"
    texts = [
        f"{HEADER_LINE}\n{sale}",
        f"{HEADER_LINE},Channel\n{sale},NA\n{sale},web\n{sale},web",
    ]
    blocks = [
        (index, index - 1, JAN, "utf-8", text.encode())
        for index, text in enumerate(texts)
    ]
    deduplicated_df = flexible_source_load(
        spark, write_tables(tmp_path, file_blocks=blocks)
    )
    line = (JAN, "1", "A", "MUG", 1.0, datetime(2009, 12, 1), 2.0, "C1", "UK")
    assert_same_rows(
        deduplicated_df, [(-1, 1, *line, [], []), (0, 2, *line, ["Channel"], ["web"])]
    )


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_decodes_non_ascii_characters_in_each_encoding(spark, encoding):
    text = (
        bytes(range(128, 256)).decode(encoding, "ignore") or MULTIBYTE_EDGE_CASE_CHARS
    )
    content = f"{HEADER_LINE}\n{text}".encode(encoding)
    files_df = create_small_df(
        spark, [(1, JAN, "f", None, content)], SCHEMAS["invoice_files"]
    )
    assert collect_tuples(
        to_bronze_lines(
            open_files(files_df, HEADER_TO_COLUMN, encoding.upper()).records
        ).select("invoice")
    ) == [(text,)]


def test_open_folder_reads_utf16_and_rejects_files_with_oversized_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_pieces, "MAX_RECORD_BYTES", 400)
    text = f'\ufeff{HEADER_LINE}\n"{MULTIBYTE_EDGE_CASE_CHARS}\n2"\n{MULTIBYTE_EDGE_CASE_CHARS}'
    suffixes = {"a": "", "b": "\n", "c": '\n"' + "line\n" * 100 + '"'}
    for codec in ("utf-16be", "utf-16le"):
        for name, suffix in suffixes.items():
            (tmp_path / f"{codec}-{name}.csv").write_bytes(
                (text + suffix).encode(codec)
            )
    delivery = open_folder(
        spark, str(tmp_path), JAN, HEADER_TO_COLUMN, "utf-16", piece_bytes=7
    )
    assert [row.status for row in delivery.manifest.orderBy("file_id").collect()] == [
        "ok",
        "ok",
        "long_record",
    ] * 2
    assert_same_rows(
        to_bronze_lines(delivery.records).select("invoice"),
        [(f"{MULTIBYTE_EDGE_CASE_CHARS}\n2",), (MULTIBYTE_EDGE_CASE_CHARS,)] * 4,
    )
