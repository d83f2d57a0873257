"""Test the named queries against their SQL specifications and on empty tables."""

import inspect
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tests.llm.support import edge_case_documents, read_documents, write_corpus
from tests.support import assert_same_rows

QUERIES = [
    query
    for query in vars(queries).values()
    if inspect.getmodule(query) is queries and callable(query)
]


@pytest.mark.parametrize(
    ("query", "specification"),
    [
        (queries.repeated_passages, "repeated_passages"),
        (queries.line_rule_verdicts, "text_measures"),
        (queries.language_model_scores, "unigram_scores"),
    ],
)
def test_query_matches_sql_specification(
    spark, sample_data, tmp_path, query, specification
):
    rows = edge_case_documents() + [
        (doc_id + 1000, text)
        for doc_id, text in read_documents(sample_data / "sf0.001")
    ]
    data_dir = write_corpus(tmp_path, rows)
    folds = [
        {"doc_id": doc_id, "held_out": zlib.crc32(str(doc_id).encode()) % 7 == 2}
        for doc_id, _ in rows
    ]
    sql = (Path(queries.__file__).parent / "sql" / f"{specification}.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        connection.register("folds", pa.Table.from_pylist(folds))
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).toArrow().num_rows == 0
