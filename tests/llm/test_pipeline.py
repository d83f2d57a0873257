"""End-to-end tests for the five-stage corpus pipeline. The low-quality and duplicate documents are synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.sources import scratch
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
    write_corpus,
)


def generate_low_quality_text(seed):
    return generate_prose(seed).upper().replace(" ", "!! ")


def test_each_stage_handles_target_cases_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_prose(doc_id, 300) for doc_id in range(30)}
    low_quality_docs = {
        doc_id: generate_low_quality_text(doc_id) for doc_id in range(30, 50)
    }
    passage = "\n".join(clean_docs[2].split("\n")[2:4])
    dirty_docs = {
        50: generate_prose(50, 10),
        51: f"Home | News | Contact\n{generate_prose(51, 300)}",
        52: clean_docs[1].replace("the", "The"),
        53: f"{generate_prose(53, 300)}\n{passage}\n{generate_prose(54)}",
        54: passage,
    }
    rows = [*clean_docs.items(), *low_quality_docs.items(), *dirty_docs.items()]
    data_dir = write_corpus(
        tmp_path, rows, [(doc_id, int(doc_id < 30)) for doc_id in range(5, 45)]
    )
    packed_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")

    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for table in tables:
        assert table.column_names == ["doc_id", "text", "lang", "n_chars"]
        assert all(row["n_chars"] == len(row["text"]) for row in table.to_pylist())
    classified, cleaned, doc_deduped, passage_deduped = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )
    assert classified == clean_docs | dirty_docs
    assert cleaned == clean_docs | {
        51: generate_prose(51, 300),
        52: dirty_docs[52],
        53: dirty_docs[53],
        54: passage,
    }
    assert doc_deduped == {
        doc_id: text for doc_id, text in cleaned.items() if doc_id != 52
    }
    assert passage_deduped == clean_docs | {
        51: generate_prose(51, 300),
        53: f"{generate_prose(53, 300)}\n{generate_prose(54)}",
    }
    assert {row.doc_id for row in packed_df.collect()} == passage_deduped.keys()


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        (None, generate_prose(20)),
        (200, generate_prose(21, 20_000)),
        (200, generate_prose(21, 20_000)),
        (200, generate_prose(22)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    data_dir = write_corpus(tmp_path, [])
    expected_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = scratch.stage(stage(spark, docs_df, data_dir), "documents")
        assert docs_df.dtypes == expected_dtypes
        assert_columns_preserved(result := docs_df.toArrow())
        row_counts.append(result.num_rows)
    assert row_counts == [len(rows), 8, 6, 6]
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
        .filter("piece = 0")
        .count()
        == 6
    )


def test_empty_corpus_returns_empty_packing_list(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()


def test_documentation_examples_run(spark, tmp_path):
    write_corpus(tmp_path, [(doc_id, generate_prose(doc_id)) for doc_id in range(20)])
    guide = (Path(corpus_pipeline.__file__).parent / "docs" / "corpus.md").read_text(
        "utf-8"
    )
    namespace = {}
    exec(
        "\n".join(re.findall(r"```python\n(.*?)```", guide, re.S)).replace(
            '"data', f'"{tmp_path}'
        ),
        namespace,
    )
    assignments = {
        (row.doc_id, row.sequence_id) for row in namespace["packing_list"].collect()
    }
    assert len(assignments) == 20
    assert {
        (doc_id, row.sequence_id)
        for row in namespace["sequences"].collect()
        for doc_id in row.doc_ids
    } == assignments
