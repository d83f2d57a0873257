"""Tests for the quality classifier and line rules. The low-quality text and the web page are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tallyhouse.llm import classifier, line_rules, queries
from tallyhouse.llm.line_rules import QualityRules, apply_rules
from tallyhouse.llm.words import Words
from tallyhouse.session import create_small_df
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_texts,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import get_physical_plan, read_records, collect_tuples


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def quality(corpus_dir):
    return {row["doc_id"]: row["quality"] for row in read_records(corpus_dir, "labels")}


def test_predicts_held_out_labels_without_leakage(spark, corpus_dir, quality, tmp_path):
    scores = sorted(collect_tuples(queries.quality_scores(spark, corpus_dir)))
    assert all(
        (held_out, predicted) == (is_held_out(doc_id), score >= 0.3)
        for doc_id, held_out, score, predicted in scores
    )
    for label in (0, 1):
        correct = [
            predicted == label
            for doc_id, held_out, _, predicted in scores
            if held_out and quality.get(doc_id) == label
        ]
        assert np.mean(correct) >= 0.9

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in quality.items()
    ]
    flipped_dir = write_corpus(
        tmp_path, read_documents(corpus_dir)[::-1], flipped_labels
    )
    assert sorted(collect_tuples(queries.quality_scores(spark, flipped_dir))) == scores


def test_score_is_softmax_of_projected_mean_embedding(spark):
    rows = [
        (
            doc_id,
            (
                generate_prose(doc_id)
                if doc_id % 2
                else generate_prose(doc_id).replace(" ", "$$ ")
            ),
        )
        for doc_id in range(30)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(40)),
        (1, 1),
        (None, 1),
        (2, None),
        (3, 7),
    ]
    train_df = with_conflicting_columns(
        documents(spark, [*rows, rows[0], (None, "no id"), (31, None)])
    )
    model = classifier.fit_classifier(
        train_df, create_small_df(spark, labels, "doc_id bigint, label int"), 25
    )

    texts = [
        generate_prose(99),
        generate_prose(99).replace(" ", "$$ "),
        generate_prose(98, 3000) * 150,
        *edge_case_texts(),
    ]
    scored_df = classifier.classify(
        with_conflicting_columns(documents(spark, [(1, text) for text in texts])), model
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    result, expected = scored_df.toArrow(), []
    for packed in model.subwords.averages(
        pa.array([text or "" for text in texts])
    ).to_pylist():
        features = np.frombuffer(packed, "<u4, <f4")
        exp_logits = np.exp(
            model.output
            @ (features["f1"] @ model.embeddings[features["f0"]]).astype(float)
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    assert result["score"].to_pylist() == pytest.approx(expected, abs=1e-5)
    assert expected[0] > 0.9 > 0.1 > expected[1]
    assert_columns_preserved(result, "score")


def test_training_sample_respects_row_and_byte_limits(spark):
    docs_df = documents(spark, [(doc_id, f"only{doc_id:02}") for doc_id in range(20)])
    labels_df = create_small_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(20)],
        "doc_id bigint, label int",
    )
    # The n-grams are longer than any word, so each text has two 8-byte features: its word and the shared end token.
    options = {
        "subwords": classifier.SubwordConfig(shortest=9, longest=9),
        "min_steps": 0,
    }
    row_limited_model = classifier.fit_classifier(
        docs_df, labels_df, max_examples=5, **options
    )
    byte_limited_model = classifier.fit_classifier(
        docs_df, labels_df, max_sample_bytes=5 * 16, **options
    )
    assert row_limited_model.embeddings.any(axis=1).sum() == 5 + 1
    assert np.array_equal(row_limited_model.embeddings, byte_limited_model.embeddings)


def test_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, corpus_dir, quality
):
    result_df = queries.line_rule_verdicts(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    evaluated_rows = [
        row
        for row in result_df.collect()
        if row.doc_id in quality and not row.base_failed
    ]
    assert {quality[row.doc_id] for row in evaluated_rows} == {0, 1}
    assert np.mean([row.kept == quality[row.doc_id] for row in evaluated_rows]) >= 0.99


def test_rules_remove_failing_lines_then_apply_loss_threshold(spark):
    article = generate_prose(1)
    duplicate_line = "This very line comes twice."
    failing_lines = [
        "Home | News | Sport | Contact.",
        "» Read more",
        "This site uses cookies.",
        "BUY!! NOW!! CHEAP!!",
        "a headline without an end",
    ]
    page = "\n".join(
        [
            *failing_lines[:3],
            duplicate_line,
            "",
            article,
            duplicate_line,
            *failing_lines[3:],
        ]
    )
    texts = [article, page, "\n".join([*failing_lines, "Only one sentence."])]
    count_columns = ["n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"]
    columns = ["kept", "base_failed", *count_columns, "cleaned_text"]
    assert collect_tuples(
        apply_rules(documents(spark, enumerate(texts))).select(*columns)
    ) == [
        (True, False, 0, 0, 0, article),
        (True, False, 2, 2, 2, f"{duplicate_line}\n\n{article}"),
        (False, False, 2, 1, 2, "Only one sentence."),
    ]
    strict_df = apply_rules(
        documents(spark, [(1, page)]), QualityRules(boilerplate=(), max_lost_share=0.05)
    )
    assert collect_tuples(strict_df.select("kept", "n_boilerplate_lines")) == [
        (False, 1)
    ]


def test_only_candidate_duplicate_windows_are_compared_word_by_word(monkeypatch):
    input_sizes, original_factorize = [], pd.factorize
    monkeypatch.setattr(
        pd,
        "factorize",
        lambda values: input_sizes.append(len(values)) or original_factorize(values),
    )
    text = " ".join(f"word{i}" for i in [*range(5000), *range(100, 110)])
    assert line_rules._evaluate_rules(QualityRules(), pa.array([text, text])).field(
        "n_repeat_words"
    ).to_pylist() == [20, 20]
    assert max(input_sizes) == 12


@pytest.mark.parametrize("colliding", [False, True])
def test_repeated_word_counts_are_exact_despite_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            Words, "hashes", lambda words: np.zeros(len(words), np.uint64)
        )
    rng, expected = np.random.default_rng(0), []
    word_lists = [
        rng.choice(["a", "séparément", "x" * 20], size).tolist()
        for size in (0, 7, 8, 90, 300, 3)
    ]
    for words in word_lists:
        windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        counts = Counter(windows)
        duplicate_starts = [
            start for start, window in enumerate(windows) if counts[window] > 1
        ]
        expected.append(
            len({start + offset for start in duplicate_starts for offset in range(8)})
        )
    result = line_rules._evaluate_rules(
        QualityRules(), pa.array(map(" ".join, word_lists))
    )
    assert any(expected) and result.field("n_repeat_words").to_pylist() == expected


def test_rules_handle_edge_case_rows(spark):
    rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, generate_prose(2, 2000) * 200),
        (3, generate_prose(3, 30_000)),
    ]
    result = apply_rules(with_conflicting_columns(documents(spark, rows))).toArrow()
    assert result["kept"].to_pylist() == [False, False, False, False, True]
    assert (
        collect_tuples(result.select(["n_words", "lost_share", "cleaned_text"])[:3])
        == [(0, 0.0, "")] * 3
    )
    assert_columns_preserved(result, "kept", "n_words", "cleaned_text")
