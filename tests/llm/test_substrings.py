"""Test substring deduplication against a brute-force reference that tracks every window seen."""

import hashlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.fm_index import SEPARATOR, FMIndex
from tallyhouse.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    HASH_COLLISION_TEXTS,
    assert_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_deduplicate(rows, window_size):
    """Map each document ID to its original word count and the words left after deduplication."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_on_whitespace(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return deduplicated


def assert_matches_brute_force(spark, rows, window_size, **options):
    expected = brute_force_deduplicate(rows, window_size)
    text_by_id = dict(rows)
    result = (
        remove_duplicate_substrings(documents(spark, rows), window_size, **options)
        .toArrow()
        .to_pylist()
    )
    assert {
        row["doc_id"]: (row["n_words"], split_on_whitespace(row["text"]))
        for row in result
    } == expected
    assert len(result) == len(rows)
    for row in result:
        removed_positions = {
            pos
            for span in row["removed_spans"]
            for pos in range(span["start"], span["stop"])
        }
        words = split_on_whitespace(text_by_id[row["doc_id"]])
        assert [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ] == split_on_whitespace(row["text"])
        assert row["n_removed"] == len(removed_positions) and (
            removed_positions or row["text"] == text_by_id[row["doc_id"]]
        )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([SEPARATOR, 1, 1, 1, 2, 2, 5]), max_size=130))
def test_matching_statistics(symbols):
    text = bytes([*symbols, SEPARATOR])

    def get_longest_previous_match_length(stop):
        length = 0
        while (
            text[stop - length - 1] != SEPARATOR
            and text.find(text[stop - length - 1 : stop]) < stop - length - 1
        ):
            length += 1
        return length

    stream = np.array(list(text))
    match_lengths = FMIndex(stream).matching_statistics(stream, np.arange(len(text)))
    assert match_lengths.tolist() == [
        get_longest_previous_match_length(end + 1) for end in range(len(text))
    ]


def test_matches_brute_force_on_sample_corpus(spark, corpus_dir):
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, (n_words, retained_words) in brute_force_deduplicate(
            read_documents(corpus_dir), 20
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), expected)


def test_handles_edge_case_and_very_long_texts(spark):
    long_text = generate_prose(9, 60_000)
    assert_matches_brute_force(
        spark,
        [
            *edge_case_documents(),
            (500, long_text),
            (501, f"{generate_prose(8)} {long_text[1000:]}"),
        ],
        20,
    )


def test_removes_duplicates_within_short_document(spark):
    rows = [
        (period, " ".join(f"{period}-{pos % period}" for pos in range(20 + period)))
        for period in range(1, 25)
    ]
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize(("window", "group_limit"), [(9, 5), (2, 30)])
def test_splitting_skewed_anchors_preserves_all_matches(
    spark, as_on_a_cluster, window, group_limit
):
    rng = Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in rng.sample(range(99), 40)
    ]
    assert_matches_brute_force(
        spark,
        rows + [(doc_id, rows[0][1]) for doc_id in range(100, 120)],
        window,
        group_limit=group_limit,
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a b c\nd"),
        (1, "x\ta b c"),
        (1, "x\ta b c"),
        (2, "y a b c\n z"),
        (2, "a b"),
        (None, None),
    ]
    result = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), 3
    ).toArrow()
    expected = [
        (None, "d", 3),
        (1, "x\ta b c", 0),
        (2, "y z", 3),
        (2, "a b", 0),
        (None, None, 0),
    ]
    assert_same_rows(
        collect_tuples(result.select(["doc_id", "text", "n_removed"])), expected
    )
    assert_columns_preserved(result, "n_words")


def test_texts_with_null_ids_are_not_merged_on_hash_collision(spark):
    docs_df = documents(spark, [(None, text) for text in HASH_COLLISION_TEXTS])
    assert len(set(collect_tuples(docs_df.selectExpr("hash(text)")))) == 1
    assert sorted(
        remove_duplicate_substrings(docs_df).toArrow()["text"].to_pylist()
    ) == list(HASH_COLLISION_TEXTS)
