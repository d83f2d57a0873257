"""Test that sequence packing assigns every token exactly once and uses a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.errors import DataQualityError
from tallyhouse.llm import packing, queries, recipe
from tallyhouse.llm.packing_plan import plan_sequences, solve_relaxation
from tallyhouse.session import create_small_df
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_texts,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def make_histogram(capacity, counts):
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    return histogram


def check_and_count_sequences(assignments, capacity):
    """Assert that each sequence is contiguous and within ``capacity``, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(assignments.to_pylist(), key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@settings(max_examples=40, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_assigns_each_piece_exactly_once(counts):
    assigned_counts = Counter()
    for configuration, count in plan_sequences(make_histogram(24, counts)).items():
        assert 0 < sum(configuration) <= 24 and count > 0
        for length in configuration:
            assigned_counts[length] += count
    assert assigned_counts == counts


def test_linear_program_is_near_optimal_on_greedy_worst_case():
    # Classic worst case: first-fit decreasing needs 11,000 sequences, although 9,000 can be filled exactly.
    histogram = make_histogram(100, {51: 6000, 27: 6000, 26: 6000, 23: 12_000})
    assert sum(solve_relaxation(histogram).values()) == pytest.approx(9000, rel=0.005)
    assert plan_sequences(histogram).total() <= 9010


@pytest.mark.parametrize("pieces", [300, 10**9])
def test_rounded_solution_is_near_lower_bound_at_any_scale(pieces):
    lengths = np.arange(513)
    weights = lengths**2 * np.exp(-lengths / 60)
    histogram = np.random.default_rng(0).multinomial(pieces, weights / weights.sum())
    assert plan_sequences(histogram).total() <= 1.001 * (histogram @ lengths) / 512 + 2


def test_sample_corpus_packing_is_near_lower_bound(spark, corpus_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / recipe.BYTE_PAIR_MERGES))
    expected = []
    for doc_id, text in read_documents(corpus_dir):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(token_ids), 0, -2048))):
            start = max(stop - 2048, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )
    assignments = queries.packed_sequences(spark, corpus_dir).toArrow()
    assert_same_rows(assignments.drop_columns(["sequence_id", "offset"]), expected)
    assert (
        check_and_count_sequences(assignments, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048
    )


def test_edge_case_rows_round_trip_through_packing(spark, as_on_a_cluster, codec):
    rows = [*enumerate(edge_case_texts()), (3, "One"), (None, "no id")]
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), codec, 50_256, 32
    )
    assignments_df = packing.assign_sequences(pieces_df, 32)
    sequences = {
        row["sequence_id"]: row
        for row in packing.assemble_sequences(assignments_df).toArrow().to_pylist()
    }
    assert check_and_count_sequences(assignments_df.toArrow(), 32) == len(sequences)

    restored = defaultdict(list)
    expected = defaultdict(list)
    for piece in assignments_df.orderBy("piece").collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence["doc_ids"][sequence["offsets"].index(piece.offset)] == piece.doc_id
        )
        restored[piece.doc_id] += np.frombuffer(sequence["token_ids"], "<u4")[
            piece.offset :
        ][: piece.length].tolist()
    for doc_id, text in rows:
        expected[doc_id] += [*codec.encode(pa.array([text or ""]))[1].tolist(), 50_256]
    assert restored == expected


def test_assign_sequences_preserves_other_columns(spark):
    pieces_df = with_conflicting_columns(
        create_small_df(spark, [(1, 0)] * 7, "doc_id bigint, piece int")
    )
    assignments = packing.assign_sequences(
        pieces_df.withColumn("length", F.lit(3)), 10
    ).toArrow()
    assert check_and_count_sequences(assignments, 10) == 3
    assert_columns_preserved(assignments, "length")


def test_assign_sequences_rejects_invalid_lengths(spark):
    pieces_df = create_small_df(
        spark,
        [(1, 0, length) for length in (None, 0, 5, 11)],
        "doc_id int, piece int, length int",
    )
    with pytest.raises(DataQualityError, match="3 pieces"):
        packing.assign_sequences(pieces_df, 10)
