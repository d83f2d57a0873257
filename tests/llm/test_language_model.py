"""Test the hidden Markov model against path enumeration, and the language model against a count-based reference."""

import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import hmm, queries, ragged
from tallyhouse.llm.hmm import HiddenMarkovModel
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    lower_ascii,
    edge_case_texts,
    generate_prose,
    with_conflicting_columns,
    split_on_whitespace,
)

END_TOKEN = ""
NO_LIMIT = 10**6
SEQUENCES = [[0, 3, 1], [], [2], [1, 1, 0, 3, 2], [3, 3, 3]]


def flatten_sequences(sequences):
    return ragged.sizes_to_offsets([len(sequence) for sequence in sequences]), np.array(
        sum(sequences, [])
    )


def paths(model, sequence):
    for path in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = math.prod(
            model.transitions[transition] for transition in pairwise(path)
        )
        yield path, math.prod(
            model.initial[list(path[:1])]
        ) * transition_prob * math.prod(model.emissions[sequence, list(path)])


def reference_tokenize(text):
    return [*split_on_whitespace(lower_ascii(text)), END_TOKEN]


@pytest.fixture
def model():
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((1 + 3 + 4, 3)) * 9
    )


@pytest.mark.parametrize("segment", [1, 2, 3, 256])
def test_likelihood_matches_sum_over_all_paths(model, segment):
    expected = [
        math.log10(sum(prob for _, prob in paths(model, sequence)))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(
        *flatten_sequences(SEQUENCES), segment
    ) == pytest.approx(expected)


@pytest.mark.parametrize("segment", [1, 2, 3, 256])
def test_expected_counts_match_weighted_mean_over_all_paths(model, segment):
    expected = np.zeros(model.counts_shape)
    for sequence in filter(None, SEQUENCES):
        total_prob = sum(prob for _, prob in paths(model, sequence))
        for path, prob in paths(model, sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, path * 2), prob / total_prob)
    assert model.expected_counts(
        *flatten_sequences(SEQUENCES), segment
    ) == pytest.approx(expected)


def test_segmentation_preserves_results_for_long_low_probability_sequences(monkeypatch):
    model = HiddenMarkovModel.around(np.array([10**15, 0, 0, 0]), states=4, seed=0)
    offsets = ragged.sizes_to_offsets([3000, 0, 512, 257])
    symbols = np.random.default_rng(0).integers(1, 4, offsets[-1])
    likelihoods = model.log10_likelihoods(offsets, symbols, 3000)
    counts = model.expected_counts(offsets, symbols, 3000)
    monkeypatch.setattr(hmm, "_SYMBOLS_AT_ONCE", 1000)
    assert model.log10_likelihoods(offsets, symbols) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert model.expected_counts(offsets, symbols) == pytest.approx(counts, rel=1e-9)


def test_skips_transfer_matrices_for_many_similar_length_sequences(model, monkeypatch):
    rng = np.random.default_rng(0)
    sequences = [rng.integers(0, 4, size).tolist() for size in range(300, 400)]
    likelihoods = np.concatenate(
        [
            model.log10_likelihoods(*flatten_sequences([sequence]), 20)
            for sequence in sequences
        ]
    )
    counts = sum(
        model.expected_counts(*flatten_sequences([sequence]), 20)
        for sequence in sequences
    )
    monkeypatch.setattr(
        HiddenMarkovModel,
        "_transfers",
        lambda *_: pytest.fail("a sequence was cut into segments"),
    )
    assert model.log10_likelihoods(*flatten_sequences(sequences)) == pytest.approx(
        likelihoods, rel=1e-12
    )
    assert model.expected_counts(*flatten_sequences(sequences)) == pytest.approx(
        counts, rel=1e-9
    )


def test_empty_sequences_have_zero_log_likelihood_and_counts(model):
    assert model.log10_likelihoods(*flatten_sequences([[], []])).tolist() == [0, 0]
    assert not model.expected_counts(*flatten_sequences([[], []])).any()


def test_distributed_training_and_scoring_match_local_reference(spark, as_on_a_cluster):
    training_texts = [
        *edge_case_texts(),
        *(generate_prose(seed) for seed in range(3, 9)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in training_texts])
    ).repartition(3)
    fitted_model = fit_language_model(
        docs_df, states=3, passes=2, frequent_words=12, segment_tokens=50
    )

    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    symbol_ids = {END_TOKEN: 0} | {
        word: index
        for index, word in enumerate(fitted_model.vocabulary.frequent.to_pylist(), 2)
    }
    rare_counts = {
        word: count for word, count in counts.items() if word not in symbol_ids
    }
    assert 2 < len(symbol_ids) <= 13 and min(
        counts[word] for word in symbol_ids if word
    ) > max(rare_counts.values())

    def encode(text):
        return [symbol_ids.get(token, 1) for token in reference_tokenize(text)]

    encoded_corpus = flatten_sequences([encode(text) for text in training_texts])
    reference_model = HiddenMarkovModel.around(
        np.bincount(encoded_corpus[1]), 3, seed=0
    )
    for _ in range(2):
        reference_model = HiddenMarkovModel.from_counts(
            reference_model.expected_counts(*encoded_corpus, NO_LIMIT)
        )
    assert fitted_model.states.emissions == pytest.approx(reference_model.emissions)

    texts = [*edge_case_texts(), generate_prose(50), generate_prose(51, 20_000)]
    result = score_texts(
        with_conflicting_columns(documents(spark, [*enumerate(texts), (3, texts[3])])),
        fitted_model,
    ).toArrow()
    assert result.num_rows == len(texts) + 1
    assert_columns_preserved(result, "score", "n_tokens")
    for row in result.to_pylist():
        tokens, smoothed_total = (
            reference_tokenize(texts[row["doc_id"]]),
            counts.total() + len(counts) + 1,
        )
        smoothed_rare_total = sum(rare_counts.values()) + len(rare_counts) + 1
        rare_log_prob = sum(
            math.log10((counts[token] + 1) / smoothed_rare_total)
            for token in tokens
            if token not in symbol_ids
        )
        (symbol_log_prob,) = reference_model.log10_likelihoods(
            *flatten_sequences([encode(texts[row["doc_id"]])]), NO_LIMIT
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        )
        assert row["score"] == pytest.approx(symbol_log_prob + rare_log_prob)


def test_hmm_outperforms_unigram_baseline_on_held_out_text(spark, corpus_dir):
    held_out = (
        queries.language_model_scores(spark, corpus_dir).where("held_out").toPandas()
    )
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.2
