"""Text scoring with a hidden Markov language model trained on the full corpus.

A text is tokenized into ASCII-lowercased words followed by an end token. States emit frequent tokens
directly. Any other word is emitted as the *rare* symbol and then weighted by its corpus count with add-one
smoothing. This keeps the model sent to tasks at a fixed size, while rare word counts are looked up with a
join. The join has no hot keys, since it excludes frequent words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of, restore_input_columns
from tallyhouse.llm.hmm import SEGMENT_LENGTH, HiddenMarkovModel
from tallyhouse.llm.tasks import (
    Columns,
    chunked_udf,
    iter_chunks,
    map_chunks,
    map_partitions,
)
from tallyhouse.llm.words import Words
from tallyhouse.operators.lookup import fits_broadcast
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources import scratch

_SYMBOL_DTYPE = np.dtype("<u2")
_END, _RARE, _FIRST_WORD = 0, 1, 2
_MAX_FREQUENT_WORDS = np.iinfo(_SYMBOL_DTYPE).max + 1 - _FIRST_WORD
_TRAINING_CHUNK_BYTES = 3 << 18
# A shuffle hash join cannot spill its hash table, so fall back to sort-merge above this many words per partition.
_HASHED_WORDS_PER_PARTITION = 2_000_000
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_symbols double, n_rare bigint, rare array<string>"


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The tokens of a training corpus and their counts.

    Attributes:
        frequent: the words with a dedicated symbol, ordered by symbol id.
        counts: the number of occurrences of each symbol, starting with the end and rare symbols.
        rare: every other ``word`` with its ``count``.
        size: the number of distinct tokens.
    """

    frequent: pa.Array
    counts: np.ndarray
    rare: DataFrame
    size: int

    @property
    def rare_outcomes(self) -> int:
        """The sum of the add-one smoothed counts of all rare words, plus one for unknown words."""
        return (
            int(self.counts[_RARE])
            + self.size
            - len(self.frequent)
            - bool(self.counts[_END])
            + 1
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The vocabulary and trained HMM returned by :func:`fit_language_model`."""

    vocabulary: Vocabulary
    states: HiddenMarkovModel


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    passes: int = 5,
    frequent_words: int = _MAX_FREQUENT_WORDS,
    segment_tokens: int = SEGMENT_LENGTH,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary and run Baum-Welch on all tokens of ``docs``, treating each text as one sequence.

    In each pass, tasks pre-aggregate their expected counts and Spark sums them by symbol. Null or empty text
    contributes only the end token, duplicate rows are each counted, and other columns are ignored. Empty input
    produces an empty vocabulary.

    Args:
        frequent_words: maximum number of words with a dedicated symbol.
        segment_tokens: segment length used to split very long texts. It does not affect the result.
    """
    if (
        min(states, segment_tokens) < 1
        or not 0 <= frequent_words <= _MAX_FREQUENT_WORDS
    ):
        raise ConfigError(
            f"states and segment_tokens must be positive, frequent_words 0 to {_MAX_FREQUENT_WORDS}"
        )
    vocabulary = _build_vocabulary(docs, frequent_words)
    packed = chunked_udf(
        partial(_pack_symbols, vocabulary.frequent), "binary", text_of()
    )
    model = HiddenMarkovModel.around(vocabulary.counts, states, seed)
    with scratch.scope():
        # Sort by length so that texts of similar length are batched together and need no segmenting.
        sorted_sequences = docs.select(packed.alias("symbols")).sortWithinPartitions(
            F.length("symbols")
        )
        sequences = scratch.stage(sorted_sequences, "symbols")
        for _ in range(passes):
            model = HiddenMarkovModel.from_counts(
                _expected_counts(sequences, model, segment_tokens)
            )
    return LanguageModel(vocabulary, model)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``score``, the log10 probability of its token sequence.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score``, a unigram baseline with
    add-one smoothing. Null or empty text is scored as the end token alone, and each text is one sequence
    regardless of length. Rows are scored independently, even with duplicate or null ids.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    vocabulary = model.vocabulary
    score_chunk = partial(
        _score_symbols, vocabulary.frequent, vocabulary.counts, model.states
    )
    partial_scores = docs.select(
        F.struct("*").alias("row"),
        chunked_udf(score_chunk, _SCORE_SCHEMA, text_of()).alias("scored"),
    )
    row_id = F.monotonically_increasing_id().alias("number")
    partial_scores = scratch.stage(
        partial_scores.select(
            row_id, F.col("row").dropFields("text").alias("row"), "scored.*"
        ),
        "scores",
    )

    fits_hash_join = (
        vocabulary.size
        <= _HASHED_WORDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    )
    rare_counts = (
        vocabulary.rare.hint("shuffle_hash")
        if fits_hash_join and not fits_broadcast(vocabulary.rare)
        else vocabulary.rare
    )
    known_rare = partial_scores.select("number", F.explode("rare").alias("word")).join(
        rare_counts, "word"
    )
    rare_sums = known_rare.groupBy("number").agg(
        F.count("*").alias("known_rare"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_rare_counts"),
    )
    joined = partial_scores.join(rare_sums, "number", "left")
    log_rare_counts = F.coalesce("log_rare_counts", F.lit(0.0))
    smoothed_total = int(vocabulary.counts.sum()) + vocabulary.size + 1
    return restore_input_columns(
        joined,
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known") + F.coalesce("known_rare", F.lit(0)),
        base_score=F.col("log_counts")
        + log_rare_counts
        - F.col("n_tokens") * math.log10(smoothed_total),
        score=F.col("log_symbols")
        + log_rare_counts
        - F.col("n_rare") * math.log10(vocabulary.rare_outcomes),
    )


def _build_vocabulary(docs: DataFrame, frequent_words: int) -> Vocabulary:
    """Count tokens and split the words into frequent and rare.

    The end token is counted as the empty string, which cannot collide with a real word.
    """
    count = F.col("count")
    is_end = F.col("word") == ""
    chunk_counts = map_chunks(
        docs.select(text_of()), _count_chunk_words, "word string, count bigint"
    )
    token_counts = chunk_counts.groupBy("word").agg(F.sum(count).alias("count"))
    tokens = scratch.stage_with_metrics(
        token_counts,
        "vocabulary",
        total=F.sum(count),
        ends=F.sum(F.when(is_end, count)),
    )
    words = tokens.rows.filter(~is_end)

    # Words with the same count are either all frequent or all rare. Words seen only once are always rare.
    min_count, cumulative_words = 2, 0
    count_histogram = (
        words.groupBy("count")
        .agg(F.count("*"))
        .orderBy(count.desc())
        .limit(frequent_words + 1)
    )
    for frequency, n_words in count_histogram.collect():
        if (cumulative_words := cumulative_words + n_words) > frequent_words:
            min_count = max(min_count, frequency + 1)
    frequent = (
        words.filter(count >= min_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )

    n_tokens, n_end_tokens = (tokens.measures[name] or 0 for name in ("total", "ends"))
    counts = frequent["count"].to_numpy()
    counts = np.concatenate(
        ([n_end_tokens, n_tokens - n_end_tokens - counts.sum()], counts)
    )
    frequent_array = frequent["word"].combine_chunks().cast(pa.large_utf8())
    return Vocabulary(
        frequent_array, counts, words.filter(count < min_count), tokens.row_count
    )


def _expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel, segment_tokens: int
) -> np.ndarray:
    state_columns = [f"state_{state}" for state in range(len(model.initial))]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros(model.counts_shape)
        for batch in batches:
            for (packed,) in iter_chunks(batch.columns, _TRAINING_CHUNK_BYTES):
                byte_offsets, data = ragged.get_buffers(packed)
                sums += model.expected_counts(
                    byte_offsets // _SYMBOL_DTYPE.itemsize,
                    data.view(_SYMBOL_DTYPE),
                    segment_tokens,
                )
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield {
            "entry": nonzero_rows,
            **dict(zip(state_columns, sums[nonzero_rows].T.copy(), strict=True)),
        }

    partition_counts = map_partitions(
        sequences,
        aggregate_partition,
        ", ".join(["entry int", *(f"{name} double" for name in state_columns)]),
    )
    totals = partition_counts.groupBy("entry").sum(*state_columns).toArrow()
    counts = np.zeros(model.counts_shape)
    counts[totals["entry"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in totals.columns[1:]]
    )
    return counts


def _count_chunk_words(texts: pa.Array) -> Columns:
    words = Words(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([""], pa.large_utf8())])
    return {
        "word": vocabulary,
        "count": np.append(np.bincount(words.codes), len(texts)),
    }


def _encode_words(words: Words, frequent: pa.Array) -> np.ndarray:
    indices = (
        pc.index_in(words.strings, frequent).fill_null(_RARE - _FIRST_WORD).to_numpy()
    )
    return (indices + _FIRST_WORD).astype(_SYMBOL_DTYPE)


def _append_end_symbols(
    words: Words, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return ragged.sizes_to_offsets(words.counts + 1), np.insert(
        symbols, words.offsets[1:], _END
    )


def _pack_symbols(frequent: pa.Array, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    return ragged.to_binary_array(
        *_append_end_symbols(words, _encode_words(words, frequent))
    )


def _score_symbols(
    frequent: pa.Array, counts: np.ndarray, model: HiddenMarkovModel, texts: pa.Array
) -> pa.Array:
    """Return each text's partial scores, which exclude P(word | rare), and the rare words to look up."""
    words = Words(pc.ascii_lower(texts))
    word_symbols = _encode_words(words, frequent)
    offsets, symbols = _append_end_symbols(words, word_symbols)
    frequent_counts = np.where(np.arange(len(counts)) == _RARE, 0, counts)
    is_rare = word_symbols == _RARE
    rare_offsets = ragged.sizes_to_offsets(is_rare)[words.offsets]
    return ragged.records(
        n_tokens=np.diff(offsets),
        n_known=ragged.totals((frequent_counts > 0)[symbols], offsets),
        log_counts=ragged.totals(np.log10(frequent_counts + 1)[symbols], offsets),
        log_symbols=model.log10_likelihoods(offsets, symbols),
        n_rare=np.diff(rare_offsets),
        rare=ragged.to_list_array(rare_offsets, words.strings.filter(is_rare)),
    )
