"""A text classifier based on learned subword embeddings, following Joulin et al., "Bag of Tricks" (2017).

Each word and each of its character n-grams is hashed to an embedding. A word vector is the mean of those
embeddings, a document vector is the mean of its word vectors, and a softmax layer maps it to class probabilities.
The embeddings and softmax layer are trained jointly by stochastic gradient descent on a bounded sample of
labelled documents. Scoring takes one pass over the corpus and no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of
from tallyhouse.llm.tasks import chunked_udf, iter_chunks
from tallyhouse.llm.words import Words, chain_hashes, hash_strings
from tallyhouse.sources import scratch

_CLASSES = (0, 1)
_FEATURE_DTYPE = np.dtype([("bucket", "<u4"), ("weight", "<f4")])
# Special tokens, which are whitespace and so cannot collide with real words. Averaging hides consecutive repeats,
# so _DITTO replaces a word equal to the previous one. _END terminates every text and is an empty text's only token.
_DITTO, _END = "\t", "\n"
# Chunk size in bytes for scoring words, small enough for their n-gram hashes to stay in the CPU cache.
_WORD_BYTES = 1 << 15


@dataclass(frozen=True)
class SubwordConfig:
    """Feature hashing settings: the number of hash buckets and the range of n-gram lengths."""

    buckets: int = 1 << 18
    shortest: int = 2
    longest: int = 4

    def of(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return token offsets and ids per text, followed by feature offsets and buckets per token id."""
        offsets, token_ids, vocabulary = _tokens(texts)
        return offsets, token_ids, *self._features(vocabulary)

    def means(self, values: np.ndarray, vocabulary: pa.Array) -> np.ndarray:
        """Average ``values`` over each word's feature buckets, without materializing per-word feature lists."""
        offsets, hashes, valid_masks = self._grams(vocabulary)
        position_sums = np.zeros(offsets[-1])
        for ngram_hashes, is_valid in zip(hashes, valid_masks, strict=True):
            position_sums += values.take(self._buckets(ngram_hashes)) * is_valid
        sums = ragged.totals(position_sums, offsets) + values.take(
            self._buckets(hash_strings(vocabulary))
        )
        sizes = range(self.longest - len(hashes) + 1, self.longest + 1)
        return sums / (
            1 + sum(np.maximum(np.diff(offsets) - size + 1, 0) for size in sizes)
        )

    def averages(self, texts: pa.Array) -> pa.Array:
        """Encode each text as binary (bucket, weight) pairs, giving each bucket's weight in the text's mean."""
        offsets, token_ids, feature_offsets, buckets = self.of(texts)
        packed = []
        for tokens in np.split(token_ids, offsets[1:-1]):
            unique_ids, counts = np.unique(tokens, return_counts=True)
            sizes = feature_offsets[unique_ids + 1] - feature_offsets[unique_ids]
            unique_buckets, inverse = np.unique(
                buckets[ragged.concat_ranges(feature_offsets[unique_ids], sizes)],
                return_inverse=True,
            )
            weights = np.bincount(
                inverse, np.repeat(counts / sizes / len(tokens), sizes)
            )
            packed.append(
                np.rec.fromarrays(
                    [unique_buckets, weights], dtype=_FEATURE_DTYPE
                ).tobytes()
            )
        return pa.array(packed, pa.binary())

    def _features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets and buckets for each word's features: the word and the n-grams of its space-padded form."""
        offsets, hashes, valid_masks = self._grams(vocabulary)
        ngram_offsets = ragged.sizes_to_offsets(np.sum(valid_masks, axis=0))[offsets]
        features = np.insert(
            np.column_stack(hashes)[np.column_stack(valid_masks)],
            ngram_offsets[:-1],
            hash_strings(vocabulary),
        )
        return ngram_offsets + np.arange(len(offsets)), self._buckets(features)

    def _grams(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Return padded word offsets and, per n-gram length, the hash at each position and a within-word mask."""
        byte_offsets, data = ragged.get_buffers(vocabulary)
        code_points = ragged.decode_code_points(
            np.insert(data, np.repeat(byte_offsets, 2)[1:-1], 32)
        ).astype(np.uint64)
        offsets = np.append(np.flatnonzero(code_points == 32)[::2], len(code_points))
        remaining_chars = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(code_points)
        )

        hashes = []
        valid_masks = []
        ngram_hashes = code_points
        for size in range(1, self.longest + 1):
            ngram_hashes = chain_hashes(ngram_hashes, np.roll(code_points, 1 - size))
            if size >= self.shortest:
                hashes.append(ngram_hashes)
                valid_masks.append(remaining_chars >= size)
        return offsets, hashes, valid_masks

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        """Return ``hashes`` modulo the bucket count, using floor division, which is much faster in NumPy than ``%``."""
        return (
            hashes - hashes // np.uint64(self.buckets) * np.uint64(self.buckets)
        ).view(np.int64)


@dataclass(frozen=True, eq=False)
class Classifier:
    """Model parameters: one embedding per ``subwords`` bucket and one softmax weight vector per class."""

    subwords: SubwordConfig
    embeddings: np.ndarray
    output: np.ndarray


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_sample_bytes: int = 128 << 20,
    dimensions: int = 8,
    epochs: int = 3,
    min_steps: int = 3000,
    learning_rate: float = 0.25,
    subwords: SubwordConfig = SubwordConfig(),
    seed: int = 0,
) -> Classifier:
    """Train on the full texts of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids and other labels are ignored. Rows are deduplicated by id, taking the minimum label and minimum text.
    With no training examples, the classifier scores every text 0.5.

    Args:
        max_examples: maximum sample size. Examples are selected in order of their hashed id.
        max_sample_bytes: maximum total size of the sampled features, which are collected instead of the texts.
            A web page takes about 15 kB, and no text takes more than 8 bytes per bucket.
        min_steps: approximate minimum number of SGD steps. Small samples get extra epochs to reach it.
    """
    examples = _sample_examples(
        docs, labels, subwords, max_examples, max_sample_bytes, seed
    )

    rng = np.random.default_rng(seed)
    output = rng.normal(0, dimensions**-0.5, (len(_CLASSES), dimensions)).astype(
        np.float32
    )
    model = Classifier(
        subwords, np.zeros((subwords.buckets, dimensions), np.float32), output
    )
    features = [
        np.frombuffer(packed.as_buffer(), _FEATURE_DTYPE)
        for packed in examples["features"]
    ]
    targets = examples["label"].to_pylist()
    epochs = max(epochs, min_steps // max(len(targets), 1))
    training_order = np.concatenate(
        [rng.permutation(len(targets)) for _ in range(epochs)]
    )
    for index, step_size in zip(
        training_order,
        np.linspace(learning_rate, 0, len(training_order), endpoint=False).tolist(),
        strict=True,
    ):
        _sgd_step(model, features[index], targets[index], step_size)
    return model


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from the full text alone.

    Null text is scored as an empty string. All rows are preserved, including duplicates.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    return docs.withColumn("score", probability(model))


def probability(model: Classifier, text: Column | str = "text") -> Column:
    """Return the column expression for the probability of label 1, as added by :func:`classify`."""
    # The output layer is linear, so it can be applied to each embedding before averaging rather than after.
    margins = model.embeddings @ (model.output[1] - model.output[0])
    subwords = model.subwords

    def score_chunk(texts: pa.Array) -> pa.Array:
        offsets, token_ids, vocabulary = _tokens(texts)
        word_margins = np.concatenate(
            [
                subwords.means(margins, *chunk)
                for chunk in iter_chunks([vocabulary], _WORD_BYTES)
            ]
        )
        text_margins = ragged.totals(word_margins[token_ids], offsets) / np.diff(
            offsets
        )
        return pa.array(np.exp(-np.logaddexp(0, -text_margins)))

    return chunked_udf(score_chunk, "double", text_of(text))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize ``texts`` and return per-text offsets, token ids and the vocabulary that the ids index."""
    words = Words(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_DITTO, _END], pa.large_utf8())]
    )
    token_ids = np.where(
        ragged.changes(words.codes, words.owners), words.codes, len(vocabulary) - 2
    )
    return (
        ragged.sizes_to_offsets(words.counts + 1),
        np.insert(token_ids, words.offsets[1:], len(vocabulary) - 1),
        vocabulary,
    )


@scratch.scope()
def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    subwords: SubwordConfig,
    size: int,
    max_bytes: int,
    seed: int,
) -> pa.Table:
    """Collect the ``label`` and ``features`` of the sampled examples, in an order independent of partitioning."""
    sort_keys = [F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    valid_labels = labels.where(F.col("label").isin(*_CLASSES)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
        .orderBy(*sort_keys)
        .limit(size)
    )
    texts = docs.select("doc_id", text_of().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    features = chunked_udf(subwords.averages, "binary", F.col("text")).alias("features")
    examples = scratch.stage(texts.select("doc_id", "label", features), "examples")

    sizes = (
        examples.select(*sort_keys, F.length("features"))
        .toDF("draw", "doc_id", "bytes")
        .toPandas()
    )
    over_budget_ids = sizes.doc_id[
        sizes.sort_values(["draw", "doc_id"]).bytes.cumsum().sort_index() > max_bytes
    ]
    return (
        examples.where(~F.col("doc_id").isin(over_budget_ids.tolist()))
        .toArrow()
        .sort_by("doc_id")
    )


def _sgd_step(
    model: Classifier, features: np.ndarray, label: int, learning_rate: float
) -> None:
    """Update ``model`` in place with one SGD step on a single example's cross-entropy loss.

    The embedding update is normalized so that a long text, whose weights are all small, has its document vector
    updated as much as a short one.
    """
    buckets = features["bucket"].astype(np.intp)
    weights = np.ascontiguousarray(features["weight"])
    vectors = model.embeddings.take(buckets, axis=0)
    hidden = weights @ vectors
    logits = model.output @ hidden
    error = np.exp(logits - np.logaddexp.reduce(logits))
    error[label] -= 1
    model.embeddings[buckets] = vectors - np.outer(
        weights, learning_rate / (weights @ weights) * (error @ model.output)
    )
    model.output[:] -= learning_rate * np.outer(error, hidden)
