"""Document fingerprinting and near-duplicate detection with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A spot signature is a common word, the *anchor* (the paper's antecedent), plus the chain of content words after it.
Anchors are frequent in prose and rare in menus and advertisements, so the signature set represents a document's
main content. Sets are compared by Jaccard similarity, which is bounded by the ratio of their lengths. The search
therefore partitions the sets by length and compares only within a partition and between adjacent partitions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of, expand_struct
from tallyhouse.llm.tasks import chunked_udf, iter_chunks
from tallyhouse.llm.words import Words, chain_hashes, hash_strings
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch

# Articles and the most common forms of "to be" and "to have" in English, German, French and Spanish.
ANTECEDENTS = tuple("""
    a an the is are was were be been has have had
    der die das den dem des ein eine einen einer ist sind war hat
    le la les un une du est sont était
    el los las una del es son fue
    """.split())
# Conjunctions, prepositions and pronouns in the same languages. Chains skip these as well as anchors.
STOP_WORDS = tuple("""
    and or but of to in on at by for from with as that this it not
    und oder von zu mit auf für im als auch sich nicht
    de et ou en dans par pour sur avec au que qui ce il pas
    y o con por para al se su lo no
    """.split())
_PUNCTUATION = string.punctuation + "«»“”„‘’…¿¡"
_BLOCK_SIZE = 256
# Floating-point tolerance, so that a pair exactly at the similarity threshold is not pruned.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigsConfig:
    """Signature settings: the anchor words, the stop words to skip, and the number of content words per chain."""

    anchors: tuple[str, ...] = ANTECEDENTS
    stop_words: tuple[str, ...] = STOP_WORDS
    chain_length: int = 2

    def of(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct signature hashes of each text."""
        words = Words(texts)
        normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)

        def is_in(word_list: tuple[str, ...]) -> np.ndarray:
            return np.asarray(
                pc.is_in(normalized, pa.array(word_list, normalized.type))
            )[words.codes]

        is_anchor = is_in(self.anchors)
        spots = np.flatnonzero(
            is_anchor | (ragged.totals(is_anchor, words.offsets) == 0)[words.owners]
        )
        text_indices = words.owners[spots]
        content_positions = np.append(
            np.flatnonzero(~is_in((*self.anchors, *self.stop_words, ""))), len(words)
        )
        hashes = np.append(hash_strings(normalized)[words.codes], np.uint64(0))

        chains = hashes[spots]
        chain_starts = np.searchsorted(content_positions, spots, "right")
        for step in range(self.chain_length):
            positions = content_positions.take(chain_starts + step, mode="clip")
            chains = chain_hashes(
                chains,
                hashes[positions] * (positions < words.offsets[text_indices + 1]),
            )
        chains = chains.view(np.int64)[
            np.lexsort((chains.view(np.int64), text_indices))
        ]
        is_first = ragged.changes(text_indices, chains)
        return ragged.to_list_array(
            np.searchsorted(text_indices[is_first], np.arange(len(texts) + 1)),
            chains[is_first],
        )


def signatures(
    text: Column | str = "text", spots: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return a text's fingerprint: its signature set, as a sorted array of 64-bit hashes.

    Case and punctuation around words are ignored. If a text has no anchors, every word is treated as one, so
    the set is empty only for null texts and texts without words.
    """
    return chunked_udf(spots.of, "array<bigint>", text_of(text))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints: 1 if both are empty, null if below ``threshold``.

    The intersection is skipped when the set lengths alone rule out reaching the threshold.
    """
    min_size = F.least(F.size(left), F.size(right))
    max_size = F.greatest(F.size(left), F.size(right))

    def compute_similarity(intersection_size: Column) -> Column:
        jaccard = intersection_size / (min_size + max_size - intersection_size)
        return F.when(jaccard >= threshold, jaccard)

    # The one-element array binds the intersection size to a variable, so it is not recomputed at each reference.
    similarity = F.transform(
        F.array(F.size(F.array_intersect(left, right))), compute_similarity
    )[0]
    return F.when(max_size == 0, 1.0).when(min_size / max_size >= threshold, similarity)


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    spots: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Compute the similarity of ``text_col`` to each of ``other_cols``, row by row and without a shuffle.

    Adds ``<name>_signatures`` for every text column and ``near_<name>`` for each of ``other_cols``. Null is treated
    as empty text. Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    signature_cols = {name: f"{name}_signatures" for name in (text_col, *other_cols)}

    def kernel(*columns: pa.Array) -> pa.Array:
        signature_sets = (
            pa.concat_arrays([spots.of(*chunk) for chunk in iter_chunks([column])])
            for column in columns
        )
        return ragged.records(
            **dict(zip(signature_cols.values(), signature_sets, strict=True))
        )

    return_type = ", ".join(
        f"`{field}` array<bigint>" for field in signature_cols.values()
    )
    fingerprints = expand_struct(
        df, chunked_udf(kernel, return_type, *map(text_of, signature_cols))
    )
    reference = fingerprints[signature_cols[text_col]]
    return fingerprints.withColumns(
        {
            f"near_{name}": jaccard_similarity(
                reference, fingerprints[signature_cols[name]]
            )
            for name in other_cols
        }
    )


def find_near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, spots: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return each row's ``doc_id`` and ``class_id``.

    A class is a connected component of pairs with similarity of at least ``threshold``, identified by its lowest
    ``doc_id``. No qualifying pair is missed. Every input row yields an output row, even with duplicate or null ids;
    ``class_id`` is null only if all ids in the class are. Other columns are dropped. Null texts are treated as
    empty, and all texts without words form one class. Texts are never truncated. Empty input returns no rows.

    Identical signature sets are deduplicated. Each set is first compared with its bucket leaders, which connects a
    large cluster of near-duplicates in linear time. Only sets still in different components are compared pairwise.
    """
    if not _EPSILON < threshold <= 1:
        raise ConfigError("the threshold must be above 0 and at most 1")
    fingerprints = docs.select("doc_id", signatures(spots=spots).alias("signatures"))
    fingerprints = scratch.stage(
        fingerprints.withColumn(
            "node", F.unhex(F.md5(F.col("signatures").cast("string")))
        ),
        "signed",
    )
    signature_sets = fingerprints.groupBy("node", "signatures").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    signature_sets = scratch.stage(signature_sets, "sets")
    postings = scratch.stage(
        _build_postings(signature_sets, threshold - _EPSILON), "postings"
    )

    leader_pairs = _with_bucket_leaders(postings, "node").filter(
        F.col("node") != F.col("leader")
    )
    edges = scratch.stage(
        _verify_candidates(
            leader_pairs.withColumnRenamed("leader", "neighbour"),
            signature_sets,
            threshold,
        ),
        "links",
    )
    candidates = _pairs_across_components(
        scratch.stage(_with_components(postings, edges), "postings"),
        threshold - _EPSILON,
    )
    clustered = _with_components(
        signature_sets.drop("signatures"),
        edges.union(_verify_candidates(candidates, signature_sets, threshold)),
    )

    clustered = scratch.stage(clustered, "classes")
    class_ids = clustered.groupBy("component").agg(
        F.min("first").alias("class_id"), F.count("*").alias("size")
    )
    clustered = look_up(
        clustered, Lookup(class_ids, ["component"], "inner", row_count="size")
    )
    doc_classes = look_up(
        fingerprints.select("doc_id", "node"),
        Lookup(clustered, ["node"], "inner", row_count="copies"),
    )
    return doc_classes.select("doc_id", "class_id")


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index in which any two sets that meet the similarity threshold share a bucket.

    Such sets share one of their rarest signatures (prefix filtering) and fall in the same or adjacent length
    partitions, whose bounds grow by a factor of ``1 / threshold``. A bucket is a signature in a pair of partitions.
    """
    exploded = signature_sets.select("node", F.explode("signatures").alias("signature"))
    frequencies = scratch.stage(exploded.groupBy("signature").count(), "frequencies")
    with_counts = look_up(
        exploded, Lookup(frequencies, ["signature"], "inner", row_count="count")
    )
    sorted_sets = with_counts.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("count", "signature"))).alias("all")
    )
    length = F.size("all")
    prefix = F.slice("all", 1, (length - F.ceil(threshold * length) + 1).cast("int"))
    partition = F.floor(F.log(length) / -math.log(threshold)).alias("partition")
    entries = sorted_sets.select(
        "node",
        length.alias("length"),
        partition,
        F.posexplode(prefix).alias("rarer", "entry"),
    )
    buckets = F.array(
        *(
            F.xxhash64("entry.signature", F.col("partition") + offset)
            for offset in (0, 1)
        )
    )
    remaining = (F.col("length") - F.col("rarer")).alias("remaining")
    return entries.filter("entry.count > 1").select(
        "node", "length", remaining, F.explode(buckets).alias("bucket")
    )


def _with_bucket_leaders(postings: DataFrame, column: str) -> DataFrame:
    """Add each bucket's ``size`` and ``leader`` (minimum of ``column``), dropping buckets with one distinct value."""
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min(column).alias("leader"),
        F.max(column).alias("last"),
    )
    mixed_buckets = scratch.stage(
        bucket_stats.filter(F.col("leader") != F.col("last")).drop("last"), "buckets"
    )
    return look_up(
        postings, Lookup(mixed_buckets, ["bucket"], "inner", row_count="size")
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _pairs_across_components(postings: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that share a bucket but not a component. Large buckets are salted to avoid skew.

    Positional filtering: from their rarest shared signature onward, both sets need enough ``remaining`` signatures
    to reach the threshold. This prunes pairs that differ too much in length or share only a common phrase.
    """
    with_leaders = _with_bucket_leaders(postings, "component")
    num_blocks = F.ceil(F.col("size") / _BLOCK_SIZE)
    non_leaders = with_leaders.filter(F.col("component") != F.col("leader"))
    replicated = non_leaders.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).alias("one")
    salted = with_leaders.withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks)
    ).alias("other")
    min_overlap = (
        threshold / (1 + threshold) * (F.col("one.length") + F.col("other.length"))
    )
    pairs = replicated.join(salted, ["bucket", "block"]).filter(
        "other.component < one.component"
    )
    candidates = pairs.filter(
        F.least("one.remaining", "other.remaining") >= min_overlap
    )
    return candidates.select("one.node", F.col("other.node").alias("neighbour"))


def _verify_candidates(
    pairs: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (``node``, ``neighbour``) pairs whose Jaccard similarity meets the threshold."""
    pair_cols = ("node", "neighbour")
    candidates = scratch.stage(pairs.select(*pair_cols).distinct(), "candidates")
    lookups = (
        Lookup(
            signature_sets.select("node", "signatures").toDF(key, f"{key}_set"),
            [key],
            "inner",
        )
        for key in pair_cols
    )
    is_similar = jaccard_similarity(
        F.col("node_set"), F.col("neighbour_set"), threshold
    ).isNotNull()
    return look_up(candidates, *lookups).filter(is_similar).select(*pair_cols)
