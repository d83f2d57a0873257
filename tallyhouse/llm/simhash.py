"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Fingerprints are split into segments, each indexed in its own hash table. Two similar fingerprints have a segment
within a smaller Hamming distance, so probing a small Hamming ball around each segment finds every candidate.
Using 32-bit segments keeps false positives rare even with tens of billions of documents.

Exact duplicates share a fingerprint and are searched once. Skewed buckets are split into blocks that go to
separate tasks, and each task emits a spanning forest of its edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import ragged
from tallyhouse.llm.documents import (
    KEY,
    keyed,
    deduplicate_by_key,
    text_of,
    restore_input_columns,
)
from tallyhouse.llm.tasks import Columns, chunked_udf, map_partitions
from tallyhouse.llm.words import Words
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch

_HASH_SEED = 42
_SEGMENTS, _SEGMENT_BITS = 2, 32
_BLOCK_SIZE = 256
_COMPARISON_BATCH_SIZE = 1 << 20
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A bit is 1 if it is set in the XXH64 hash of more than half the shingles, counting duplicates, after ASCII
    lowercasing. A text shorter than ``shingle_words`` is one shingle; a null text or one with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ConfigError("a shingle needs at least one word")
    return chunked_udf(
        partial(_compute_fingerprints, shingle_words), "bigint", text_of(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Texts without words all have
    fingerprint 0 and so form one group. There is one output row per input row, even with duplicate or null ids;
    ``component_id`` is null only if all ids in the group are null. Other columns are dropped.
    Null texts are treated as empty, long texts are hashed in full, and empty input returns no rows.
    """
    hashed, members = _group_fingerprints(docs, shingle_words, max_distance)
    joined = look_up(
        hashed, Lookup(members, ["fingerprint"], "inner", row_count="copies")
    )
    return joined.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unchanged row, with the lowest ``doc_id``, per group from :func:`find_near_duplicate_groups`.

    Null ids sort last. Ties on the lowest id are broken deterministically by row content.
    All columns are preserved regardless of their names, and empty input returns no rows.
    """
    hashed, members = _group_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = members.filter("holds_keeper").select(
        *(f"keeper.{name}" for name in KEY)
    )
    key_counts = hashed.groupBy(*KEY).count()
    # Texts are shuffled only if there are duplicate rows or too many dropped keys to broadcast.
    dropped_keys = scratch.stage(
        key_counts.select(*KEY).join(canonical_keys, KEY, "left_anti"), "dropped"
    )
    unique_docs = (
        keyed(docs)
        if key_counts.filter(F.col("count") > 1).isEmpty()
        else deduplicate_by_key(keyed(docs))
    )
    return restore_input_columns(unique_docs.join(dropped_keys, KEY, "left_anti"))


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Build ``(node, neighbour)`` edges between distinct fingerprints.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    segments = (
        F.shiftrightunsigned("fingerprint", segment_index * _SEGMENT_BITS).bitwiseAND(
            2**_SEGMENT_BITS - 1
        )
        + (segment_index << _SEGMENT_BITS)
        for segment_index in range(_SEGMENTS)
    )
    entries = fingerprints.select(
        "fingerprint", F.explode(F.array(*segments)).alias("segment")
    )
    skewed_segments = (
        entries.groupBy("segment").count().filter(F.col("count") > block_size)
    )
    skewed_segments = Lookup(
        scratch.stage(skewed_segments, "crowded-segments"),
        ["segment"],
        row_count="count",
    )
    block_count = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))

    salted = look_up(entries, skewed_segments).withColumn(
        "block", F.pmod(F.xxhash64("fingerprint"), block_count)
    )
    buckets = salted.groupBy("segment", "block").agg(
        F.collect_list("fingerprint").alias("stored")
    )
    # Hamming distance is symmetric, so only the higher of two segment values needs to probe for the lower.
    with_flips = buckets.select(
        "*", F.explode(F.lit(_hamming_ball(max_distance // _SEGMENTS))).alias("flip")
    )
    probe_key = F.col("segment").bitwiseXOR(F.col("flip"))
    probes = with_flips.filter(probe_key <= F.col("segment")).select(
        probe_key.alias("segment"), F.col("stored").alias("probing")
    )
    probes = look_up(probes, skewed_segments).withColumn(
        "block", F.explode(F.sequence(F.lit(0), block_count - 1))
    )

    block_pairs = probes.join(buckets, ["segment", "block"]).select("probing", "stored")
    candidates = block_pairs.filter(
        (F.size("stored") > 1) | (F.col("stored") != F.col("probing"))
    )
    return map_partitions(
        candidates,
        partial(_verify_candidates, max_distance),
        "node bigint, neighbour bigint",
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a group membership table.

    The latter holds each distinct fingerprint's row count (``copies``) and its group's canonical row (``keeper``).
    """
    if max_distance < 0:
        raise ConfigError("max_distance cannot be negative")
    hashed = keyed(docs).select(
        *KEY, "row.doc_id", fingerprint("row.text", shingle_words).alias("fingerprint")
    )
    hashed = scratch.stage(hashed, "fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), F.min(F.struct(*KEY, "doc_id")).alias("first")
    )
    distinct = scratch.stage(distinct, "distinct-fingerprints")

    components = connected_components(
        build_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_components = distinct.join(components, "fingerprint", "left")
    with_components = with_components.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    canonical_rows = with_components.groupBy("component").agg(
        F.min("first").alias("keeper"), F.count("*").alias("size")
    )
    members = look_up(
        with_components,
        Lookup(
            scratch.stage(canonical_rows, "keepers"),
            ["component"],
            "inner",
            row_count="size",
        ),
    )
    is_canonical = (F.col("first") == F.col("keeper")).alias("holds_keeper")
    return hashed, scratch.stage(
        members.select("fingerprint", "copies", "keeper", is_canonical), "members"
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = ragged.concat_ranges(words.offsets[:-1], shingle_counts)
    doc_indices = words.owners[starts]
    stops = np.minimum(starts + shingle_words, words.offsets[doc_indices + 1])
    hashes = np.empty(len(starts), "<u8")
    for shift in range(min(shingle_words, len(starts))):
        non_overlapping = slice(shift, None, shingle_words)
        shingles = words.disjoint_phrases(
            starts[non_overlapping], stops[non_overlapping]
        )
        hashes[non_overlapping] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)),
            "<u8",
            len(shingles),
        )

    bit_counts = [
        np.bincount(
            doc_indices * 256 + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def _hamming_ball(radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` bits of a segment."""
    bit_combinations = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(_SEGMENT_BITS), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.int64
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Check the full Hamming distance between probing and stored fingerprints, and yield star edges for the matches."""
    for batch in batches:
        probing, stored = (column.values.to_numpy() for column in batch.columns)
        probing_offsets, stored_offsets = (
            column.offsets.to_numpy().astype(np.int64) for column in batch.columns
        )
        stored_sizes = np.diff(stored_offsets)
        pair_counts = np.diff(probing_offsets) * stored_sizes
        for chunk in ragged.chunks(pair_counts, _COMPARISON_BATCH_SIZE):
            row_indices = np.repeat(
                np.arange(chunk.start, chunk.stop), pair_counts[chunk]
            )
            left, right = np.divmod(
                ragged.concat_ranges(0, pair_counts[chunk]), stored_sizes[row_indices]
            )
            left = probing[probing_offsets[row_indices] + left]
            right = stored[stored_offsets[row_indices] + right]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _to_star_edges(left[is_match], right[is_match])


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Replace the edges with one edge from each non-root node to the lowest node in its connected component."""
    nodes, edges = np.unique(np.concatenate((left, right)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
    non_root = nodes != nodes[parents]
    return {"node": nodes[non_root], "neighbour": nodes[parents[non_root]]}
