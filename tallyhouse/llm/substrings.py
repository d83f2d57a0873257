"""Exact substring deduplication across a corpus, using one FM-index per shard.

Querying every shard with every document would take quadratic time, so the corpus is sharded by content:

1. Each window of words has an *anchor*, the minimum hash of its n-grams (a minimizer, Roberts et al.,
   2004). Equal windows have equal anchors. Consecutive windows with the same anchor form a *passage*.
2. Passages are partitioned by anchor. Those whose anchor occurs only once are skipped.
3. Each shard's passages are indexed and then queried against that index. Their matching statistics give the
   intervals that are at least one window long and also occur earlier.
4. Hot anchors are salted across many shards. Windows with no earlier match in their shard are merged into
   fewer shards each round, so shard size does not grow with the number of duplicates.

Hashes are used only for partitioning. The index compares the actual words, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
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
from tallyhouse.llm.fm_index import SEPARATOR, FMIndex
from tallyhouse.llm.tasks import (
    Columns,
    chunked_udf,
    map_chunks,
    map_partitions,
    releasing_shuffles,
)
from tallyhouse.llm.words import Words, chain_hashes
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch

_ANCHOR_WORDS = 6
# Maximum windows per passage. Only repetitive text keeps one anchor this long; longer runs are split.
_PASSAGE_WINDOWS = 32
_SHARD_BYTES = 1 << 20

_POSITION_SCHEMA = "doc bigint, variant bigint, start int"
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, group_limit: int = 1000
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a lower ``doc_id``, or at a lower offset in the same document. Matches are found
    in the original input, so the first occurrence is kept. Words are removed with their trailing whitespace; the rest
    is unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (zero-based word offsets).

    Null texts stay null and have no words. Texts are never truncated. Rows with the same id and text are
    deduplicated into one row. Null ids sort last, and texts that share an id are ordered deterministically.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.

    Args:
        group_limit: approximate maximum number of passages per anchor in one shard. Does not affect the result.
    """
    if window < 1 or group_limit < 2:
        raise ConfigError("window must be at least 1 and group_limit at least 2")
    keyed_docs = keyed(docs)
    with releasing_shuffles(docs.sparkSession):
        matches = _find_earlier_matches(
            _find_shared_passages(keyed_docs, window, group_limit), window, group_limit
        )
    matches_by_doc = matches.groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "stop")).alias("matches")
    )
    joined = deduplicate_by_key(keyed_docs).join(matches_by_doc, KEY, "left")
    result = F.col("cut")
    return restore_input_columns(
        joined.withColumn(
            "cut",
            chunked_udf(
                _remove_spans, _REMOVAL_SCHEMA, text_of("row.text"), F.col("matches")
            ),
        ),
        text=F.when(F.col("row.text").isNotNull(), result.text),
        n_words=result.n_words,
        n_removed=result.n_removed,
        removed_spans=result.removed_spans,
    )


def _find_shared_passages(
    keyed_docs: DataFrame, window: int, group_limit: int
) -> DataFrame:
    """Return the passages whose ``anchor`` occurs more than once, with the number of ``groups`` to salt it into."""
    text, count = text_of("row.text"), F.col("count")
    positions = map_chunks(
        keyed_docs.select(text, *KEY),
        partial(_anchor_positions, window),
        f"anchor bigint, count int, {_POSITION_SCHEMA}",
    )
    anchor_counts = positions.groupBy("anchor").agg(
        F.sum(count).alias("count"),
        *(F.min(name).alias(name) for name in (*KEY, "start")),
    )
    # Listing singleton anchors instead of shared ones avoids a join on the anchor, which may be a hot key.
    singleton_or_hot = anchor_counts.filter(
        (count == 1) | (count > group_limit)
    ).groupBy(*KEY)
    anchor_stats = singleton_or_hot.agg(
        F.collect_list(F.when(count == 1, F.col("start"))).alias("lone"),
        F.collect_list(F.when(count > 1, F.struct("anchor", "count"))).alias("crowded"),
    )
    anchor_stats = scratch.stage(anchor_stats, "anchors")
    hot_anchors = scratch.stage(
        anchor_stats.select(F.inline("crowded")).hint("rebalance"), "crowded-anchors"
    )

    with_singletons = (
        deduplicate_by_key(keyed_docs)
        .join(anchor_stats, KEY, "left")
        .select(text, *KEY, "lone")
    )
    passages = map_chunks(
        with_singletons,
        partial(_passage_texts, window),
        f"anchor bigint, {_POSITION_SCHEMA}, words binary",
    )
    passages = look_up(passages, Lookup(hot_anchors, ["anchor"], row_count="count"))
    return passages.withColumn(
        "groups", F.coalesce(F.ceil(count / group_limit), F.lit(1))
    ).drop("count")


def _find_earlier_matches(
    passages: DataFrame, window: int, group_limit: int
) -> DataFrame:
    """Return the word intervals (``start``, ``stop``) that also occur earlier in the corpus."""
    passages = passages.withColumn(
        "group", F.pmod(F.xxhash64(*KEY, "start"), F.col("groups"))
    )
    schema = f"{_POSITION_SCHEMA}, stop int, words binary, group bigint, groups bigint"
    matches_by_round = []
    while True:
        partitioned = passages.repartition("anchor", "group").sortWithinPartitions(
            "anchor", "group"
        )
        results = map_partitions(partitioned, partial(_search_shards, window), schema)
        staged = scratch.stage_with_metrics(
            results, "matches", unsettled=F.count("words")
        )
        matches_by_round.append(
            staged.rows.filter(F.col("words").isNull()).select(*KEY, "start", "stop")
        )
        if not staged.measures["unsettled"]:
            return reduce(DataFrame.union, matches_by_round)
        # Each group emits a distinct window at most once, so merging group_limit groups is safe.
        passages = staged.rows.filter(F.col("words").isNotNull()).withColumns(
            {
                "anchor": F.xxhash64("words"),
                "group": F.floor(F.col("group") / group_limit),
                "groups": F.ceil(F.col("groups") / group_limit),
            }
        )


def _hash_phrases(words: Words, window: int) -> tuple[np.ndarray, int]:
    """Return the hash of the n-gram starting at each word, and the number of n-grams per window."""
    hashes = words.hashes()
    ngram_size = min(_ANCHOR_WORDS, window)
    return (
        reduce(
            chain_hashes, (np.roll(hashes, -shift) for shift in range(ngram_size))
        ).view(np.int64),
        window - ngram_size + 1,
    )


def _split_passages(
    words: Words, window: int, ngram_hashes: np.ndarray, ngrams_per_window: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's anchor, start index and window count. Every window belongs to exactly one passage."""
    rolling_min, width = ngram_hashes, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min, np.roll(rolling_min, -step))
        width = width + step

    windows = words.windows(window)
    anchors = rolling_min[windows]
    run_starts = np.flatnonzero(ragged.changes(anchors, words.owners[windows]))
    first_windows = np.flatnonzero(
        ragged.concat_ranges(0, np.diff(run_starts, append=len(windows)))
        % _PASSAGE_WINDOWS
        == 0
    )
    return (
        anchors[first_windows],
        windows[first_windows],
        np.diff(first_windows, append=len(windows)),
    )


def _word_positions(
    words: Words, starts: np.ndarray, docs: pa.Array, variants: pa.Array
) -> Columns:
    text_indices = words.owners[starts]
    return {
        "doc": docs.take(text_indices),
        "variant": variants.take(text_indices),
        "start": starts - words.offsets[text_indices],
    }


def _anchor_positions(
    window: int, texts: pa.Array, docs: pa.Array, variants: pa.Array
) -> Columns:
    """Return each passage's anchor, anchor count and position.

    Every occurrence is counted, since a passage that contains its anchor twice may have an internal duplicate.
    """
    words = Words(texts)
    ngram_hashes, ngrams_per_window = _hash_phrases(words, window)
    anchors, starts, window_counts = _split_passages(
        words, window, ngram_hashes, ngrams_per_window
    )
    ngram_counts = window_counts + ngrams_per_window - 1
    anchor_counts = ragged.totals(
        ngram_hashes[ragged.concat_ranges(starts, ngram_counts)]
        == np.repeat(anchors, ngram_counts),
        ragged.sizes_to_offsets(ngram_counts),
    )
    return {
        "anchor": anchors,
        "count": anchor_counts,
        **_word_positions(words, starts, docs, variants),
    }


def _passage_texts(
    window: int, texts: pa.Array, docs: pa.Array, variants: pa.Array, lone: pa.Array
) -> Columns:
    words = Words(texts)
    anchors, starts, window_counts = _split_passages(
        words, window, *_hash_phrases(words, window)
    )
    singleton_starts = lone.flatten().to_numpy() + _first_word_offsets(words, lone)
    is_shared = ~np.isin(starts, singleton_starts, kind="table")
    starts = starts[is_shared]
    phrases = pa.array(
        words.phrases(starts, starts + window_counts[is_shared] + window - 1),
        pa.binary(),
    )
    return {
        "anchor": anchors[is_shared],
        "words": phrases,
        **_word_positions(words, starts, docs, variants),
    }


def _first_word_offsets(words: Words, per_text_lists: pa.ListArray) -> np.ndarray:
    """Return each text's first word index, repeated once per element of that text's list."""
    return np.repeat(
        words.offsets[:-1], per_text_lists.value_lengths().fill_null(0).to_numpy()
    )


def _search_shards(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Split a partition sorted by anchor and group into shards of whole groups, and search each shard."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        is_group_start = ragged.changes(
            buffer["anchor"].to_numpy(), buffer["group"].to_numpy()
        )
        group_offsets = np.flatnonzero(np.append(is_group_start, True))
        *full_shards, last_shard = ragged.chunks(
            ragged.totals(pc.binary_length(buffer["words"]).to_numpy(), group_offsets),
            _SHARD_BYTES,
        )
        for shard in full_shards:
            yield from _search_shard(
                buffer[group_offsets[shard.start] : group_offsets[shard.stop]], window
            )
        buffer = buffer[group_offsets[last_shard.start] :]
    if buffer is not None:
        yield from _search_shard(buffer, window)


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield the intervals that also occur earlier in the shard, then any unresolved windows with their ``words``."""
    shard = shard.sort_by([(name, "ascending") for name in (*KEY, "start")])
    words = Words(shard["words"])
    stream = np.insert(words.codes + 1, words.offsets[1:], SEPARATOR)
    index = FMIndex(stream)

    def find_long_matches(stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = index.matching_statistics(stream, stops - 1 + words.owners[stops - 1])
        return (stops - lengths)[lengths >= window], stops[lengths >= window]

    def get_unmatched_windows(
        windows: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return windows[
            ~ragged.interval_mask(starts, stops - window + 1, len(words))[windows]
        ]

    def build_output(
        starts: np.ndarray, stops: np.ndarray, phrases: pa.Array
    ) -> Columns:
        passage_indices = words.owners[starts]
        shift = (shard["start"].to_numpy() - words.offsets[:-1])[passage_indices]
        passthrough_cols = {
            name: shard[name].take(passage_indices)
            for name in (*KEY, "group", "groups")
        }
        return {
            **passthrough_cols,
            "start": starts + shift,
            "stop": stops + shift,
            "words": phrases,
        }

    # One search from a passage's end resolves every window its match covers; only the rest need their own search.
    suffix_matches = find_long_matches(words.offsets[1:])
    windows = get_unmatched_windows(words.windows(window), *suffix_matches)
    starts, stops = np.concatenate(
        (suffix_matches, find_long_matches(windows + window)), axis=1
    )
    yield build_output(starts, stops, pa.nulls(len(starts), pa.binary()))

    unresolved = get_unmatched_windows(
        windows[shard["groups"].to_numpy()[words.owners[windows]] > 1], starts, stops
    )
    if len(unresolved):
        yield build_output(
            unresolved,
            unresolved + window,
            pa.array(words.phrases(unresolved, unresolved + window), pa.binary()),
        )


def _remove_spans(texts: pa.Array, matches: pa.ListArray) -> pa.Array:
    words = Words(texts)
    starts, stops = (
        field.to_numpy() + _first_word_offsets(words, matches)
        for field in matches.flatten().flatten()
    )
    is_removed = ragged.interval_mask(starts, stops, len(words))

    run_offsets = np.flatnonzero(
        np.append(ragged.changes(is_removed, words.owners), True)
    )
    starts = run_offsets[:-1][is_removed[run_offsets[:-1]]]
    stops = run_offsets[1:][is_removed[run_offsets[:-1]]]
    text_indices = words.owners[starts]
    spans = ragged.records(
        start=starts - words.offsets[text_indices],
        stop=stops - words.offsets[text_indices],
    )
    span_offsets = np.searchsorted(starts, words.offsets)

    byte_offsets, data = ragged.get_buffers(texts)
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(data))[stops], byte_offsets[text_indices + 1]
    )
    segment_lengths = np.diff(
        np.column_stack((byte_starts, byte_stops)).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    return ragged.records(
        text=ragged.to_binary_array(
            byte_offsets
            - ragged.sizes_to_offsets(byte_stops - byte_starts)[span_offsets],
            retained_bytes,
        ),
        n_words=words.counts,
        n_removed=ragged.totals(is_removed, words.offsets),
        removed_spans=ragged.to_list_array(span_offsets, spans),
    )
