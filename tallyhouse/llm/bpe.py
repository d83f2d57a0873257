"""Byte-level BPE: encode texts to token ids and decode them back.

Each text's ids are packed into one binary value of little-endian unsigned 32-bit integers, the format that
training data loaders memory-map. Encoding and decoding require no shuffle.
"""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of, expand_struct
from tallyhouse.llm.pretokenize import split_texts
from tallyhouse.llm.tasks import chunked_udf

ID = np.dtype("<u4")

_NO_RANK = 2**31 - 1
_CACHED_SLICES = 250_000
# Vectorized merging takes one iteration per merge, so longer pre-tokens are merged individually with a heap.
_SHORT_SLICE_BYTES = 96
# Bytes that map to their own code point in a tokenizer JSON file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode(
    docs_df: DataFrame, codec: BytePairCodec, with_offsets: bool = False
) -> DataFrame:
    """Tokenize each text, adding ``token_ids`` and ``n_tokens``. Special token strings are encoded as plain text.

    With ``with_offsets``, ``token_ends`` holds each token's end byte offset in the text, so any token span
    can be mapped back to its source. Null or empty texts produce no tokens. All rows are kept, including
    duplicates, and texts are never truncated.
    Input columns are preserved unless an output column has the same name. Empty input returns no rows.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        offsets, ids = codec.encode(texts)
        fields = {
            "token_ids": ragged.to_binary_array(offsets, ids),
            "n_tokens": np.diff(offsets),
        }
        if with_offsets:
            fields["token_ends"] = ragged.to_list_array(
                offsets, codec.token_ends(offsets, ids)
            )
        return ragged.records(**fields)

    return_type = "token_ids binary, n_tokens bigint" + (
        ", token_ends array<int>" if with_offsets else ""
    )
    return expand_struct(docs_df, chunked_udf(encode_batch, return_type, text_of()))


def decode(rows: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null decodes to empty bytes; an unknown id raises an error.

    The result is binary because a token sequence may end in the middle of a multi-byte character.
    """

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        byte_offsets, data = ragged.get_buffers(packed_ids)
        return codec.decode(byte_offsets // ID.itemsize, data.view(ID))

    return rows.withColumn(
        "decoded",
        chunked_udf(decode_batch, "binary", F.coalesce("token_ids", F.lit(b""))),
    )


class BytePairCodec:
    """A BPE vocabulary and its merge rules. Each task has its own copy, which caches encoded pre-tokens."""

    def __init__(
        self,
        tokens: Sequence[bytes],
        rules: Sequence[tuple[bytes, bytes, int]],
        ignore_merges: bool,
    ) -> None:
        """Build a codec from ``tokens`` in id order and (left, right, rank) ``rules``. Lower ranks merge first.

        With ``ignore_merges``, a pre-token that is already in the vocabulary is emitted as a single token.
        """
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        self._tokens = pa.array(tokens, pa.large_binary())
        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(
            [
                token_to_id[left] * len(tokens) + token_to_id[right]
                for left, right, _ in rules
            ],
            dtype=np.int64,
        )
        self._merged = np.array(
            [token_to_id[left + right] for left, right, _ in rules], np.int64
        )
        self._ranks = np.array([*(rank for *_, rank in rules), _NO_RANK])
        self._whole_tokens = ignore_merges
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_ranks(cls, path: str | Path) -> BytePairCodec:
        """Load a ``.tiktoken`` file. Two tokens merge if their concatenation is a token, whose id is the rank."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in filter(None, lines)
        }
        splits = (
            (token[:pos], token[pos:], rank)
            for token, rank in ranks.items()
            for pos in range(1, len(token))
        )
        return cls(
            _tokens_by_id(ranks),
            [rule for rule in splits if rule[0] in ranks and rule[1] in ranks],
            True,
        )

    @classmethod
    def from_json(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE file in the ``tokenizers`` JSON format, which lists merges in rank order."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
        ):
            raise ConfigError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin1 = dict(enumerate(non_printable_bytes, 256))

        def to_bytes(token: str) -> bytes:
            return token.translate(to_latin1).encode("latin1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (to_bytes(left), to_bytes(right), rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        tokens = _tokens_by_id(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()}
        )
        return cls(tokens, rules, model.get("ignore_merges", False))

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the per-text offsets and the flat array of token ids."""
        offsets, pieces = split_texts(texts)
        distinct = pieces.dictionary_encode()
        packed_ids = self._look_up(
            distinct.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        byte_offsets, data = ragged.get_buffers(
            pa.array(packed_ids, pa.large_binary()).take(distinct.indices)
        )
        return byte_offsets[offsets] // ID.itemsize, data.view(ID)

    def decode(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        byte_offsets, data = ragged.get_buffers(self._tokens.take(ids))
        return ragged.to_binary_array(byte_offsets[offsets], data)

    def token_ends(self, offsets: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return each token's exclusive end byte offset within its decoded sequence."""
        ends = ragged.sizes_to_offsets(
            np.diff(ragged.get_buffers(self._tokens)[0])[ids]
        )
        return ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        """Return each pre-token's packed ids. The cache resets when full, to bound its size and adapt to the data."""
        if not self._cache or len(self._cache) > _CACHED_SLICES + len(self):
            seed_tokens = self._tokens.to_pylist() if self._whole_tokens else []
            self._cache = {
                token: token_id.to_bytes(ID.itemsize, "little")
                for token_id, token in enumerate(seed_tokens)
            }
        cache = self._cache
        cache_misses = [piece for piece in pieces if piece not in cache]
        if short_pieces := [
            piece for piece in cache_misses if len(piece) <= _SHORT_SLICE_BYTES
        ]:
            cache.update(
                zip(short_pieces, self._merge_side_by_side(short_pieces), strict=True)
            )
        cache.update(
            (piece, self._merge_by_heap(piece))
            for piece in cache_misses
            if len(piece) > _SHORT_SLICE_BYTES
        )
        return [cache[piece] for piece in pieces]

    def _merge_side_by_side(self, pieces: list[bytes]) -> np.ndarray:
        """Apply vectorized BPE: each iteration merges the leftmost lowest-rank pair of every unfinished pre-token."""
        byte_offsets, data = ragged.get_buffers(pa.array(pieces, pa.large_binary()))
        ids = self._byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        active_idx = np.arange(len(data))
        sizes = np.diff(byte_offsets)
        while len(active_idx):
            offsets = ragged.sizes_to_offsets(sizes)
            current_ids = ids[active_idx]
            rule_idx = self._pairs.get_indexer(
                current_ids * len(self) + np.roll(current_ids, -1)
            )
            rule_idx[offsets[1:] - 1] = -1
            best_rank_pos = np.minimum.reduceat(
                self._ranks[rule_idx] << 32 | np.arange(len(active_idx)), offsets[:-1]
            )
            can_merge = best_rank_pos >> 32 != _NO_RANK
            left = best_rank_pos[can_merge] & 0xFFFFFFFF
            ids[active_idx[left]] = self._merged[rule_idx[left]]
            keep_mask[active_idx[left + 1]] = False
            active_idx = active_idx[np.repeat(can_merge, sizes) & keep_mask[active_idx]]
            sizes = sizes[can_merge] - 1
        return ragged.to_binary_array(
            ragged.sizes_to_offsets(keep_mask)[byte_offsets], ids[keep_mask].astype(ID)
        ).to_numpy(zero_copy_only=False)

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Apply the same BPE merges to one pre-token in O(n log n) time, using a heap and a linked list."""
        ids = [None, *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), None]
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))
        rules = self._rules
        heap = [
            (rule[0], left)
            for left in range(len(piece))
            if (rule := rules.get((ids[left], ids[left + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_idx[left]
            rule = rules.get((ids[left], ids[right]))
            if rule is None or rule[0] != rank:
                continue
            ids[left], ids[right] = rule[1], None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for pos in (prev_idx[left], left):
                if rule := rules.get((ids[pos], ids[next_idx[pos]])):
                    heapq.heappush(heap, (rule[0], pos))
        return np.array(
            [token_id for token_id in ids if token_id is not None], ID
        ).tobytes()

    @cached_property
    def _rules(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each mergeable pair of token ids to its rank and merged token id."""
        merges = zip(self._ranks[:-1].tolist(), self._merged.tolist(), strict=True)
        return {
            divmod(pair, len(self)): merge
            for pair, merge in zip(self._pairs, merges, strict=True)
        }


def _tokens_by_id(token_to_id: dict[bytes, int]) -> list[bytes]:
    """Return the tokens in id order, filling unassigned ids with empty bytes."""
    id_to_token = {token_id: token for token, token_id in token_to_id.items()}
    return [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)]
