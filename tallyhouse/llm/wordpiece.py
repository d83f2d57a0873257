"""Count greedy WordPiece tokens in linear time, without materializing them.

Follows LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021). When the vocabulary trie has no matching
edge, a failure link leads to the node for the suffix that remains after popping the longest pieces, so no
character is read twice. Only the number of popped pieces is stored.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of, expand_struct
from tallyhouse.llm.tasks import chunked_udf
from tallyhouse.llm.words import Words

_WORD_START, _INSIDE_WORD, _NOWHERE = 0, 1, -1


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each text, without a shuffle.

    A word that cannot be tokenized counts as one unknown token. Words and texts are never truncated, and null or
    empty texts have zero counts. All rows are preserved, including duplicates.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(automaton.count, distinct_words), np.int64, len(distinct_words)
        )[words.codes]
        unknown_counts = ragged.totals(piece_counts == 0, words.offsets)
        token_counts = ragged.totals(piece_counts, words.offsets) + unknown_counts
        return ragged.records(
            n_words=words.counts, n_tokens=token_counts, n_unknown=unknown_counts
        )

    return expand_struct(
        docs,
        chunked_udf(
            kernel, "n_words bigint, n_tokens bigint, n_unknown bigint", text_of()
        ),
    )


class PieceAutomaton:
    """A trie of word-initial pieces and a trie of continuation pieces, connected by failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failures = [_NOWHERE] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link(terminal_nodes)

    @classmethod
    def from_list(
        cls, path: str | Path, continuation_prefix: str = "##"
    ) -> PieceAutomaton:
        """Load a WordPiece vocabulary: one piece per line, with continuations marked by ``continuation_prefix``."""
        pieces = Path(path).read_text("utf-8").split("\n")
        continuation_pieces = [
            piece.removeprefix(continuation_prefix)
            for piece in pieces
            if piece.startswith(continuation_prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(continuation_prefix)],
            continuation_pieces,
        )

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> PieceAutomaton:
        """Load a SentencePiece model, excluding special tokens. Single-character pieces may also start a word."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = [
            model.id_to_piece(id_)
            for id_ in range(len(model))
            if not any(check(id_) for check in special_checks)
        ]
        initial_pieces = [
            piece.removeprefix("▁")
            for piece in pieces
            if piece.startswith("▁") or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in pieces if not piece.startswith("▁")]
        )

    def count(self, word: str) -> int:
        """Return the number of pieces in ``word`` by greedy longest match, or 0 if tokenization fails."""
        children = self._children
        failure_links = self._failures
        pop_counts = self._popped
        node, count = _WORD_START, 0
        for character in word:
            while character not in children[node]:
                count = count + pop_counts[node]
                node = failure_links[node]
                if node == _NOWHERE:
                    return 0
            node = children[node][character]
        while node not in (_INSIDE_WORD, _NOWHERE):
            count = count + pop_counts[node]
            node = failure_links[node]
        return 0 if node == _NOWHERE else count

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute failure links and pop counts breadth-first, since a link always points to a shallower node."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failures[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                target = self._failures[parent]
                pop_count = self._popped[parent]
                while target != _NOWHERE and character not in self._children[target]:
                    target, pop_count = (
                        self._failures[target],
                        pop_count + self._popped[target],
                    )
                if target != _NOWHERE:
                    self._failures[node], self._popped[node] = (
                        self._children[target][character],
                        pop_count,
                    )
