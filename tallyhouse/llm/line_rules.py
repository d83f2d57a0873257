"""Quality rules that filter a document line by line, then reject it if too little remains.

A page with a menu and a cookie notice keeps its prose, while one made up mostly of such lines is rejected. The
rules follow those published for web corpora by Raffel et al. (2020), Rae et al. (2021) and Penedo et al. (2023).
Documents are evaluated independently, so there is no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm import ragged
from tallyhouse.llm.documents import text_of, expand_struct
from tallyhouse.llm.tasks import chunked_udf
from tallyhouse.llm.words import Words, chain_hashes

# Notices that sites put on every page.
BOILERPLATE = (
    "all rights reserved",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
# Link and button labels. A line consisting only of one of these is classified as navigation.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "next page",
    "previous page",
    "back to top",
    "skip to content",
    "add to cart",
)
_SYMBOLS, _SHOUTS, _MENU_BARS = b"#*$%&|<>", b"!?", b"|>"
_SENTENCE_END = r"""[.!?…:;؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, lost_share double, n_navigation_lines bigint, n_boilerplate_lines bigint, "
    "n_punctuation_lines bigint, cleaned_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`apply_rules`.

    Attributes:
        max_bars_per_word: a line with at least two of ``|>``, and more than this many per word, is navigation.
        menu_labels: a line consisting only of one of these labels (case-insensitive) is navigation.
        boilerplate: a line of at most ``notice_words`` words is boilerplate if it contains one of these phrases
            (case-insensitive).
        repeated_line_words: a line of at least this many words is boilerplate if it duplicates an earlier line.
        max_marks_per_word: a line fails the punctuation rule if its symbols, ``!`` and ``?`` total at least three
            and more than this many per word. It also fails if it has no sentence-ending punctuation.
        max_lost_share: a document is rejected if cleaning removes more than this fraction of its word characters.
        min_words: a document is rejected if it has fewer words than this.
        max_repeat_percent: a document is rejected if more than this percentage of its words fall in repeated
            n-grams of ``repeat_window`` words.
    """

    max_bars_per_word: float = 0.15
    menu_labels: tuple[str, ...] = MENU_LABELS
    boilerplate: tuple[str, ...] = BOILERPLATE
    notice_words: int = 25
    repeated_line_words: int = 5
    max_marks_per_word: float = 0.8
    max_lost_share: float = 0.5
    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8


def apply_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``kept`` flag, ``cleaned_text`` with failing lines removed, and the underlying quality metrics.

    Metrics on the input text are ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (``#*$%&|<>``);
    ``n_dup_lines`` (lines with words that duplicate an earlier line); ``n_repeat_words``; and ``base_failed`` (too
    short or too repetitive). ``lost_share`` is the fraction of word characters removed, and ``n_navigation_lines``,
    ``n_boilerplate_lines`` and ``n_punctuation_lines`` count each removed line under the first rule that it fails.

    Lines without words are preserved. Null text is treated as empty and rejected as too short. Texts are evaluated
    in full regardless of length, and all rows are returned, including duplicates.
    Other columns pass through unless an output column has the same name. Empty input returns no rows.
    """
    return expand_struct(
        docs, chunked_udf(partial(_evaluate_rules, rules), _REPORT_SCHEMA, text_of())
    )


def _evaluate_rules(rules: QualityRules, texts: pa.Array) -> pa.Array:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    text_offsets = ragged.sizes_to_offsets(lines_by_text.value_lengths().to_numpy())
    words = Words(lines)
    word_chars = ragged.totals(pc.utf8_length(words.strings).to_numpy(), words.offsets)
    n_symbols, n_emphasis_marks, n_separators = _count_bytes(
        lines, _SYMBOLS, _SHOUTS, _MENU_BARS
    )
    line_keys = (
        ragged.owners(text_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = pd.Index(line_keys).duplicated() & (words.counts > 0)

    is_navigation = (n_separators >= 2) & (
        n_separators > rules.max_bars_per_word * words.counts
    )
    is_navigation |= _matches_any_phrase(
        lines, rules.menu_labels, r"^[^\pL\pN]*(?:%s)[^\pL\pN]*$"
    )
    is_boilerplate = _matches_any_phrase(lines, rules.boilerplate) & (
        words.counts <= rules.notice_words
    )
    is_boilerplate |= is_duplicate & (words.counts >= rules.repeated_line_words)
    fails_punctuation = (n_symbols + n_emphasis_marks >= 3) & (
        n_symbols + n_emphasis_marks > rules.max_marks_per_word * words.counts
    )
    fails_punctuation |= ~np.asarray(pc.match_substring_regex(lines, _SENTENCE_END)) & (
        words.counts > 0
    )
    is_removed = is_navigation | is_boilerplate | fails_punctuation

    def sum_per_text(per_line: np.ndarray) -> np.ndarray:
        return ragged.totals(per_line, text_offsets)

    n_words = sum_per_text(words.counts)
    n_repeat_words = _count_repeat_words(
        words, words.offsets[text_offsets], rules.repeat_window
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    removed_fraction = sum_per_text(word_chars * is_removed) / np.maximum(
        sum_per_text(word_chars), 1
    )
    retained_lines = ragged.to_list_array(
        ragged.sizes_to_offsets(sum_per_text(~is_removed)), lines.filter(~is_removed)
    )
    return ragged.records(
        n_words=n_words,
        word_chars=sum_per_text(word_chars),
        n_symbols=sum_per_text(n_symbols),
        n_dup_lines=sum_per_text(is_duplicate),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed & (removed_fraction <= rules.max_lost_share),
        lost_share=removed_fraction,
        n_navigation_lines=sum_per_text(is_navigation),
        n_boilerplate_lines=sum_per_text(is_boilerplate & ~is_navigation),
        n_punctuation_lines=sum_per_text(
            fails_punctuation & ~is_boilerplate & ~is_navigation
        ),
        cleaned_text=pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    )


def _count_bytes(lines: pa.Array, *char_sets: bytes) -> list[np.ndarray]:
    """Return per-line occurrence counts for each set of ASCII characters."""
    offsets, data = ragged.get_buffers(lines)
    positions = np.flatnonzero(
        np.isin(np.arange(256), list(b"".join(char_sets))).take(data)
    )
    return [
        np.diff(
            np.searchsorted(
                positions[np.isin(data[positions], list(char_set))], offsets
            )
        )
        for char_set in char_sets
    ]


def _matches_any_phrase(
    lines: pa.Array, phrases: tuple[str, ...], pattern: str = "%s"
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(lines), bool)
    return np.asarray(
        pc.match_substring_regex(
            lines, pattern % "|".join(map(re.escape, phrases)), ignore_case=True
        )
    )


def _count_repeat_words(
    words: Words, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Count the words in each text covered by windows that occur more than once in that text.

    Candidate windows are compared word by word to rule out hash collisions, and dropped once they have no match.
    """
    starts, group_ids = _find_candidate_windows(words, offsets, window_size)
    is_candidate = ragged.interval_mask(starts, starts + window_size, len(words))
    token_ids = np.zeros(len(words), np.int32)
    token_ids[is_candidate] = (
        words.strings.filter(is_candidate).dictionary_encode().indices.to_numpy()
    )
    for shift in range(window_size):
        group_ids = pd.factorize(
            group_ids * len(token_ids) + token_ids[starts + shift]
        )[0]
        has_match = np.bincount(group_ids)[group_ids] > 1
        starts = starts.compress(has_match)
        group_ids = group_ids.compress(has_match)
    return ragged.totals(
        ragged.interval_mask(starts, starts + window_size, len(token_ids)), offsets
    )


def _find_candidate_windows(
    words: Words, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and text index of each window whose hash suggests a repeat within its text."""
    text_ids = ragged.owners(offsets)
    word_hashes = words.hashes()
    n_windows = max(len(words) - max(window_size, 1) + 1, 0)
    hashes = text_ids[:n_windows].view(np.uint64)
    for shift in range(window_size):
        hashes = chain_hashes(hashes, word_hashes[shift : shift + n_windows])
    # Pack each window's position into the low bits of its hash, so a plain sort can replace a much slower argsort.
    position_bits = n_windows.bit_length()
    sorted_keys = np.sort(
        hashes.view(np.int64) >> position_bits << position_bits | np.arange(n_windows)
    )
    is_group_start = np.append(ragged.changes(sorted_keys >> position_bits), True)
    starts = sorted_keys[~(is_group_start[:-1] & is_group_start[1:])] & (
        (1 << position_bits) - 1
    )
    starts = starts[starts + window_size <= offsets[text_ids[starts] + 1]]
    return starts, text_ids[starts]
