"""Test WordPiece counts and byte-level BPE against naive implementations and public tokenizer libraries."""

import base64
import hashlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigError
from tallyhouse.llm import bpe, queries, recipe
from tallyhouse.llm.pretokenize import split_texts
from tallyhouse.llm.wordpiece import PieceAutomaton, count_tokens
from tallyhouse.llm.words import Words
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    edge_case_texts,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.text("'' \n\tstrvelmdxS1.é世\xa0\x1c", max_size=12), min_size=1, max_size=20
)


def cut(offsets, values):
    return [
        values[start:stop]
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ]


def load_tiktoken_encoder(path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def count_greedy_tokens(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        pieces = continuation_pieces if count else initial_pieces
        match_length = next(
            (length for length in range(len(word), 0, -1) if word[:length] in pieces), 0
        )
        if not match_length:
            return 0
        word, count = word[match_length:], count + 1
    return count


def varied_texts():
    rng = Random(3)
    unicode_text = "".join(
        map(chr, rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 9000))
    )
    long_pretokens = [
        "".join(rng.choices(alphabet, k=700))
        for alphabet in ("ab", "etaoin", "=-", " ", "01", "世界")
    ]
    return [*(text or "" for text in edge_case_texts()), unicode_text, *long_pretokens]


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words(pa.array(["sliced off", *texts])[1:])
    assert cut(words.offsets, words.strings.to_pylist()) == [
        split_on_whitespace(text) for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(EDGE_CASE_TEXT_STRATEGY)
def test_pretokenizer_matches_reference_regex(texts):
    offsets, pretokens = split_texts(pa.array(texts))
    assert cut(offsets, pretokens.cast(pa.string()).to_pylist()) == [
        regex.findall(PRETOKENIZER_PATTERN, text) for text in texts
    ]


@pytest.mark.parametrize(
    "name", [recipe.BYTE_PAIR_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_based_encoding_matches_tiktoken(tokenizer_dir, name):
    codec = bpe.BytePairCodec.from_ranks(tokenizer_dir / name)
    texts = varied_texts()
    offsets, token_ids = codec.encode(pa.array(texts))
    assert cut(offsets, token_ids.tolist()) == list(
        map(load_tiktoken_encoder(tokenizer_dir / name), texts)
    )
    assert codec.decode(offsets, token_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_merge_based_encoding_matches_tokenizers_on_cache_overflow(
    tokenizer_dir, codec, monkeypatch
):
    monkeypatch.setattr(bpe, "_CACHED_SLICES", 10 - len(codec))
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / recipe.BYTE_PAIR_MERGES))
    tokenizer.encode_special_tokens = True
    for text in varied_texts():
        assert (
            codec.encode(pa.array([text]))[1].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ConfigError, match="byte-level"):
        bpe.BytePairCodec.from_json(tokenizer_dir / "word_bpe_49k.json")


def test_bpe_round_trips_sample_corpus(spark, corpus_dir, tokenizer_dir):
    encode = load_tiktoken_encoder(tokenizer_dir / recipe.BYTE_PAIR_RANKS)
    expected = [
        (
            doc_id,
            len(token_ids),
            *(
                hashlib.sha256(data).hexdigest()
                for data in (np.array(token_ids, "<u4"), text.encode())
            ),
        )
        for doc_id, text in read_documents(corpus_dir)
        for token_ids in [encode(text)]
    ]
    result_df = queries.byte_pair_round_trip(spark, corpus_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(result_df, expected)


def test_bpe_round_trips_edge_case_rows_with_offsets(spark, codec):
    texts = [*edge_case_texts(), generate_prose(5, 2000) * 200]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    result = bpe.decode(bpe.encode(docs_df, codec, with_offsets=True), codec).toArrow()
    assert_columns_preserved(result, "token_ids", "n_tokens")
    assert result["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    for row in result[:-1].to_pylist():
        token_ids = np.frombuffer(row["token_ids"], bpe.ID)
        assert (
            cut([0, *row["token_ends"]], row["decoded"])
            == codec.decode(np.arange(len(token_ids) + 1), token_ids).to_pylist()
        )


def test_invalid_utf8_decodes_to_replacement_character(spark, codec):
    # Synthetic text containing an invalid UTF-8 byte.
    docs_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert collect_tuples(
        bpe.decode(bpe.encode(docs_df, codec), codec).select("decoded")
    ) == [("a\ufffdb".encode(),)]


@settings(max_examples=400, deadline=None, database=None)
@given(
    *[st.sets(st.text("abé", min_size=1, max_size=5), max_size=15)] * 2,
    st.lists(st.text("abé", max_size=14)),
)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    for extra_pieces in (set(), {"a", "b"}):
        vocab = initial_pieces | extra_pieces, continuation_pieces | extra_pieces
        automaton = PieceAutomaton(*vocab)
        assert [automaton.count(word) for word in words] == [
            count_greedy_tokens(word, *vocab) for word in words
        ]


def test_counts_wordpiece_tokens_in_edge_case_rows(spark, tmp_path):
    initial_pieces = {"ka", "kalo", "la", "x", "xx", "the", "O"}
    continuation_pieces = {"lo", "mi", "x", "xxx", ".", "ne", "ren"}
    (tmp_path / "vocab.txt").write_text(
        "\n".join([*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)])
        + "\n"
    )
    texts = [*edge_case_texts(), "kalomi? kalomi. " * 200_000]
    docs_df = with_conflicting_columns(documents(spark, [(7, text) for text in texts]))
    result = count_tokens(
        docs_df, PieceAutomaton.from_list(tmp_path / "vocab.txt")
    ).toArrow()

    n_tokens_by_word = {
        word: count_greedy_tokens(word, initial_pieces, continuation_pieces)
        for text in texts
        for word in set(split_on_whitespace(text))
    }
    counts_per_text = [
        [n_tokens_by_word[word] for word in split_on_whitespace(text)] for text in texts
    ]
    expected = [
        (len(counts), sum(counts) + counts.count(0), counts.count(0))
        for counts in counts_per_text
    ]
    assert (
        collect_tuples(result.select(["n_words", "n_tokens", "n_unknown"])) == expected
    )
    assert_columns_preserved(result, "n_words", "n_tokens")


def test_sentencepiece_vocabulary_covers_sample_corpus(spark, corpus_dir):
    counts_by_id = {
        row[0]: row[1:]
        for row in collect_tuples(queries.word_piece_counts(spark, corpus_dir))
    }
    for doc_id, text in read_documents(corpus_dir):
        n_words, n_tokens, n_unknown = counts_by_id[doc_id]
        assert (
            len(split_on_whitespace(text)) == n_words <= n_tokens <= len(text)
            and n_unknown == 0
        )
