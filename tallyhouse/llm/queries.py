"""Named queries that each run one operator with its standard settings on a full table in ``data_dir``.

The input tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality) and ``conversations``
(conv_id, turn, role, text). Texts and token ids are reported as digests so that runs are easy to compare; the
operators return the full values. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    chat,
    classifier,
    language_model,
    line_rules,
    recipe,
    simhash,
    spotsigs,
    substrings,
    wordpiece,
)
from tallyhouse.llm.documents import text_of
from tallyhouse.llm.words import WHITE_SPACE


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count greedy WordPiece tokens per document, to estimate corpus size before tokenisation."""
    automaton = wordpiece.PieceAutomaton.from_sentencepiece(
        recipe.resolve_tokenizer_file(recipe.WORD_PIECES, tokenizer_dir)
    )
    token_counts = wordpiece.count_tokens(
        recipe.read(spark, data_dir, "documents"), automaton
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words; report each document's removed word count and remaining text digest."""
    docs = recipe.read(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(text_of(), rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " ")
    )
    deduplicated = substrings.remove_duplicate_substrings(docs, recipe.REPEAT_WINDOW)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    codec = bpe.BytePairCodec.from_ranks(
        recipe.resolve_tokenizer_file(recipe.BYTE_PAIR_RANKS, tokenizer_dir)
    )
    decoded = bpe.decode(
        bpe.encode(recipe.read(spark, data_dir, "documents"), codec), codec
    )
    ids_digest = F.sha2("token_ids", 256)
    bytes_digest = F.sha2("decoded", 256)
    return decoded.select(
        "doc_id",
        "n_tokens",
        ids_digest.alias("ids_sha256"),
        bytes_digest.alias("decoded_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack all documents into 2048-token sequences and return each piece's assignment."""
    return recipe.pack(
        spark, recipe.read(spark, data_dir, "documents"), data_dir, tokenizer_dir
    )


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents with SpotSigs, ignoring the boilerplate around their prose."""
    return spotsigs.find_near_duplicate_classes(
        recipe.read(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier trained with one of five folds held out."""
    docs = recipe.read(spark, data_dir, "documents")
    scored = classifier.classify(docs, recipe.quality_classifier(docs, data_dir))
    predicted = (
        (F.col("score") >= recipe.QUALITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", recipe.label_is_held_out().alias("held_out"), "score", predicted
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render and tokenise each conversation once per speaker, with the loss restricted to that speaker's turns."""
    codec = bpe.BytePairCodec.from_json(
        recipe.resolve_tokenizer_file(recipe.BYTE_PAIR_MERGES, tokenizer_dir)
    )
    examples = chat.render_per_speaker(recipe.read(spark, data_dir, "conversations"))
    return chat.tokenize_examples(
        examples, codec, start_id=len(codec), end_id=len(codec) + 1
    ).drop("messages")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        recipe.read(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line-level quality rules, and report each document's metrics and whether enough remains to keep it."""
    docs = recipe.read(spark, data_dir, "documents").select("doc_id", "text")
    return line_rules.apply_rules(docs).drop("text", "cleaned_text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a hidden Markov model and a unigram model, both trained on six of seven folds."""
    docs = recipe.read(spark, data_dir, "documents")
    is_held_out = recipe.fold(7) == 2
    model = language_model.fit_language_model(docs.filter(~is_held_out))
    train_tokens = (
        F.lit(int(model.vocabulary.counts.sum())).cast("bigint").alias("train_tokens")
    )
    scored = language_model.score_texts(docs.select("doc_id", "text"), model)
    scored = scored.withColumn("held_out", is_held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )
