"""Settings and stages of the standard pipeline from raw documents to packed training sequences.

Each stage takes a Spark session, the documents output by the previous stage, and the input table directory.
All stages except :func:`pack` preserve their input columns. Handling of nulls, empty or very long texts,
duplicate rows and empty tables follows each stage's underlying operator.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ConfigError
from tallyhouse.llm import bpe, classifier, line_rules, packing, simhash, substrings
from tallyhouse.llm.documents import restore_input_columns
from tallyhouse.sources.tables import required_source

BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
BYTE_PAIR_MERGES = "byte_bpe_50k.json"
WORD_PIECES = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
REPEAT_WINDOW = 20
SEQUENCE_LENGTH, END_OF_DOCUMENT = 2048, 0


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the documents that meet the quality threshold, unchanged. If there are no labels, all are kept."""
    score = classifier.probability(quality_classifier(docs, data_dir))
    return docs.filter(score >= QUALITY_THRESHOLD)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including empty documents."""
    rule_results = line_rules.apply_rules(_stash_metadata_columns(docs))
    return _restore_with_text(rule_results.filter("kept"), F.col("cleaned_text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document of each near-duplicate group unchanged."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that occur earlier and drop documents emptied as a result. Those that had no words are kept."""
    deduplicated = substrings.remove_duplicate_substrings(
        _stash_metadata_columns(docs), REPEAT_WINDOW
    )
    all_words_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    return _restore_with_text(deduplicated.filter(~all_words_removed), F.col("text"))


def pack(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the packing manifest: one row per document piece, with its token id checksum and sequence assignment."""
    codec = bpe.BytePairCodec.from_json(
        resolve_tokenizer_file(BYTE_PAIR_MERGES, tokenizer_dir)
    )
    pieces = packing.tokenize_and_split(docs, codec, END_OF_DOCUMENT, SEQUENCE_LENGTH)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return packing.assign_sequences(with_checksums, SEQUENCE_LENGTH)


def quality_classifier(docs: DataFrame, data_dir: str) -> classifier.Classifier:
    """Train a classifier on the ``quality`` column of the ``labels`` table, excluding held-out rows."""
    labels = read(docs.sparkSession, data_dir, "labels").filter(~label_is_held_out())
    return classifier.fit_classifier(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def label_is_held_out() -> Column:
    """Return whether a document's label is held out from training to evaluate the classifier."""
    return fold(5) == 0


def fold(num_folds: int) -> Column:
    """Assign each document to one of ``num_folds`` folds by hashing its id. Null ids go to fold 0."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    with required_source(path := f"{data_dir}/{table}.parquet"):
        return spark.read.parquet(path)


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory, name)


def _stash_metadata_columns(docs: DataFrame) -> DataFrame:
    """Nest the metadata columns in a ``row`` struct so that an operator's output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _restore_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Restore the input columns with the new ``text``, recomputing ``n_chars`` if that column exists."""
    column_types = {field.name: field.dataType for field in df.schema["row"].dataType}
    length_override = (
        {"n_chars": F.length(text).cast(column_types["n_chars"])}
        if "n_chars" in column_types
        else {}
    )
    return restore_input_columns(df, text=text, **length_override)
