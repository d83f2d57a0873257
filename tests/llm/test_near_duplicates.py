"""Test SimHash and SpotSigs against brute-force pairwise comparison."""

import string
from random import Random

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import queries, simhash, spotsigs
from tallyhouse.session import create_small_df
from tests.llm.support import (
    assert_columns_preserved,
    documents,
    lower_ascii,
    label_connected_components,
    edge_case_documents,
    edge_case_texts,
    generate_prose,
    read_documents,
    with_conflicting_columns,
    split_on_whitespace,
    write_corpus,
)
from tests.support import assert_same_rows, collect_tuples, get_shuffle_write_bytes


def reference_simhash(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_spot_signatures(text):
    words = [
        word.lower().strip(string.punctuation) for word in split_on_whitespace(text)
    ]
    skip_words = {*spotsigs.ANTECEDENTS, *spotsigs.STOP_WORDS, ""}
    anchor_indices = [
        i for i, word in enumerate(words) if word in spotsigs.ANTECEDENTS
    ] or range(len(words))
    return {
        (words[i], *[word for word in words[i + 1 :] if word not in skip_words][:2])
        for i in anchor_indices
    }


def jaccard(left, right):
    return len(left & right) / len(left | right) if left or right else 1.0


def generate_near_duplicates(seed, count):
    """Generate near-duplicates by randomly replacing words in earlier texts or truncating them."""
    rng = Random(seed)
    texts = [generate_prose(seed, 200)]
    while len(texts) < count:
        words = rng.choice(texts[-3:]).split()
        for _ in range(rng.randrange(12)):
            words[rng.randrange(len(words))] = f"changed{rng.randrange(999)}"
        texts.append(" ".join(words[: len(words) - rng.choice([0, 0, 12])]))
    return texts


def test_simhash_groups_match_reference_on_sample_and_edge_cases(
    spark, corpus_dir, tmp_path
):
    sample_docs = [
        (doc_id + 1000, text) for doc_id, text in read_documents(corpus_dir)[:400]
    ]
    shared_prefix_docs = [
        (200 + step, generate_prose(5, 1000 + 10 * step)) for step in range(30)
    ]
    rows = sorted(
        [
            *edge_case_documents(),
            *sample_docs,
            *shared_prefix_docs,
            (300, generate_prose(3, 20_000)),
        ]
    )
    hashes = [reference_simhash(text) for _, text in rows]
    roots = label_connected_components(
        hashes, lambda left, right: (left ^ right).bit_count() <= 3
    )
    assert len(set(roots)) < len(set(hashes)) < len(rows)
    expected = [
        (row[0], f"{value:016x}", rows[root][0])
        for row, value, root in zip(rows, hashes, roots, strict=True)
    ]
    assert_same_rows(
        queries.simhash_groups(spark, write_corpus(tmp_path, rows)), expected
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_edges_preserve_components_with_skewed_segments(
    spark, as_on_a_cluster, distance
):
    rng, hashes = Random(distance), [0, 2**64 - 1, 2**63 + 12345]
    while len(hashes) < 300:
        flipped_bits = rng.sample(
            range(rng.choice([32, 64])), rng.randint(1, distance + 1)
        )
        hashes.append(rng.choice(hashes) ^ sum(1 << bit for bit in flipped_bits))
    hashes = sorted(set(hashes))
    fingerprints_df = create_small_df(
        spark,
        [(value - (value >> 63 << 64),) for value in hashes],
        "fingerprint bigint",
    )
    edge_rows = collect_tuples(
        simhash.build_hamming_edges(fingerprints_df, distance, block_size=4)
    )
    edges = {frozenset(node % 2**64 for node in edge) for edge in edge_rows}
    expected = label_connected_components(
        hashes, lambda left, right: (left ^ right).bit_count() <= distance
    )
    assert (
        label_connected_components(hashes, lambda *nodes: frozenset(nodes) in edges)
        == expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_prose(1)
    second = generate_prose(2)
    third = generate_prose(3)
    rows = [
        (5, first),
        (5, first),
        (9, first + " "),
        (None, first),
        (5, second),
        (None, third),
        (7, None),
        (8, ""),
    ]
    result = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).toArrow()
    assert_same_rows(
        result.select(["doc_id", "text"]),
        [(5, first), (5, second), (None, third), (7, None)],
    )
    assert_columns_preserved(result)


def test_drops_near_duplicates_without_shuffling_text(spark, tmp_path):
    rows = [(doc_id, generate_prose(doc_id, 20_000)) for doc_id in range(20)]
    docs_df = spark.read.parquet(
        f"{write_corpus(tmp_path, [*rows, (99, rows[0][1])])}/documents.parquet"
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert_same_rows(
        simhash.drop_near_duplicates(docs_df).select("doc_id", "text"), rows
    )
    assert (
        get_shuffle_write_bytes(spark) - bytes_before
        < sum(len(text) for _, text in rows) / 10
    )


def test_spot_signatures_ignore_boilerplate():
    article = "At a rally, the Mayor was cheered by an enormous crowd."
    with_boilerplate = f"Home | News | Sport\n{article.upper()}\nShare Print Login"
    signatures = (
        spotsigs.SpotSigsConfig()
        .of(pa.array([article, with_boilerplate, article.replace("enormous", "tiny")]))
        .to_pylist()
    )
    assert (
        signatures[0] == signatures[1] == sorted(signatures[0])
        and len(signatures[0]) == 4
    )
    assert len(set(signatures[0]) & set(signatures[2])) == 2


def test_similarity_matches_jaccard_of_spot_signatures(spark):
    texts = [
        *edge_case_texts(),
        *generate_near_duplicates(2, 4),
        generate_prose(1, 3000),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    pairs_df = with_conflicting_columns(
        create_small_df(spark, pairs, "text string, other string").coalesce(2)
    )
    pruned_similarity = spotsigs.jaccard_similarity(
        F.col("text_signatures"), F.col("other_signatures"), 0.5
    )
    result = (
        spotsigs.compare_texts(pairs_df, "text", ["other"])
        .withColumn("pruned", pruned_similarity)
        .toArrow()
    )
    signatures = {text: reference_spot_signatures(text) for text in texts}
    expected = [jaccard(signatures[left], signatures[right]) for left, right in pairs]
    assert result["near_other"].to_pylist() == expected
    assert result["pruned"].to_pylist() == [
        value if value >= 0.5 else None for value in expected
    ]
    assert_columns_preserved(result)


@pytest.mark.parametrize("threshold", [0.8, 1.0])
def test_spot_signature_classes_match_reference_components(spark, threshold):
    rows = sorted(
        [
            *edge_case_documents(),
            *enumerate(
                generate_near_duplicates(3, 40)[::-1] + generate_near_duplicates(4, 40),
                100,
            ),
        ]
    )
    rows += [rows[-1], (None, rows[-1][1]), (None, generate_prose(77))]
    roots = label_connected_components(
        [reference_spot_signatures(text) for _, text in rows],
        lambda *pair: jaccard(*pair) >= threshold,
    )
    classes_df = spotsigs.find_near_duplicate_classes(
        with_conflicting_columns(documents(spark, rows)), threshold
    )
    assert_same_rows(
        classes_df,
        [
            (doc_id, rows[root][0])
            for (doc_id, _), root in zip(rows, roots, strict=True)
        ],
    )
