"""Test frequent pairs, frequent itemsets and graph algorithms against brute-force references."""

import math
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.baskets import queries
from tallyhouse.operators import cooccurrence, graphs
from tallyhouse.operators.cooccurrence import Baskets, frequent_pairs
from tallyhouse.operators.itemsets import frequent_itemsets
from tallyhouse.session import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_records,
    collect_tuples,
    get_shuffle_write_bytes,
)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_data, odd_dir):
    return odd_dir if request.param == "odd" else str(sample_data / "sf0.01")


def stage_baskets(spark, baskets, block_size):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return Baskets.of(
        create_small_df(spark, rows, "invoice int, code int"),
        "invoice",
        "code",
        block_size,
    )


def assert_scores(actual, expected):
    scores = {node: (degree, score) for node, degree, score in collect_tuples(actual)}
    assert scores == {
        node: (degree, pytest.approx(score, rel=1e-3))
        for node, (degree, score) in expected.items()
    }
    assert sum(score for _, score in scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("min_baskets", [1, 3, 6])
def test_pair_counts_are_exact_with_many_large_baskets(
    spark, as_on_a_cluster, min_baskets
):
    rng = Random(min_baskets)
    baskets = [
        set(rng.sample(range(50), rng.choice([1, 2, 4, 4, 5, 9, 9, 30])))
        for _ in range(60)
    ]
    expected = [
        (*pair, count)
        for pair, count in brute_force.frequent_pairs(baskets, min_baskets).items()
    ]
    assert_same_rows(
        frequent_pairs(stage_baskets(spark, baskets, block_size=4), min_baskets),
        expected,
    )


@pytest.mark.parametrize("block_size", [5, 40])
def test_pair_counts_are_exact_when_hot_items_are_sharded(
    spark, monkeypatch, block_size
):
    monkeypatch.setattr(cooccurrence, "_PAIRS_PER_TASK", 15 * block_size)
    rng = Random(block_size)
    baskets = [{15, *rng.sample(range(30), size)} for size in [4] * 70 + [20, 20]]
    expected = [
        (*pair, count) for pair, count in brute_force.frequent_pairs(baskets, 4).items()
    ]
    assert_same_rows(
        frequent_pairs(stage_baskets(spark, baskets, block_size), 4), expected
    )


def test_infrequent_pairs_are_pruned_before_shuffle(spark):
    rng = Random(0)
    baskets = stage_baskets(
        spark, [rng.sample(range(2000), 150) for _ in range(100)], block_size=256
    )
    bytes_before = get_shuffle_write_bytes(spark)
    assert collect_tuples(frequent_pairs(baskets, 5))
    assert get_shuffle_write_bytes(spark) - bytes_before < 4 * 100 * math.comb(150, 2)


def test_basket_with_all_items_is_not_exploded_into_pairs(spark):
    """Enumerating every pair in the full basket would produce five billion rows."""
    items_df = spark.range(100_000)
    full_basket_df = items_df.select(F.lit("giant").alias("invoice"), "id")
    two_item_baskets_df = items_df.withColumn("repeat", F.explode(F.lit([1, 2, 3, 4])))
    two_item_baskets_df = two_item_baskets_df.select(
        F.concat_ws("/", F.floor(F.col("id") / 2), "repeat"), "id"
    )
    pairs_df = frequent_pairs(
        Baskets.of(full_basket_df.union(two_item_baskets_df), "invoice", "id"), 5
    )
    assert collect_tuples(
        pairs_df.groupBy(F.col("item_b") - F.col("item_a"), "baskets").count()
    ) == [(1, 5, 50_000)]


def test_itemsets_have_no_size_limit(spark, as_on_a_cluster):
    rng = Random(5)
    baskets = [
        set(rng.sample(range(30), 4)) | (set(range(9)) if basket_id < 4 else set())
        for basket_id in range(50)
    ]
    baskets.append(set(range(200)))
    expected = [
        (list(items), count)
        for items, count in brute_force.find_frequent_itemsets(baskets, 5)
    ]
    assert max(len(items) for items, _ in expected) >= 9
    assert_same_rows(
        frequent_itemsets(stage_baskets(spark, baskets, block_size=16), 5), expected
    )


def test_frequent_product_sets(spark, data_dir):
    baskets = brute_force.build_baskets(read_records(data_dir, "silver_lines"))
    itemsets = brute_force.find_frequent_itemsets(
        baskets, max(10, math.ceil(len(baskets) / 500))
    )
    expected = [
        (list(items), len(items), count, count / len(baskets))
        for items, count in itemsets
    ]
    assert_same_rows(queries.frequent_product_sets(spark, data_dir), expected)


def test_anchor_product_rank(spark, data_dir):
    edge_weights = brute_force.frequent_pairs(
        brute_force.build_baskets(read_records(data_dir, "silver_lines")), 5
    )
    assert_scores(
        queries.anchor_product_rank(spark, data_dir),
        brute_force.page_rank(edge_weights),
    )


def test_page_rank_converges_on_star_and_chain_graphs(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(graphs, "_LINKS_PER_SHARD", 40)
    edge_weights = {(0, leaf): 1 + leaf**2 for leaf in range(1, 300)} | dict.fromkeys(
        pairwise(range(299, 340)), 5
    )
    edge_weights[400, 401] = 10**6
    edges = [(*edge, weight) for edge, weight in edge_weights.items()]
    ranks_df = graphs.page_rank(
        create_small_df(spark, edges, "node int, neighbour int, weight bigint")
    )
    assert_scores(ranks_df, brute_force.page_rank(edge_weights))


def test_product_alias_groups(spark, data_dir):
    lines = [
        line
        for line in read_records(data_dir, "silver_lines")
        if line["stock_code"] is not None
    ]
    code_name_pairs = {
        (line["stock_code"], (line["description"] or "").strip(" ")) for line in lines
    }
    components = brute_force.find_connected_components(
        (code, (name,) if name else code) for code, name in code_name_pairs
    )
    aliases_by_code = {
        code: [node for node in components[code] if isinstance(node, str)]
        for code, _ in code_name_pairs
    }
    expected = [
        (code, min(aliases), len(aliases)) for code, aliases in aliases_by_code.items()
    ]
    assert_same_rows(queries.product_alias_groups(spark, data_dir), expected)


def test_connected_components_on_long_chains_and_hubs(spark, as_on_a_cluster):
    shuffled_chain = list(pairwise(Random(6).sample(range(200), 200)))
    edges = [
        *shuffled_chain,
        *pairwise(range(300, 400)),
        *((700, leaf) for leaf in range(500, 700)),
        (900, 900),
    ]
    expected = [
        (node, min(component))
        for node, component in brute_force.find_connected_components(edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(
            create_small_df(spark, edges, "node int, neighbour int")
        ),
        expected,
    )
