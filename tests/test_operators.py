"""Tests for the generic operators on skewed input, where one key holds a third of the rows."""

import statistics
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import accumulate, groupby
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.errors import DataQualityError
from tallyhouse.operators.asof import as_of_join
from tallyhouse.operators.checks import require_unique
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.operators.ordering import add_row_numbers, add_running_sums, get_top_n
from tallyhouse.operators.quantiles import compute_exact_medians, with_quantile_scores
from tallyhouse.operators.versions import validate_version_continuity
from tallyhouse.session import create_small_df
from tests.support import (
    FEB,
    JAN,
    MAR,
    assert_same_rows,
    get_physical_plan,
    collect_tuples,
)

ROW_COUNT = 1800


@pytest.fixture(scope="module")
def records():
    """Return (id, key, value) tuples, about a third of which have a null key."""
    rng = Random(3)
    keys = [None] * 100 + [f"k{i}" for i in range(200)]
    return [
        (id_, rng.choice(keys), rng.randrange(40))
        for id_ in rng.sample(range(10**6), ROW_COUNT)
    ]


@pytest.fixture
def skewed(spark, as_on_a_cluster, records):
    return create_small_df(
        spark, records, "id bigint, key string, value bigint"
    ).repartition(16, "id")


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("row_count", [None, "rows"])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_shuffle_lookup_spreads_hot_key_across_partitions(
    spark, skewed, records, how, row_count
):
    counts = {
        key: count
        for key, count in Counter(key for _, key, _ in records).items()
        if key not in ("k1", "k2")
    }
    lookup_df = create_small_df(spark, list(counts.items()), "key string, rows bigint")
    joined_df = look_up(
        skewed, Lookup(lookup_df, ["key"], how, match_nulls=True, row_count=row_count)
    )

    assert_same_rows(
        joined_df,
        [
            (*row, counts.get(row[1]))
            for row in records
            if how == "left" or row[1] in counts
        ],
    )
    assert get_max_partition_size(joined_df) < counts[None]


def test_lookup_detects_hot_key_from_partial_counts(spark, skewed, records):
    counts = Counter(key for _, key, _ in records)
    lookup_df = create_small_df(spark, list(counts.items()), "key string, rows bigint")
    partial_counts_df = skewed.groupBy("key", "value").count()
    joined_df = look_up(
        skewed, Lookup(lookup_df, ["key"], match_nulls=True, tally=partial_counts_df)
    )

    assert_same_rows(joined_df, [(*row, counts[row[1]]) for row in records])
    assert get_max_partition_size(joined_df) < counts[None]


def test_hot_key_matches_across_int_and_bigint_join_keys(spark, as_on_a_cluster):
    df = spark.range(10_000, numPartitions=8).withColumn(
        "key", (F.col("id") % 2).cast("int")
    )
    assert (
        look_up(
            df,
            Lookup(
                create_small_df(spark, [(0,), (1,)], "key bigint"), ["key"], "inner"
            ),
        ).count()
        == 10_000
    )


def test_hot_key_hash_collision_does_not_duplicate_rows(spark, as_on_a_cluster):
    """Spark ignores nulls when hashing, so these two keys collide."""
    lookup_df = create_small_df(
        spark, [("x", None, 50), (None, "x", 50)], "a string, b string, rows bigint"
    )
    df = lookup_df.select("a", "b", F.explode(F.sequence(F.lit(1), F.lit(50))))
    assert (
        look_up(
            df, Lookup(lookup_df, ["a", "b"], match_nulls=True, row_count="rows")
        ).count()
        == 100
    )


def simulate_shuffle_output_loss(spark):
    """Unregister the first two map outputs of each shuffle, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    for shuffle_id in map(
        int, tracker.shuffleStatuses().keys().mkString(",").split(",")
    ):
        if tracker.getNumAvailableOutputs(shuffle_id) > 2:
            for map_index in (0, 1):
                with suppress(
                    Py4JJavaError
                ):  # An earlier test's shuffle may be cleaned up at any moment.
                    tracker.unregisterMapOutput(
                        shuffle_id, map_index, shuffle_server_id
                    )


def test_salts_and_row_numbers_are_stable_after_executor_loss(spark, skewed):
    keys_df, values_df = (
        skewed.groupBy(name).agg(F.count("*").alias(f"{name}_rows"))
        for name in ("key", "value")
    )
    joined_df = look_up(
        add_row_numbers(skewed, "number", ["id"]).repartition("id"),
        Lookup(keys_df, ["key"], match_nulls=True, row_count="key_rows"),
        Lookup(values_df, ["value"], row_count="value_rows"),
    )
    rows_before = joined_df.collect()
    simulate_shuffle_output_loss(spark)
    assert len(rows_before) == ROW_COUNT
    assert_same_rows(joined_df.collect(), rows_before)


def test_lookup_broadcasts_only_within_threshold(spark):
    df = spark.range(10).withColumnRenamed("id", "key")
    small_df, large_df = (
        spark.range(size).select(F.col("id").alias("key"), "id")
        for size in (100, 2**62)
    )
    assert "BroadcastHashJoin [key" in get_physical_plan(
        look_up(df, Lookup(small_df, ["key"]))
    )
    assert "BroadcastHashJoin [key" not in get_physical_plan(
        look_up(df, Lookup(large_df, ["key"]))
    )


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = create_small_df(spark, [(None,)], "key string")
    lookup_df = create_small_df(spark, [(None, 1)], "key string, id int")
    assert collect_tuples(look_up(df, Lookup(lookup_df, ["key"]))) == [(None, None)]
    assert collect_tuples(
        look_up(df, Lookup(lookup_df, ["key"], match_nulls=True))
    ) == [(None, 1)]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    skewed, records, partitions
):
    numbered_df = add_row_numbers(
        skewed.repartition(partitions), "number", [F.desc("id")], after=10
    )
    assert_same_rows(
        numbered_df,
        [
            (*row, number)
            for number, row in enumerate(sorted(records, reverse=True), 11)
        ],
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_row_numbers_and_running_sums_continue_across_partitions_within_group(
    skewed, records
):
    expected = []
    for _, group in groupby(
        sorted(records, key=lambda row: (str(row[1]), row[0])), key=lambda row: row[1]
    ):
        rows = list(group)
        totals = accumulate(value for _, _, value in rows)
        expected += [
            (*row, number, total)
            for number, (row, total) in enumerate(zip(rows, totals, strict=True), 1)
        ]
    numbered_df = add_row_numbers(skewed, "number", ["id"], ["key"])
    assert_same_rows(
        add_running_sums(numbered_df, ["id"], ["key"], total=F.col("value")), expected
    )


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(100)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.row_number().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            collect_tuples(unscalable_df)


def test_top_n_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(get_top_n(skewed, 3, ["id"], ["key"]))
    assert plan.index("Exchange hashpartitioning(key") < plan.index("3, Partial")


def test_medians_are_exact(skewed, records):
    groups = defaultdict(list)
    for id_, key, _ in records:
        groups[key].append(id_ % 1000)
    medians_df = compute_exact_medians(
        skewed.withColumn("value", F.col("id") % 1000), "key", "value"
    )
    assert_same_rows(
        medians_df,
        [
            (key, len(values), float(statistics.median(values)))
            for key, values in groups.items()
        ],
    )


def test_equal_values_get_equal_quantile_scores(skewed, records):
    values = [min(value, 25) for _, _, value in records]
    scores = {
        value: 1 + 5 * sum(other < value for other in values) // ROW_COUNT
        for value in set(values)
    }
    expected = [
        (*row, scores[value]) for row, value in zip(records, values, strict=True)
    ]
    assert_same_rows(
        with_quantile_scores(skewed, 5, score=F.least("value", F.lit(25))), expected
    )


def test_as_of_join_matches_latest_event_at_or_before_probe_time(skewed, records):
    def get_latest_event_id(key, time):
        events = [
            (value, id_)
            for id_, other, value in records
            if id_ % 3 == 0 and other == key and value <= time
        ]
        return max(events, default=(None, None))[1]

    joined_df = as_of_join(
        skewed.filter("id % 3 != 0"),
        skewed.filter("id % 3 = 0"),
        ["key"],
        "value",
        "event",
    )
    expected = [
        (id_, get_latest_event_id(key, value)) for id_, key, value in records if id_ % 3
    ]
    assert_same_rows(joined_df.select("id", F.col("event.id").alias("event")), expected)


def test_require_unique_rejects_duplicate_nulls(spark):
    df = create_small_df(
        spark, [(1, None), (2, None), (3, "1")], "key int, name string"
    )
    require_unique(df, "members", "key")
    with pytest.raises(DataQualityError, match="members repeats a key.*name"):
        require_unique(df, "members", "key", "name")


@pytest.mark.parametrize(
    "versions",
    [
        pytest.param([(JAN, FEB, False), (MAR, None, True)], id="gap"),
        pytest.param([(JAN, MAR, False), (FEB, None, True)], id="overlap"),
        pytest.param([(None, None, True), (None, None, True)], id="two current"),
        pytest.param([(JAN, None, False)], id="none current"),
    ],
)
def test_rejects_invalid_version_history(spark, versions):
    df = create_small_df(
        spark, versions, "effective_date date, end_date date, is_current boolean"
    )
    with pytest.raises(DataQualityError):
        validate_version_continuity(
            df.withColumn("member", F.lit("A")), "history", "member"
        )
