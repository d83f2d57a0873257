"""Many-to-one joins with size-based broadcasting and salting for skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions, create_small_df

# Maximum size of a hot key's salt bucket, as a fraction of the average shuffle partition.
_SALT_BUCKET_FRACTION = 0.25
# Fraction of rows sampled to detect hot keys. The join itself always processes every row.
_SAMPLE_FRACTION = 0.01


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup table and its join options.

    Attributes:
        members: the lookup table, with at most one row per key; its non-key columns are added to the input.
        on: the join key columns, which must have the same names on both sides.
        how: 'left' keeps unmatched rows, 'inner' drops them.
        match_nulls: whether to compare join keys with null-safe equality.
        row_count: a column of ``members`` holding the input row count per key. Avoids scanning for hot keys.
        tally: a table of keys whose ``count`` sums to the input row count per key, used when ``members``
            has no such column.
    """

    members: DataFrame
    on: Sequence[str]
    how: Literal["left", "inner"] = "left"
    match_nulls: bool = False
    row_count: str | None = None
    tally: DataFrame | None = None


def look_up(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Join ``df`` to each lookup table in order. All join keys must be columns of ``df`` itself.

    Lookup tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join
    in which each hot key is salted across several tasks and its lookup row is replicated to each of them.
    """
    joined_df = df
    for lookup in lookups:
        if fits_broadcast(lookup.members):
            joined_df = _join(joined_df, F.broadcast(lookup.members), lookup.on, lookup)
        elif hot_keys := _find_hot_keys(df, lookup):
            joined_df = _salted_join(joined_df, lookup, hot_keys)
        else:
            joined_df = _join(joined_df, lookup.members, lookup.on, lookup)
    return joined_df.drop("_origin")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on the named columns with null-safe equality, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the optimizer's size for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], lookup: Lookup
) -> DataFrame:
    if lookup.match_nulls:
        return join_null_safe(df, lookup_df, on, lookup.how)
    return df.join(lookup_df, list(on), lookup.how)


def _find_hot_keys(df: DataFrame, lookup: Lookup) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets.

    Every hot key exceeds one bucket, so the shuffle partition count bounds the number of keys collected.
    """
    key_hash = _key_hash(df, lookup).alias("hash")
    if lookup.row_count:
        counts_df = lookup.members.select(
            key_hash, F.col(lookup.row_count).alias("count")
        )
    elif lookup.tally is not None:
        counts_df = lookup.tally.groupBy(key_hash).agg(F.sum("count").alias("count"))
    else:
        counts_df = df.sample(_SAMPLE_FRACTION, seed=0).groupBy(key_hash).count()
    bucket_size = (
        counts_df.agg(F.sum("count")).scalar()
        * _SALT_BUCKET_FRACTION
        / get_shuffle_partitions(df.sparkSession)
    )
    num_buckets = F.ceil(F.col("count") / bucket_size)
    return dict(counts_df.filter(num_buckets > 1).select("hash", num_buckets).collect())


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_keys: Mapping[int, int]
) -> DataFrame:
    hot_keys_df = F.broadcast(
        create_small_df(
            df.sparkSession, list(hot_keys.items()), "_hash bigint, _pieces int"
        )
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(
            hot_keys_df, _key_hash(df, lookup) == F.col("_hash"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hash", "_pieces")

    # Salt by source partition ID rather than a random number so a row gets the same salt on task retry.
    # Capture the ID before the first shuffle and reuse it, because every shuffle merges some of the buckets.
    if "_origin" not in df.columns:
        df = df.withColumn("_origin", F.spark_partition_id())
    salted_df = add_salt(df, F.col("_origin") % num_buckets)
    replicated_df = add_salt(
        lookup.members, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return _join(salted_df, replicated_df, [*lookup.on, "_salt"], lookup).drop("_salt")


def _key_hash(df: DataFrame, lookup: Lookup) -> Column:
    """Hash the join key after casting it to the types in ``df``, since equal int and bigint values hash differently."""
    return F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in lookup.on)
    )
