"""As-of joins: match each row to the latest event with the same key at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import add_running_max


def as_of_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the matching event's non-key columns to ``left`` as the struct ``output_col``, or null if none matches.

    Timestamp ties go to the event with the greatest values in its remaining columns, compared left to right.
    The inputs are unioned into one timeline rather than joined, so the cost is linear in their size
    and a hot key's rows are distributed across many tasks.
    """
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    event_structs = events.select(
        *keys, time_col, F.struct(time_col, *value_cols).alias("_event")
    )
    is_left = F.col("_event").isNull()
    timeline = left.unionByName(event_structs, allowMissingColumns=True)
    # Hashing the whole row lets the range partitioner split rows that share the same key and timestamp.
    order_by = [time_col, is_left, F.xxhash64(*timeline.columns)]
    return (
        add_running_max(timeline, order_by, keys, **{output_col: F.col("_event")})
        .filter(is_left)
        .drop("_event")
    )
