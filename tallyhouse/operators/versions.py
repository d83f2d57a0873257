"""SCD Type 2 history: one row per dimension member and period of unchanged attributes.

A member has at most one state per ``effective_date``, so window size is bounded by the number of dates rather
than by the member's line count. A null ``effective_date`` means "since before records began".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.checks import require_no_violations


def build_scd2_versions(
    states_df: DataFrame, key_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Keep the states whose attributes changed, and add ``version_no``, ``end_date`` and ``is_current``.

    ``end_date`` is exclusive: it is the next version's ``effective_date``.
    """
    window = _version_window(key_col)
    state = F.struct(*attributes)
    changes_df = states_df.withColumn(
        "_opens", ~state.eqNullSafe(F.lag(state).over(window))
    ).filter("_opens")
    versions_df = changes_df.drop("_opens").withColumns(
        {
            "version_no": F.row_number().over(window),
            "end_date": F.lead("effective_date").over(window),
        }
    )
    return versions_df.withColumn("is_current", F.col("end_date").isNull())


def validate_version_continuity(
    versions_df: DataFrame, table_name: str, key_col: str
) -> None:
    """Raise unless each member's versions have no gaps or overlaps and only the latest is current."""
    next_start = F.lead("effective_date").over(_version_window(key_col))
    is_last = F.lead(F.lit(True)).over(_version_window(key_col)).isNull()
    has_duration = F.coalesce(F.col("effective_date") < F.col("end_date"), F.lit(True))
    is_valid = (
        F.col("end_date").eqNullSafe(next_start)
        & has_duration
        & F.col("is_current").eqNullSafe(is_last)
    )
    violations_df = (
        versions_df.withColumn("_sound", is_valid)
        .filter(~F.col("_sound"))
        .drop("_sound")
    )
    require_no_violations(
        violations_df,
        f"{table_name} has a gap, an overlap or not exactly one current version",
    )


def _version_window(key_col: str) -> WindowSpec:
    return Window.partitionBy(key_col).orderBy(F.asc_nulls_first("effective_date"))
