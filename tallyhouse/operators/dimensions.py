"""Build and merge dimension tables whose members are derived from line items.

Natural keys use exact, null-safe comparison, so null is a valid member.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.lookup import Lookup, join_null_safe
from tallyhouse.operators.ordering import add_row_numbers
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources import scratch


@dataclass(frozen=True)
class Dimension:
    """Definition of a dimension derived from line items.

    Attributes:
        name: the entity name used in reports and messages.
        key: the surrogate key column.
        natural_key: the natural key column in the dimension table.
        source_column: the natural key column in the source lines.
        attributes: the attribute columns copied from the source lines.
        position: the unique column that orders the source lines.
    """

    name: str
    key: str
    natural_key: str
    source_column: str
    attributes: tuple[str, ...]
    position: str

    def first_seen(self, lines: DataFrame, *group_cols: str) -> DataFrame:
        """Return the position and attributes of each member's first line, grouped by ``group_cols``."""
        members = first_per_key(
            lines, [*group_cols, self.source_column], self.attributes, self.position
        )
        return members.withColumnRenamed(self.source_column, self.natural_key)

    def build(self, lines: DataFrame) -> DataFrame:
        """Build the dimension from each member's first line, assigning surrogate keys from 1 in order of appearance."""
        return add_row_numbers(self.first_seen(lines), self.key, [self.position])

    def lowest_keys(self, members: DataFrame) -> DataFrame:
        """Return one row per natural key, resolving duplicates to the lowest surrogate key."""
        return members.groupBy(self.natural_key).agg(F.min(self.key).alias(self.key))

    def key_lookup(
        self, members: DataFrame, key_counts: DataFrame | None = None
    ) -> Lookup:
        """Return the surrogate key lookup for source lines. ``members`` must be unique on the natural key."""
        keys = members.select(
            F.col(self.natural_key).alias(self.source_column), self.key
        )
        return Lookup(keys, [self.source_column], match_nulls=True, tally=key_counts)

    def key_after(self, existing: DataFrame, new_members: DataFrame) -> DataFrame:
        """Assign ``new_members`` consecutive surrogate keys after the existing maximum, ordered by position."""
        return add_row_numbers(
            new_members,
            self.key,
            [self.position],
            after=max_surrogate_key(existing, self.key),
        )

    def add_members(self, existing: DataFrame, lines: DataFrame) -> DataFrame:
        """Append new members using their first occurrence in ``lines``, leaving existing members unchanged."""
        new_rows = join_null_safe(
            self.first_seen(lines),
            self.lowest_keys(existing),
            [self.natural_key],
            "left_anti",
        )
        return existing.unionByName(
            self.key_after(existing, new_rows).drop(self.position),
            allowMissingColumns=True,
        )

    def earliest(self, versions: DataFrame) -> DataFrame:
        """Return each member's surrogate key with the position and attributes of its lowest-position version."""
        return versions.groupBy(self.natural_key).agg(
            *(F.min(name).alias(name) for name in (self.key, self.position)),
            *(F.min_by(name, self.position).alias(name) for name in self.attributes),
        )

    def changes(self, versions: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the versions to append: new members with the next keys, and existing ones seen on an earlier line."""
        join_keys = [self.natural_key]
        incoming = scratch.stage(self.first_seen(lines), f"arriving-{self.name}s")
        existing = self.earliest(
            join_null_safe(versions, incoming, join_keys, "left_semi")
        )
        existing = existing.select(
            *join_keys, self.key, F.col(self.position).alias("_known_since")
        )
        joined = scratch.stage(
            join_null_safe(incoming, existing, join_keys, "left"),
            f"touched-{self.name}s",
        )
        inserted = self.key_after(
            versions, joined.filter(F.col(self.key).isNull()).drop(self.key)
        )
        return union_all(
            [joined.filter(F.col(self.position) < F.col("_known_since")), inserted]
        ).drop("_known_since")

    def upsert(self, existing: DataFrame, lines: DataFrame, batch: str) -> DataFrame:
        """Overwrite existing attributes and insert new members (SCD Type 1). Existing surrogate keys never change.

        A member's incoming attributes come from its first line in its highest ``batch``. The added ``action``
        column marks each row as 'inserted', 'updated' or 'unchanged'.
        """
        precedence = F.struct(batch, -F.col(self.position).cast("decimal(38,0)"))
        incoming = lines.groupBy(F.col(self.source_column).alias(self.natural_key)).agg(
            F.min(self.position).alias(self.position),
            F.max_by(F.struct(*self.attributes), precedence).alias("incoming"),
        )
        joined = join_null_safe(
            incoming, self.lowest_keys(existing), [self.natural_key], "left"
        )
        joined = scratch.stage(joined, f"incoming-{self.name}s")

        is_changed = F.col("incoming").isNotNull() & ~F.col("incoming").eqNullSafe(
            F.struct(*self.attributes)
        )
        updates = {
            name: F.when(is_changed, F.col("incoming")[name]).otherwise(F.col(name))
            for name in self.attributes
        }
        merged = (
            existing.join(joined.select(self.key, "incoming"), self.key, "left")
            .withColumns(
                {
                    **updates,
                    "action": F.when(is_changed, "updated").otherwise("unchanged"),
                }
            )
            .drop("incoming")
        )
        inserted = self.key_after(
            existing, joined.filter(F.col(self.key).isNull()).drop(self.key)
        )
        inserted = inserted.select(
            self.key, self.natural_key, "incoming.*", F.lit("inserted").alias("action")
        )
        return merged.unionByName(inserted, allowMissingColumns=True)


def aggregate_members(
    lines: DataFrame, *dimensions: Dimension
) -> dict[Dimension, DataFrame]:
    """Pre-aggregate ``lines`` in one pass for dimensions that share their position column and no other column.

    Each result has one row per member and combination of string attributes, with the line ``count`` and the first
    line's position and non-string attributes. It builds the same dimension as the original lines.
    """
    (order_col,) = {dim.position for dim in dimensions}
    # min_by on strings forces a sort-based aggregation, whereas grouping by them needs no sort.
    string_cols = {name for name, dtype in lines.dtypes if dtype == "string"}
    group_sets = [
        [dim.source_column, *(name for name in dim.attributes if name in string_cols)]
        for dim in dimensions
    ]
    non_string_cols = [
        name for dim in dimensions for name in dim.attributes if name not in string_cols
    ]
    aggregated = lines.groupingSets(group_sets, *chain(*group_sets)).agg(
        F.count("*").alias("count"),
        F.min(order_col).alias(order_col),
        *(F.min_by(name, order_col).alias(name) for name in non_string_cols),
        *(
            (F.grouping(dim.source_column) == 0).alias(f"is_{dim.name}")
            for dim in dimensions
        ),
    )
    staged = scratch.stage(aggregated, "member-tallies")
    return {
        dim: staged.filter(F.col(f"is_{dim.name}")).select(
            dim.source_column, *dim.attributes, order_col, "count"
        )
        for dim in dimensions
    }


def max_surrogate_key(members: DataFrame, key_col: str) -> int:
    """Return the highest assigned surrogate key, or 0 if there is none."""
    return members.agg(F.max(key_col)).first()[0] or 0
