"""Reshape multiple columns or tables into one long-format table so they can share a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_variants(
    df: DataFrame, label_col: str, variants: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Emit each row once per variant in a single scan, adding the variant's columns and its name in ``label_col``."""
    structs = [
        F.struct(
            F.lit(variant).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for variant, columns in variants.items()
    ]
    return df.select("*", F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
