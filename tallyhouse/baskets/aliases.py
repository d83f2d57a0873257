"""Group stock codes that refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch


def find_alias_groups(lines: DataFrame) -> DataFrame:
    """Return each stock code with its alias group's minimum code and size.

    Groups are the connected components formed by linking codes that share a trimmed description.
    """
    lines_with_code = lines.filter(F.col("stock_code").isNotNull())
    names = scratch.stage(
        lines_with_code.select(
            "stock_code", F.trim("description").alias("name")
        ).distinct(),
        "product-names",
    )
    non_empty_names = names.filter(F.col("name") != "")
    # Linking each code to the minimum code for its name yields the same components as linking all pairs.
    name_groups = non_empty_names.groupBy("name").agg(
        F.min("stock_code").alias("neighbour"), F.count("*").alias("codes")
    )
    edges = look_up(
        non_empty_names,
        Lookup(
            name_groups.filter(F.col("codes") > 1), ["name"], "inner", row_count="codes"
        ),
    )
    aliases = connected_components(edges.withColumnRenamed("stock_code", "node")).toDF(
        "stock_code", "group_code"
    )

    group_sizes = aliases.groupBy("group_code").agg(
        (F.count("*") + 1).alias("group_size")
    )
    codes = names.select("stock_code").distinct().join(aliases, "stock_code", "left")
    codes_with_group = codes.withColumn(
        "group_code", F.coalesce("group_code", "stock_code")
    )
    codes_with_size = look_up(
        codes_with_group, Lookup(group_sizes, ["group_code"], row_count="group_size")
    )
    return codes_with_size.select(
        "stock_code",
        "group_code",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
