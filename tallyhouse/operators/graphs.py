"""Algorithms on undirected graphs, represented as edge lists with ``node`` and ``neighbour`` columns.

Each pass is staged to shared storage to truncate the query plan, so a lost executor costs at most one pass.
No step collects a node's full adjacency list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.lookup import Lookup, look_up
from tallyhouse.sources import scratch

_EDGE_COLUMNS = ("node", "neighbour")
_STEPS_PER_PASS = 7
_LINKS_PER_SHARD = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``. The minimum node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), which flatten a chain in a logarithmic number of passes.
    """
    oriented = edges.select(F.greatest(*_EDGE_COLUMNS), F.least(*_EDGE_COLUMNS)).toDF(
        *_EDGE_COLUMNS
    )
    oriented = scratch.stage(
        oriented.filter(F.col("node") != F.col("neighbour")).distinct(), "edges"
    )
    while not _is_star_forest(oriented):
        oriented = scratch.stage(
            _small_star(scratch.stage(_large_star(oriented), "edges")), "edges"
        )
    return oriented.withColumnRenamed("neighbour", "component")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its degree (``neighbours``) and PageRank ``score``, weighted by edge ``weight``.

    Each edge must appear once. Scores sum to 1, and each has a relative error of at most ``tolerance``.

    An undirected graph has a real spectrum, so Chebyshev semi-iteration applies (Golub and Varga, 1961)
    and needs well under half the iterations of the power method.
    """
    symmetric_edges = _add_reverse_edges(scratch.stage(edges, "edges"))
    degrees = symmetric_edges.groupBy("node").agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )
    nodes = scratch.stage_with_metrics(degrees, "nodes")
    uniform_score = 1 / max(nodes.row_count, 1)
    teleport = (1 - damping) * uniform_score
    transitions = scratch.stage(
        _build_transitions(symmetric_edges, nodes.rows), "routes"
    )

    scores = nodes.rows.withColumns(
        {"score": F.lit(uniform_score), "previous": F.lit(uniform_score)}
    )
    omegas = _chebyshev_boosts(damping)
    while True:
        for omega in islice(omegas, _STEPS_PER_PASS):
            scores = _power_iteration_step(
                scores, transitions, damping, teleport, omega
            )
        staged = scratch.stage_with_metrics(
            scores, "scores", unsettled=_is_unconverged(damping, teleport, tolerance)
        )
        scores = staged.rows
        if not staged.measures["unsettled"]:
            return scores.select("node", "neighbours", F.col("stepped").alias("score"))


def _add_reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(
        edges.withColumns({"node": F.col("neighbour"), "neighbour": F.col("node")})
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
    )
    return look_up(edges, Lookup(min_neighbours, ["node"], "inner", row_count="degree"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    ascending_edges = _with_min_neighbour(_add_reverse_edges(edges)).filter(
        F.col("neighbour") > F.col("node")
    )
    return ascending_edges.select(
        F.col("neighbour").alias("node"), F.least("lowest", "node").alias("neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = F.when(F.col("neighbour") == F.col("lowest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return (
        _with_min_neighbour(edges)
        .select(source.alias("node"), F.col("lowest").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    has_parent = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _add_reverse_edges(edges)
        .groupBy("node")
        .agg((has_parent & (F.count("*") > 1)).alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()


def _build_transitions(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's transition probability (``share``), sharding the edges of high-degree nodes.

    Each node also gets a zero-probability self-loop, which carries its state through a step without an extra join.
    """
    transitions = look_up(
        edges, Lookup(nodes, ["node"], "inner", row_count="neighbours")
    ).select(
        "node",
        F.pmod(F.xxhash64("neighbour"), _last_shard() + 1).alias("shard"),
        "neighbour",
        (F.col("weight") / F.col("strength")).alias("share"),
    )
    return transitions.union(nodes.select("node", F.lit(0), "node", F.lit(0.0)))


def _power_iteration_step(
    scores: DataFrame,
    transitions: DataFrame,
    damping: float,
    teleport: float,
    omega: float,
) -> DataFrame:
    """Compute ``stepped`` with one power iteration, then extrapolate the new ``score`` by the factor ``omega``."""
    messages = scores.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), _last_shard()))
    ).join(transitions, ["node", "shard"])

    def get_node_state(column: str) -> Column:
        return F.max(F.when(F.col("share") == 0, F.col(column)))

    power_score = teleport + damping * F.sum(F.col("score") * F.col("share"))
    aggregated = messages.groupBy("neighbour").agg(
        get_node_state("neighbours").alias("neighbours"),
        get_node_state("strength").alias("strength"),
        power_score.alias("stepped"),
        get_node_state("score").alias("current"),
        (
            get_node_state("previous")
            + omega * (power_score - get_node_state("previous"))
        ).alias("next"),
    )
    return aggregated.toDF(
        "node", "neighbours", "strength", "stepped", "previous", "score"
    )


def _is_unconverged(damping: float, teleport: float, tolerance: float) -> Column:
    """Return an aggregate that is true if the residuals are too large to guarantee all scores are within ``tolerance``.

    If no residual exceeds ``a * teleport + b * strength``, each score's error is at most
    ``a * score + b * strength / (1 - damping)``. Each term is allocated just under half the tolerance.
    """
    error_budget = 0.49 * tolerance
    strength = F.col("strength")
    residual = F.abs(F.col("stepped") - F.col("previous"))
    required_b = F.max((residual - error_budget * teleport) / strength)
    return required_b / (1 - damping) > error_budget * F.min(
        F.col("stepped") / strength
    )


def _last_shard() -> Column:
    return F.floor(F.col("neighbours") / _LINKS_PER_SHARD)


def _chebyshev_boosts(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega
