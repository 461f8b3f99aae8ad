"""Algorithms on a single corpus-wide graph, given as an edge list with ``src`` and ``dst`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    posexplode,
)

from apklake.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    with_group_aggregates,
)
from apklake.session import IterationCheckpointer, materialize_as_table

_CHECKPOINT_INTERVAL = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by its smallest node. That node itself is omitted.

    Implements the alternating algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond".
    It converges in a logarithmic number of iterations even on a long chain. Minimums are computed by aggregation,
    so a node with millions of neighbours never has all its edges collected in one task.
    """
    src, dst = col("src"), col("dst")
    # Invariant: every edge points from the larger node to the smaller one.
    oriented = edges.where(src != dst).select(
        greatest(src, dst).alias("src"), least(src, dst).alias("dst")
    )
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(oriented.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges.select(src.alias("node"), dst.alias("component"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each ``node`` with its ``in_degree``, ``out_degree`` and PageRank ``score``. Self-loops are ignored.

    Teleportation and dangling nodes both distribute rank uniformly, so scores are proportional to the fixed point
    where each node's weight is 1 plus a damped share of its in-neighbours' weights. Weights never decrease, and if
    an iteration raises none by more than d, the remaining relative error is at most d. Scores are therefore within
    a relative ``tolerance`` of their converged values.
    """
    edges = materialize_as_table(
        edges.select("src", "dst").where("src != dst").distinct()
    )
    is_outgoing = col("pos") == 0
    nodes = materialize_as_table(
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(
            count_if(~is_outgoing).alias("in_degree"),
            count_if(is_outgoing).alias("out_degree"),
        )
    )
    share = (damping / col("out_degree")).alias("share")
    weighted_edges = edges.join(nodes, edges.src == nodes.node).select(
        "node", "dst", share
    )
    # A self-loop with a null share carries each node and its previous weight into the next iteration.
    links = broadcast_if_small(
        weighted_edges.union(nodes.selectExpr("node", "node", "NULL"))
    )

    checkpointer = IterationCheckpointer()
    weights = nodes.selectExpr("node", "1D AS weight")
    max_delta = 1.0
    while max_delta > tolerance:
        for _ in range(_CHECKPOINT_INTERVAL):
            weights = _propagate_weights(weights, links)
        weights = checkpointer.advance(weights)
        max_delta, total = weights.selectExpr(
            "coalesce(max(weight - last_weight), 0)", "sum(weight)"
        ).first()
    return nodes.join(weights, "node").select(
        *nodes.columns, (col("weight") / total).alias("score")
    )


def _propagate_weights(weights: DataFrame, links: DataFrame) -> DataFrame:
    return (
        weights.join(links, "node")
        .groupBy(expr("dst AS node"))
        .agg(
            expr("1 + coalesce(sum(weight * share), 0) AS weight"),
            expr("max(weight) FILTER (WHERE share IS NULL) AS last_weight"),
        )
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``node`` row per edge endpoint, with ``pos`` 0 for the source and 1 for the destination."""
    return edges.select(posexplode(array("src", "dst")).alias("pos", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, itself included."""
    minimums = edges.groupBy("src").agg(F.min("dst")).toDF("dst", "smallest")
    return (
        skew_safe_left_join(edges, minimums, ["dst"])
        .selectExpr("src", "coalesce(smallest, dst) AS dst")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return (
        with_group_aggregates(edges, ["src"], F.min("dst").alias("smallest"))
        .selectExpr("if(dst = smallest, src, dst) AS src", "smallest AS dst")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    degrees = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(F.min("pos").alias("pos"), count("*").alias("degree"))
    )
    return degrees.where((col("pos") == 0) & (col("degree") > 1)).isEmpty()
