"""Traverse millions of independent class graphs at once, one per release.

A join-based traversal shuffles every graph on each iteration. Since a release's graph is almost always small,
whole releases are instead hashed into buckets of bounded size, shuffled once, and traversed in memory with numpy.
A release with more than ``max_nodes_per_task`` nodes is never loaded into a single task; it falls back to
iterative joins, which give the same result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, min_by, pmod, xxhash64

from apklake.operators.joins import broadcast_if_small
from apklake.operators.projections import with_column_evaluated_once
from apklake.schemas import RELEASE_ID
from apklake.session import IterationCheckpointer, materialize_as_table

MAX_NODES_PER_TASK = 200_000

_NODE_ID = [*RELEASE_ID, "node"]
_NODE_SCHEMA = "app_id string, apk_sha256 string, node string"
_NOT_FOUND = -1


def compute_hop_distances(
    nodes: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Return one row per ``node`` with ``hops``: the shortest distance from an ``is_start`` node, or null if unreachable.

    ``links`` lists other nodes in the same release; unknown names are ignored. Rows with the same name are merged
    into one node, and rows with a null name are dropped.
    """
    schema = f"{_NODE_SCHEMA}, hops bigint"
    return _dispatch_by_release_size(
        nodes,
        max_nodes_per_task,
        _compute_hops_in_memory,
        _compute_hops_with_joins,
        schema,
    )


def resolve_ancestors(
    nodes: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Return one row per ``node`` with its ``parent``, ``depth`` and ``base``.

    Parents are followed as long as they are nodes in the same release. ``depth`` is the number of such ancestors,
    and ``base`` is the parent of the chain's root, which may be null. Both are null if the chain leads into a cycle.
    Rows with the same name are deduplicated, keeping the one with the lowest ``precedence``.
    """
    schema = f"{_NODE_SCHEMA}, parent string, base string, depth bigint"
    return _dispatch_by_release_size(
        nodes,
        max_nodes_per_task,
        _resolve_ancestors_in_memory,
        _resolve_ancestors_with_joins,
        schema,
    )


def _dispatch_by_release_size(
    nodes: DataFrame,
    max_nodes_per_task: int,
    traverse_in_memory: Callable[[pa.Table], pa.Table],
    traverse_with_joins: Callable[[DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    # The count needs only the key columns, so column pruning keeps this pass from reading or parsing any code.
    release_sizes = nodes.groupBy(*RELEASE_ID).count()
    total_nodes, max_release_size = (
        value or 0
        for value in release_sizes.agg(F.sum("count"), F.max("count")).first()
    )
    n_buckets = max(
        4 * nodes.sparkSession.sparkContext.defaultParallelism,
        4 * total_nodes // max_nodes_per_task,
    )
    # Prevent the null filter from evaluating the node name expression a second time.
    nodes = with_column_evaluated_once(nodes, "node", col("node")).where(
        col("node").isNotNull()
    )

    def traverse_by_bucket(rows: DataFrame) -> DataFrame:
        return rows.groupBy(pmod(xxhash64(*RELEASE_ID), lit(n_buckets))).applyInArrow(
            traverse_in_memory, schema
        )

    if max_release_size <= max_nodes_per_task:
        return traverse_by_bucket(nodes)
    oversized = broadcast_if_small(
        release_sizes.where(col("count") > max_nodes_per_task)
    )
    oversized_results = traverse_with_joins(
        materialize_as_table(nodes.join(oversized, RELEASE_ID, "left_semi"))
    )
    return traverse_by_bucket(
        nodes.join(oversized, RELEASE_ID, "left_anti")
    ).unionByName(oversized_results)


class _NodeIndex:
    """Assign a zero-based index to each distinct node in a bucket."""

    def __init__(self, rows: pa.Table):
        release_keys = pc.binary_join_element_wise(
            *(rows[name] for name in RELEASE_ID), "\0"
        )
        self._names = pc.unique(rows["node"])
        self._release_offsets = _find_indices(
            release_keys, pc.unique(release_keys)
        ) * len(self._names)
        keys = self._release_offsets + _find_indices(rows["node"], self._names)
        self._keys, self.first_row, self.of_row = np.unique(
            keys, return_index=True, return_inverse=True
        )

    def find(self, rows: np.ndarray, names: pa.ChunkedArray) -> np.ndarray:
        """Return the node index of each name, looked up in the corresponding row's release, or ``_NOT_FOUND``."""
        name_indices = _find_indices(names, self._names)
        keys = self._release_offsets[rows] + name_indices
        positions = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(
            (name_indices != _NOT_FOUND) & (self._keys[positions] == keys),
            positions,
            _NOT_FOUND,
        )


def _find_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    return (
        pc.index_in(values, value_set).fill_null(_NOT_FOUND).to_numpy().astype(np.int64)
    )


def _compute_hops_in_memory(rows: pa.Table) -> pa.Table:
    """Run one breadth-first search over all releases in the bucket, pruning edges once their target is visited."""
    node_index = _NodeIndex(rows)
    link_rows = np.repeat(
        np.arange(rows.num_rows),
        pc.list_value_length(rows["links"]).fill_null(0).to_numpy(),
    )
    src = node_index.of_row[link_rows]
    dst = node_index.find(link_rows, pc.list_flatten(rows["links"]))
    hops = np.full(len(node_index.first_row), _NOT_FOUND)
    frontier = node_index.of_row[rows["is_start"].to_numpy()]
    level = 0
    while frontier.size:
        hops[frontier] = level
        is_dst_unvisited = (dst != _NOT_FOUND) & (hops[dst] == _NOT_FOUND)
        src = src[is_dst_unvisited]
        dst = dst[is_dst_unvisited]
        frontier = dst[hops[src] == level]
        level += 1
    nodes = rows.select(_NODE_ID).take(node_index.first_row)
    return nodes.append_column("hops", pa.array(hops, mask=hops == _NOT_FOUND))


def _compute_hops_with_joins(nodes: DataFrame) -> DataFrame:
    edges = nodes.select(*_NODE_ID, explode("links").alias("link"))
    start_nodes = nodes.where("is_start").select(*_NODE_ID).distinct()
    checkpointer = IterationCheckpointer()
    visited = checkpointer.advance(start_nodes.withColumn("hops", lit(0).cast("long")))
    level = 0
    while not (frontier := visited.where(col("hops") == level)).isEmpty():
        level += 1
        neighbors = edges.join(frontier, _NODE_ID, "left_semi").select(
            *RELEASE_ID, "link", lit(level)
        )
        visited = checkpointer.advance(
            visited.union(neighbors).groupBy(*_NODE_ID).agg(F.min("hops").alias("hops"))
        )
    return nodes.select(*_NODE_ID).distinct().join(visited, _NODE_ID, "left")


def _resolve_ancestors_in_memory(rows: pa.Table) -> pa.Table:
    """Resolve ancestors by pointer doubling. Roots point to themselves, so every acyclic chain converges to its root."""
    rows = rows.sort_by("precedence")
    node_index = _NodeIndex(rows)
    nodes = rows.take(node_index.first_row).select([*_NODE_ID, "parent"])
    parent = node_index.find(node_index.first_row, nodes["parent"])
    is_root = parent == _NOT_FOUND
    ancestor = np.where(is_root, np.arange(nodes.num_rows), parent)
    depth = np.where(is_root, 0, 1)
    for _ in range(nodes.num_rows.bit_length()):
        ancestor, depth = ancestor[ancestor], depth + depth[ancestor]
    has_cycle = ~is_root[ancestor]
    base = nodes["parent"].take(pa.array(ancestor, mask=has_cycle))
    return nodes.append_column("base", base).append_column(
        "depth", pa.array(depth, mask=has_cycle)
    )


def _resolve_ancestors_with_joins(rows: DataFrame) -> DataFrame:
    """Resolve ancestors by pointer doubling: each iteration appends the chain of a node's farthest known ancestor.

    Each iteration resolves all chains up to twice as long as the previous one did, so once an iteration
    resolves none, the remaining chains must lead into cycles.
    """
    nodes = rows.groupBy(*_NODE_ID).agg(min_by("parent", "precedence").alias("parent"))
    chains = nodes.selectExpr("*", "parent AS base", "0L AS depth", "false AS is_done")
    resolved_count, prev_resolved_count = 0, None
    checkpointer = IterationCheckpointer()
    while resolved_count != prev_resolved_count:
        ancestors = chains.selectExpr(
            *RELEASE_ID, "struct(base, depth, is_done) AS ancestor", "node AS base"
        )
        unresolved = chains.where("NOT is_done").join(
            ancestors, [*RELEASE_ID, "base"], "left"
        )
        extended = unresolved.selectExpr(
            *_NODE_ID,
            "parent",
            "if(ancestor IS NULL, base, ancestor.base) AS base",
            "depth + coalesce(ancestor.depth + 1, 0) AS depth",
            "coalesce(ancestor.is_done, true) AS is_done",
        )
        chains = checkpointer.advance(chains.where("is_done").unionByName(extended))
        resolved_count, prev_resolved_count = (
            chains.where("is_done").count(),
            resolved_count,
        )
    return chains.selectExpr(
        *_NODE_ID,
        "parent",
        "if(is_done, base, NULL) base",
        "if(is_done, depth, NULL) depth",
    )
