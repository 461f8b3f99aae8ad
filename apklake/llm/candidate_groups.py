"""Candidate generation and link search for the set similarity join, in tasks of bounded size.

Prefix filtering: two similar sets share one of their rarest shingles, their *prefix*. Each prefix shingle maps to a
*leader*, the lowest node that has it in its prefix, and each set is assigned to the groups of its few distinct
leaders. Every similar pair therefore co-occurs in at least one group.

Large groups are partitioned into blocks. Each *tile* (one block or a pair of blocks) is searched with DivideSkip in a
single task. It emits a link count and one edge per set instead of all pairs, and Spark computes connected components
from the edges.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from apklake.llm.batches import apply_per_group
from apklake.llm.divide_skip import OverlapIndex
from apklake.llm.set_families import FAMILY_KEY
from apklake.operators.graphs import connected_components
from apklake.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    with_group_aggregates,
)
from apklake.session import materialize_as_table

# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_BLOCK_LOAD = 250
# Tile cost is quadratic in the number of sets, so use small blocks wherever that adds little shuffle volume.
_SETS_PER_SMALL_BLOCK = 128
_SETS_PER_REPRESENTATIVE = 8


@dataclass(frozen=True)
class LinkSearchResult:
    """The output of ``search_tiles`` (``found``) and of ``connected_components`` (``components``)."""

    found: DataFrame
    components: DataFrame


class CandidateGroups:
    """Candidate groups of the ``shared_sets`` that represent ``families``, each weighted by its ``copies``."""

    def __init__(
        self,
        shared_sets: DataFrame,
        families: DataFrame,
        threshold: Fraction,
        block_shingles: int,
    ):
        self._shingles = shared_sets.select("node", "shingles")
        self._threshold = threshold
        self._block_shingles = block_shingles
        self._members = _build_group_memberships(
            shared_sets, families, threshold
        ).withColumn("leader", explode("leaders"))

    def all_links(self) -> LinkSearchResult:
        """Count every link exactly once by comparing all pairs of blocks within each group."""
        matches = self._search(
            self._strays_against_all(self._members.withColumn("is_stray", lit(True)))
        )
        return LinkSearchResult(matches, connected_components(_to_edges(matches)))

    def spanning_links(self) -> LinkSearchResult:
        """Find enough links to produce the same components as ``all_links``. Counts only show which sets have a link.

        The first pass searches each small block on its own, plus a few representatives from two other blocks, which
        connects most of a near-duplicate cluster. Further links inside a group's largest component cannot change the
        result, so the second pass compares only the sets outside it (``is_stray``) against every block.
        """
        n_blocks = self._n_small_blocks(lit(True), lit(_SETS_PER_SMALL_BLOCK))
        sized_members = with_group_aggregates(
            self._members, ["leader"], n_blocks.alias("n_blocks")
        )
        matches = self._search(_assign_blocks_with_representatives(sized_members))
        components = connected_components(_to_edges(matches))
        unresolved_members = materialize_as_table(
            _find_multi_component_groups(
                sized_members.where("n_blocks > 1").drop("n_blocks"), components
            )
        )
        if unresolved_members.isEmpty():
            return LinkSearchResult(matches, components)
        second_pass_matches = self._search(
            broadcast_if_small(self._strays_against_all(unresolved_members))
        )
        return LinkSearchResult(
            matches.union(second_pass_matches),
            connected_components(_to_edges(second_pass_matches).union(components)),
        )

    def _n_blocks(self, condition: Column) -> Column:
        load = F.sum(when(condition, col("load")).otherwise(0))
        return least(ceil(load / self._block_shingles), count_if(condition))

    def _n_small_blocks(self, condition: Column, sets_per_block: Column) -> Column:
        return greatest(
            self._n_blocks(condition), ceil(count_if(condition) / sets_per_block)
        )

    def _strays_against_all(self, members: DataFrame) -> DataFrame:
        """Assign ``is_stray`` sets to the first blocks of their group, and pair those blocks with every block.

        The remaining blocks are not paired with each other. The ``is_stray`` sets are replicated to each of them, so
        they are sized to hold at least as many sets as are replicated.
        """
        is_stray = col("is_stray")
        n_stray = col("n_stray")
        n_settled = col("n_settled")
        n_settled_blocks = self._n_small_blocks(
            ~is_stray, greatest(count_if(is_stray), lit(_SETS_PER_SMALL_BLOCK))
        )
        block_counts = self._n_blocks(is_stray).alias(
            "n_stray"
        ), n_settled_blocks.alias("n_settled")
        return with_group_aggregates(members, ["leader"], *block_counts).withColumns(
            {
                "block": when(is_stray, _hash_to_block(n_stray)).otherwise(
                    n_stray + _hash_to_block(n_settled)
                ),
                "first_partner": lit(0),
                "last_partner": n_stray + when(is_stray, n_settled).otherwise(0) - 1,
            }
        )

    def _search(self, block_assignments: DataFrame) -> DataFrame:
        """Search the tiles that pair each set's ``block`` with blocks ``first_partner`` through ``last_partner``."""
        low = least("block", "partner").alias("low")
        high = greatest("block", "partner").alias("high")
        tiles = (
            block_assignments.join(self._shingles, "node")
            .withColumn("partner", explode(sequence("first_partner", "last_partner")))
            .select(
                "leader",
                low,
                high,
                "block",
                "node",
                "size",
                "copies",
                "leaders",
                "shingles",
            )
        )
        return materialize_as_table(search_tiles(tiles, self._threshold))


def search_tiles(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """For each linked set in a tile, return its linked row count (``links``) and its tile-local component ``root``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        leader, low, high = (
            tile[name][0].as_py() for name in ("leader", "low", "high")
        )
        nodes, blocks, sizes, copies = (
            tile[name].to_numpy() for name in ("node", "block", "size", "copies")
        )
        index = OverlapIndex(
            tile["shingles"].to_numpy(),
            sizes,
            np.flatnonzero(blocks == high),
            threshold,
        )
        # Count a pair that co-occurs in several groups only in the group with the lowest leader.
        lower_leaders = [
            [other_leader for other_leader in leaders if other_leader < leader]
            for leaders in tile["leaders"].to_pylist()
        ]
        member_masks = defaultdict(lambda: np.zeros(len(tile), bool))
        for position, leaders in enumerate(lower_leaders):
            for other_leader in leaders:
                member_masks[other_leader][position] = True

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for query in np.flatnonzero(blocks == low).tolist():
            is_candidate = blocks == high
            is_candidate[query] = False
            for other_leader in lower_leaders[query]:
                is_candidate &= ~member_masks[other_leader]
            matches = index.similar_to(query) if is_candidate.any() else roots[:0]
            if len(matches := matches[is_candidate[matches]]):
                link_counts[query] += copies[matches].sum()
                link_counts[matches] += copies[query]
                is_merged_root = np.zeros(len(tile), bool)
                is_merged_root[roots[matches]] = is_merged_root[roots[query]] = True
                roots[is_merged_root[roots]] = is_merged_root.argmax()
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return apply_per_group(
        tiles.groupBy("leader", "low", "high"),
        search_tile,
        "node long, root long, links long",
    )


def _build_group_memberships(
    shared_sets: DataFrame, families: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``leaders``, ``load`` and ``copies`` of each family that shares a prefix shingle with another."""
    p, q = threshold.as_integer_ratio()
    prefix = expr(
        f"slice(shingles, 1, int(size(shingles) - (bigint(size) * {p} + {q - 1}) div {q} + 1))"
    )
    load = greatest(size("shingles"), lit(_MIN_BLOCK_LOAD)).alias("load")
    prefixes = shared_sets.select("node", load, prefix.alias("prefix")).join(
        families, "node"
    )
    postings = prefixes.select(
        "node", *FAMILY_KEY, "copies", "load", explode("prefix").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("leader"), count("*").alias("length")
    )
    return materialize_as_table(
        skew_safe_left_join(postings, shingle_stats.where("length > 1"), ["shingle"])
        .where("leader IS NOT NULL")
        .groupBy("node", *FAMILY_KEY, "copies", "load")
        .agg(collect_set("leader").alias("leaders"))
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return pmod(xxhash64(*FAMILY_KEY), n_blocks)


def _assign_blocks_with_representatives(members: DataFrame) -> DataFrame:
    """Hash sets into blocks that form a binary tree per group, and replicate a sample of each block to its parent."""
    own_block = _hash_to_block(col("n_blocks"))
    is_representative = (own_block > 0) & (
        pmod(F.hash(*FAMILY_KEY), _SETS_PER_REPRESENTATIVE) == 0
    )
    blocks = when(
        is_representative, array(own_block, shiftright(own_block - 1, 1))
    ).otherwise(array(own_block))
    block_assignments = members.withColumn("block", explode(blocks))
    return block_assignments.withColumns(
        {"first_partner": col("block"), "last_partner": col("block")}
    )


def _find_multi_component_groups(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of groups that span multiple components, flagging those outside the largest as ``is_stray``."""
    labeled_members = members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    component_sizes = (
        labeled_members.groupBy("leader", "component").count().groupBy("leader")
    )
    largest_components = component_sizes.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        count("*").alias("n"),
    )
    unresolved_members = skew_safe_left_join(
        labeled_members, largest_components.where("n > 1"), ["leader"]
    ).where("largest IS NOT NULL")
    return unresolved_members.select(
        *members.columns, expr("component != largest AS is_stray")
    )


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.selectExpr("node AS src", "root AS dst")
