"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Deduplicate identical shingle sets and prune sets with too many unique shingles (``build_shingle_sets``).
2. Collapse sets that differ only in their unique shingles into one representative (``build_set_families``).
3. Group sets that share a rare shingle and search the groups in tiles with DivideSkip (``candidate_groups``).
4. Compute connected components from the links and label each row with the first row of its component.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from apklake.llm.candidate_groups import CandidateGroups, LinkSearchResult
from apklake.llm.rows import left_join_lookup, row_key, get_unique_column_name
from apklake.llm.set_families import FAMILY_KEY, build_set_families
from apklake.llm.shingle_sets import SET_KEY, build_shingle_sets
from apklake.operators.joins import (
    broadcast_if_small,
    skew_safe_left_join,
    with_group_aggregates,
)
from apklake.session import materialize_as_table

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
SHINGLES_PER_BLOCK = 500_000


def find_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = MIN_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row; other columns are ignored.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct n-grams of ``width``
    words, or a single shingle of all its words if it is shorter. Two rows are linked if their Jaccard similarity is at
    least ``threshold`` (inclusive), and ``component_id`` is the smallest id in the connected component. Text that is
    null or has no words is never linked. Duplicate rows link to each other, a row with a null id links normally but
    never supplies the component id, and empty input produces empty output.
    """
    assignments = _assign_components(
        docs, width, threshold, block_shingles, CandidateGroups.all_links
    )
    return assignments.selectExpr(
        "key.doc_id",
        "bigint(size) AS n_shingles",
        "first.doc_id AS component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = MIN_SIMILARITY,
    block_shingles: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept. Ties are broken by a hash of the text, then by a hash of the whole row. Rows
    with no words are always kept. Because links are not counted, the cost of a near-duplicate cluster is linear in its
    size rather than quadratic.
    """
    linked_rows = _assign_components(
        docs, width, threshold, block_shingles, CandidateGroups.spanning_links
    ).where("n_links > 0")
    duplicate_keys = (
        linked_rows.groupBy("key", expr("key = first AS wins"))
        .count()
        .where("NOT wins OR count > 1")
    )
    flagged_docs, keep_col = left_join_lookup(
        docs, row_key(), broadcast_if_small(duplicate_keys.select("key", "wins"))
    )
    row_struct = struct(*(f"`{column.replace('`', '``')}`" for column in docs.columns))
    row_col = get_unique_column_name(flagged_docs, "_row")
    deduplicated_ties = (
        flagged_docs.where(keep_col)
        .groupBy(row_key())
        .agg(min_by(row_struct, xxhash64(to_json(row_struct))).alias(row_col))
    )
    return (
        flagged_docs.where(col(keep_col).isNull())
        .drop(keep_col)
        .union(deduplicated_ties.select(f"{row_col}.*"))
    )


def _assign_components(
    docs: DataFrame,
    width: int,
    threshold: float,
    block_shingles: int,
    find_links: Callable[[CandidateGroups], LinkSearchResult],
) -> DataFrame:
    """Return each row's ``key``, ``size`` and ``n_links``, plus the key of the ``first`` row in its component."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10**6)
    sets = build_shingle_sets(docs, width, ratio)
    sort_key = struct(col("key.doc_id").isNull().alias("is_nameless"), "key")
    by_set = sets.members.groupBy(*SET_KEY)
    distinct_sets = materialize_as_table(
        by_set.agg(count("*").alias("copies"), F.min(sort_key).alias("senior"))
    )

    families = build_set_families(sets.shared, distinct_sets, ratio)
    linked_families = _summarize_linked_families(
        families,
        find_links(CandidateGroups(sets.shared, families, ratio, block_shingles)),
    )
    set_links = skew_safe_left_join(
        sets.shared.select(*SET_KEY, "core"), linked_families, FAMILY_KEY
    )
    set_assignments = (
        distinct_sets.where("size > 0")
        .join(set_links, SET_KEY, "left")
        .selectExpr(
            *SET_KEY,
            "coalesce(eldest, senior).key AS first",
            "coalesce(clique_rows, copies) - 1 + coalesce(links, 0) AS n_links",
        )
    )
    row_assignments = skew_safe_left_join(
        sets.members, set_assignments.where("n_links > 0"), SET_KEY
    )
    return row_assignments.selectExpr(
        "key",
        "size",
        "coalesce(first, key) AS first",
        "coalesce(n_links, 0) AS n_links",
    )


def _summarize_linked_families(
    families: DataFrame, search_result: LinkSearchResult
) -> DataFrame:
    """Return each linked family's external ``links`` count, ``clique_rows`` and its component's first row (``eldest``)."""
    external_links = search_result.found.groupBy("node").agg(
        F.sum("links").alias("links")
    )
    clique_rows = when(col("is_clique"), col("copies")).alias("clique_rows")
    linked_families = materialize_as_table(
        families.join(external_links, "node", "left")
        .where("is_clique OR links > 0")
        .join(search_result.components, "node", "left")
        .select(
            *FAMILY_KEY,
            "links",
            clique_rows,
            "senior",
            coalesce("component", "node").alias("component"),
        )
    )
    return with_group_aggregates(
        linked_families, ["component"], F.min("senior").alias("eldest")
    ).drop("senior", "component")
