"""Exact Jaccard set similarity joins that use prefix filtering to avoid comparing all pairs.

Tokens are sorted by ascending frequency. Two sets can only meet the threshold if their prefixes share a
token, so only prefixes are joined and very frequent tokens are left out of the join (Bayardo et al.,
"Scaling Up All Pairs Similarity Search"; Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection"). Thresholds are fractions and all comparisons use integer arithmetic, so pairs exactly at the
threshold are never lost to rounding.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from apklake.operators.joins import with_group_aggregates
from apklake.session import materialize

# Target number of rows per salt bucket when a join key's rows are split before pairing.
BLOCK_ROWS = 250


def set_id(tokens: Column | str) -> Column:
    """Return a hash that is the same for identical sets. The tokens must be sorted."""
    return sha2(to_json(tokens), 256)


def find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``item_a < item_b`` that meet the Jaccard ``threshold``, with ``shared`` and ``jaccard``.

    ``items`` must have an ``item`` column and a sorted, distinct, non-empty ``tokens`` array. Identical sets
    are deduplicated before comparison.
    """
    items = materialize(items.withColumn("set_id", set_id("tokens")))
    sets = materialize(items.groupBy("set_id", "tokens").agg(count("*").alias("items")))
    prefixes = materialize(
        _explode_prefix_tokens(sets, threshold).where(col("frequency") > 1)
    )
    # A shorter prefix is sufficient when the other set is at least as large.
    short_prefixes = prefixes.where(
        _meets_jaccard_threshold(col("remaining"), 2 * col("size"), threshold)
    )
    in_size_order = struct("a.size", "a.set_id") < struct("b.size", "b.set_id")
    similar_pairs = _verify_candidates(
        _candidates(short_prefixes, prefixes, threshold, in_size_order), sets, threshold
    )
    identical_pairs = sets.where(col("items") > 1).select(
        "set_id", "set_id", size("tokens"), lit(1.0)
    )
    return _expand_to_item_pairs(
        similar_pairs.union(identical_pairs), items.select("set_id", "item"), sets
    )


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of a left set (``set_a``) and a right set (``set_b``) that meet the Jaccard ``threshold``.

    Both inputs must have ``tokens`` and ``set_id`` columns, and may contain duplicate sets.
    """
    combined = left.select("set_id", "tokens", lit(True).alias("is_left")).union(
        right.select("set_id", "tokens", lit(False))
    )
    sets = materialize(
        combined.groupBy("set_id", "tokens").agg(
            F.max("is_left").alias("is_left"), (~F.min("is_left")).alias("is_right")
        )
    )
    prefixes = materialize(
        _explode_prefix_tokens(sets, threshold, "is_left", "is_right")
    )
    candidates = _candidates(
        prefixes.where("is_left"), prefixes.where("is_right"), threshold, lit(True)
    )
    return _verify_candidates(candidates, sets, threshold)


def _explode_prefix_tokens(
    sets: DataFrame, threshold: Fraction, *passthrough_cols: str
) -> DataFrame:
    """Return one row per set and prefix token. ``remaining`` counts that token and all the tokens after it.

    Tokens that occur in exactly the same sets, such as the files of one library, would generate the same candidate
    pairs. Each token is therefore replaced with a hash of the sets containing it, and only the first per hash is kept.
    """
    tokens = sets.select("set_id", *passthrough_cols, explode("tokens").alias("token"))
    token_signature = struct(
        count("*").alias("frequency"), bit_xor(xxhash64("set_id")).alias("token")
    )
    deduplicate_sql = "transform(ordered, (entry, place) -> if(entry <=> get(ordered, place - 1), NULL, entry))"
    return (
        with_group_aggregates(tokens, ["token"], token_signature.alias("entry"))
        .groupBy("set_id", *passthrough_cols)
        .agg(
            sort_array(collect_list("entry")).alias("ordered"), count("*").alias("size")
        )
        .selectExpr(
            "set_id", *passthrough_cols, "size", f"posexplode({deduplicate_sql})"
        )
        .where(col("col").isNotNull())
        .selectExpr(
            "set_id", *passthrough_cols, "size", "size - pos AS remaining", "col.*"
        )
        .where(
            col("remaining") * threshold.denominator
            >= col("size") * threshold.numerator
        )
        .withColumn("blocks", _blocks("frequency"))
    )


def _candidates(
    first: DataFrame, second: DataFrame, threshold: Fraction, condition: Column
) -> DataFrame:
    max_overlap = least("a.remaining", "b.remaining")
    return (
        _salted_join(first, second, key="token", row_id="set_id")
        .where(
            condition
            & _meets_jaccard_threshold(
                max_overlap, col("a.size") + col("b.size"), threshold
            )
        )
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    for side in "ab":
        tokens = sets.selectExpr(f"set_id AS set_{side}", f"tokens AS tokens_{side}")
        candidates = candidates.join(tokens, f"set_{side}")
    overlap = size(array_intersect("tokens_a", "tokens_b")).cast("long")
    total_size = size("tokens_a").cast("long") + size("tokens_b")
    return candidates.where(
        _meets_jaccard_threshold(overlap, total_size, threshold)
    ).select(
        "set_a",
        "set_b",
        overlap.alias("shared"),
        (overlap / (total_size - overlap)).alias("jaccard"),
    )


def _expand_to_item_pairs(
    set_pairs: DataFrame, members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Expand set pairs into item pairs, using a salted join to handle sets shared by many items."""
    bucket_counts = sets.select(
        col("set_id").alias("set_b"), _blocks("items").alias("blocks")
    )
    first_items = set_pairs.join(bucket_counts, "set_b").join(
        members.toDF("set_a", "first"), "set_a"
    )
    second_items = members.toDF("set_b", "second").join(bucket_counts, "set_b")
    return (
        _salted_join(second_items, first_items, key="set_b", row_id="second")
        .where("set_a != set_b OR first < second")
        .selectExpr(
            "least(first, second) AS item_a",
            "greatest(first, second) AS item_b",
            "shared",
            "jaccard",
        )
    )


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _blocks(group_size_col: str) -> Column:
    return ceil(col(group_size_col) / BLOCK_ROWS)


def _salted_join(
    salted: DataFrame, replicated: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Run a salted many-to-many join, with the sides aliased as ``a`` and ``b``.

    Both sides must have a ``blocks`` column holding the key's number of salt buckets. One side is hashed into the
    buckets and the other is replicated to all of them. The join costs far more than its input size suggests, so the
    partition count is set explicitly to stop adaptive query execution from coalescing partitions.
    """
    n_partitions = int(salted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = salted.withColumn("block", pmod(xxhash64(row_id), "blocks"))
    replicated = replicated.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    a, b = (
        side.repartition(n_partitions, key, "block") for side in (salted, replicated)
    )
    return a.alias("a").join(b.alias("b"), [key, "block"])
