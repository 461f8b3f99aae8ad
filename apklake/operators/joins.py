"""Join helpers for large inputs: size-aware broadcast joins, Bloom filters and skew-safe lookups.

Joining a per-release table to the corpus should not shuffle file contents, but such a table grows with
the corpus and cannot always be broadcast. Adaptive query execution (AQE) only learns its size after it has
started shuffling both sides, so the table is materialized and measured before the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    getbit,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    substr,
    to_json,
    xxhash64,
)

from apklake.functions.text import MAX_PUSHDOWN_VALUES, all_of, isin_with_pushdown
from apklake.session import materialize

BROADCAST_LIMIT_SETTING = "spark.apklake.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_BITMAP_BITS = 2**15
_MAX_BITMAPS = DEFAULT_BROADCAST_LIMIT * 8 // _BITMAP_BITS
_BITS_PER_KEY = 32


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame with its row count and whether it is small enough to broadcast."""

    rows: DataFrame
    count: int
    is_small: bool

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def materialize_with_size(df: DataFrame) -> SizedDataFrame:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    df = materialize(df)
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(octet_length(to_json(struct("*"))))
    ).first()
    return SizedDataFrame(df, row_count, is_small=(size_bytes or 0) <= max_bytes)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return materialize_with_size(df).join_side


def apply_bloom_filter(
    df: DataFrame, keys: SizedDataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``key_cols`` are in ``keys`` without shuffling ``df``. False positives are possible."""
    if keys.is_small:
        return df.join(keys.join_side, list(key_cols), "left_semi")
    return (
        with_bloom_filter_flag(df, keys, key_cols, "_probable")
        .where("_probable")
        .drop("_probable")
    )


def with_bloom_filter_flag(
    df: DataFrame, keys: SizedDataFrame, key_cols: Sequence[str], name: str
) -> DataFrame:
    """Flag rows whose ``key_cols`` may be in ``keys``, using a broadcast Bloom filter. There are no false negatives.

    The filter is capped at 64 MiB. Its false positive rate is 1 in 270 up to 16 million keys, 1 in 10 at 100 million.
    """
    n_bitmaps = min(keys.count * _BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BITMAPS)
    key_hash = xxhash64(*key_cols)
    block = pmod(shiftright(key_hash, 30), n_bitmaps)
    bits = [pmod(shiftright(key_hash, shift), _BITMAP_BITS) for shift in (0, 15)]
    set_bits = keys.rows.select(
        block.alias("_block"), explode(array(*bits)).alias("bit")
    )
    bitmaps = set_bits.groupBy("_block").agg(
        bitmap_construct_agg("bit").alias("_bitmap")
    )

    def is_bit_set(bit: Column) -> Column:
        byte = conv(
            F.hex(substr("_bitmap", shiftright(bit, 3) + 1, lit(1))), 16, 10
        ).cast("int")
        return getbit(byte, bit % 8).eqNullSafe(1)

    joined = df.withColumn("_block", block).join(broadcast(bitmaps), "_block", "left")
    return joined.select(*df.columns, all_of(map(is_bit_set, bits)).alias(name))


def prune_scan_by_keys(table: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Push a ``key_col`` filter down to a sorted Parquet table, or return it unfiltered if there are too many keys."""
    values = [
        value
        for (value,) in keys.select(key_col)
        .dropna()
        .distinct()
        .take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        table
        if len(values) > MAX_PUSHDOWN_VALUES
        else table.where(isin_with_pushdown(col(key_col), values))
    )


def skew_safe_left_join(
    df: DataFrame, aggregated: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to an aggregate with one row per join key, allowing for heavily skewed keys.

    AQE only splits a skewed partition if both sides come directly from a shuffle, and an aggregate grouped by
    the join key would reuse its existing partitioning. Wrapping the join key in a struct forces a new shuffle.
    """
    value_cols = aggregated.drop(*key_cols).columns
    lookup = aggregated.select(struct(*key_cols).alias("_key"), *value_cols)
    return (
        df.withColumn("_key", struct(*key_cols))
        .join(lookup, "_key", "left")
        .drop("_key")
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not force a whole group into one task.

    ``df`` is evaluated twice, so it should be materialized or cheap to compute.
    """
    return skew_safe_left_join(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)
