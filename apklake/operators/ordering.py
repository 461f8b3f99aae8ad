"""Row numbering and ranking within groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from apklake.operators.joins import with_group_aggregates
from apklake.session import materialize


def with_row_number(
    df: DataFrame, group_col: str, order_cols: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without forcing a whole group into one task.

    Range partitioning splits large groups across partitions. Rows are numbered within each partition, then offset by
    the group's row count in earlier partitions. Range boundaries are sampled, so a checkpoint keeps them stable.
    """
    ranged = materialize(
        df.repartitionByRange(group_col, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    rows_before = _exclusive_prefix_sum(
        "count", Window.partitionBy(group_col).orderBy("_slice")
    ).alias("_before")
    offsets = (
        ranged.groupBy(group_col, "_slice")
        .count()
        .select(group_col, "_slice", rows_before)
    )
    row_no = row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_cols)
    )
    return ranged.join(offsets, [group_col, "_slice"]).select(
        *df.columns, (col("_before") + row_no).alias(name)
    )


def rank_by_count(
    df: DataFrame, group_cols: Sequence[str], count_col: str, name: str
) -> DataFrame:
    """Rank each group's rows by ``count_col`` in descending order, with ties sharing a rank.

    The window only runs over distinct counts. If the counts sum to n, there are fewer than sqrt(2n) + 1 of those.
    """
    df = materialize(df)
    tie_counts = df.groupBy(*group_cols, count_col).agg(count("*").alias("_tied"))
    rows_before = _exclusive_prefix_sum(
        "_tied", Window.partitionBy(*group_cols).orderBy(desc(count_col))
    )
    ranks = tie_counts.select(*group_cols, count_col, (rows_before + 1).alias(name))
    return df.join(ranks, [*group_cols, count_col]).select(*df.columns, name)


def with_first_row_flag(
    df: DataFrame, group_cols: Sequence[str], order: Column, name: str = "is_first"
) -> DataFrame:
    """Flag the row with the smallest ``order`` in each group. Rows with a null ``order`` are never flagged."""
    with_minimum = with_group_aggregates(
        materialize(df), group_cols, F.min(order).alias("_first")
    )
    return with_minimum.withColumn(
        name, coalesce(order == col("_first"), lit(False))
    ).drop("_first")


def _exclusive_prefix_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col(value_col)
