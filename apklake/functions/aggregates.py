"""Aggregate expressions for per-release results. Element order is deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    sort_array,
    struct,
    transform,
)

from apklake.functions.paths import class_name, inferred_developer


def collect_sorted_set(value: Column | str) -> Column:
    """Collect the distinct non-null values, sorted by code point."""
    return sort_array(collect_set(value))


def collect_in_file_order(*columns: Column | str) -> Column:
    """Collect one struct of ``columns`` per hit, sorted by path and line number. Its fields form parallel arrays."""
    return sort_array(collect_list(struct("relative_path", "line_no", *columns)))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Return the value with the highest count from pre-aggregated rows, breaking ties by smallest value."""
    return F.min(struct(-col(count_col), value_col))[value_col]


def row_count(name: str = "row_count") -> Column:
    return count("*").alias(name)


def paths() -> Column:
    return collect_sorted_set("relative_path").alias("paths")


def lines() -> Column:
    """Collect every matching line, preserving whitespace and duplicates."""
    return collect_in_file_order("line")["line"].alias("lines")


def collect_class_list() -> Column:
    """Collect the class of every matching line. Spark reuses the same aggregate for this and ``lines``."""
    return array_compact(
        transform(collect_in_file_order("line")["relative_path"], class_name)
    ).alias("classes")


def collect_class_set() -> Column:
    return collect_sorted_set(class_name(col("relative_path"))).alias("classes")


def collect_developers() -> Column:
    return collect_sorted_set(inferred_developer(col("relative_path"))).alias(
        "inferred_developers"
    )


def length(array: Column | str) -> Column:
    return array_size(array).cast("long")
