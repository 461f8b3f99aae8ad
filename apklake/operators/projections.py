"""Narrow transformations that add columns, explode files into lines or union DataFrames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode

from apklake.functions.paths import class_name
from apklake.functions.text import split_lines


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    Spark inlines a column's expression into every downstream filter that references it. It does not push
    filters through a generator, so wrapping an expensive expression in ``explode`` prevents re-evaluation.
    """
    return df.withColumn(name, explode(array(expr)))


def with_class_name(df: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        df, "class_name", class_name(col("relative_path"))
    )


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode ``content_text`` into one row per ``line``, with a 1-based ``line_no``, and drop the original column."""
    lines = files.select(
        "*", posexplode(split_lines(col("content_text"))).alias("line_no", "line")
    )
    return lines.drop("content_text").withColumn(
        "line_no", col("line_no").cast("long") + 1
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
