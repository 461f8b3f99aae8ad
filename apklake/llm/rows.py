"""Helpers for adding columns to DataFrames with arbitrary schemas and possibly null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64


def sanitized_text() -> Column:
    """Return the ``text`` column with null replaced by an empty string and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit(""))


def row_key() -> Column:
    """Return a non-null composite key of ``doc_id`` and text hash. The id avoids skew from duplicate texts."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitized_text()).alias("text_hash"),
    )


def get_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, overwriting columns with the same names."""
    temp_col = get_unique_column_name(df, "_fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join a two-column (key, value) lookup on ``join_key``. Return the result and the value column's name."""
    key_col = get_unique_column_name(df, "_key")
    value_col = get_unique_column_name(df, "_value")
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df.toDF(key_col, value_col), key_col, "left"
    )
    return joined_df.drop(key_col), value_col
