"""Per-release inventories. File contents are only read if the caller's expressions reference them."""

from pyspark.sql import Column, DataFrame

from apklake.functions import aggregates
from apklake.functions.content import is_smali
from apklake.operators.filters import filter_by_sql
from apklake.operators.releases import aggregate_by_release


def summarize_matching_rows(
    corpus: DataFrame, condition: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the rows matching a SQL condition by release. Defaults to row count and paths."""
    return aggregate_by_release(
        filter_by_sql(corpus, condition),
        *(agg_exprs or (aggregates.row_count(), aggregates.paths()))
    )


def list_classes_per_release(corpus: DataFrame) -> DataFrame:
    """Return the distinct ``classes`` and their count for each release that has smali files."""
    classes = aggregate_by_release(
        corpus.where(is_smali()), aggregates.collect_class_set()
    )
    return classes.withColumn("class_count", aggregates.length("classes"))


def count_developers(corpus: DataFrame) -> DataFrame:
    """Return the developers inferred from class paths and their count for each release."""
    developers = aggregate_by_release(
        corpus.where(is_smali()), aggregates.collect_developers()
    )
    return developers.withColumn(
        "inferred_developer_count", aggregates.length("inferred_developers")
    )
