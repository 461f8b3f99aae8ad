"""Group sets that differ only in their unique shingles, so the similarity search needs one representative per group.

Pages generated from the same template differ by an id, a date or a name, which produces shingles that occur in no
other text. Sets with the same size and the same shared shingles (the *core*) have identical overlap with every other
set. Such a group, called a *family*, costs no more to search than a single text regardless of how many distinct texts
it contains, and no similar pairs are lost.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size

from apklake.llm.shingle_sets import SET_KEY
from apklake.session import materialize_as_table

FAMILY_KEY = ["core", "size"]


def build_set_families(
    shared_df: DataFrame, classes_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each family's representative ``node``, total ``copies`` and minimum ``senior`` from ``classes_df``.

    The intersection of any two sets in a family is exactly the core. So either every pair meets the Jaccard threshold
    (``is_clique``) or none does, in which case they are connected only through an outside set similar to all of them.
    """
    numerator, denominator = threshold.as_integer_ratio()
    core_meets_threshold = size("shingles").cast("long") * (
        numerator + denominator
    ) >= col("size").cast("long") * (2 * numerator)
    sets_df = shared_df.select(
        "node", *SET_KEY, "core", core_meets_threshold.alias("core_suffices")
    ).join(classes_df, SET_KEY)
    return materialize_as_table(
        sets_df.groupBy(*FAMILY_KEY).agg(
            F.min("node").alias("node"),
            F.sum("copies").alias("copies"),
            F.min("senior").alias("senior"),
            expr("count(*) > 1 AND every(core_suffices) AS is_clique"),
        )
    )
