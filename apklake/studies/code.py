"""Code structure analyses: class inheritance, reachability and string constants."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    inline,
    spark_partition_id,
    when,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import with_tracker
from apklake.functions import smali
from apklake.functions.content import is_smali
from apklake.functions.manifest import MANIFEST_PATH, extract_entry_classes, is_manifest
from apklake.functions.paths import class_name
from apklake.operators.class_graphs import (
    MAX_NODES_PER_TASK,
    compute_hop_distances,
    resolve_ancestors,
)
from apklake.operators.joins import with_bloom_filter_flag, materialize_with_size
from apklake.schemas import FILE_ID, RELEASE_ID

# Sketches are merged in two stages so that no single task has to merge the sketches of every partition.
_SKETCH_GROUPS = 256


def resolve_class_ancestry(
    corpus: DataFrame, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Return every class with its ``parent`` and its ``base_class``, the first ancestor outside the release."""
    classes = corpus.where(is_smali()).select(
        *RELEASE_ID,
        class_name(col("relative_path")).alias("node"),
        smali.parent_class(col("content_text")).alias("parent"),
        col("relative_path").alias("precedence"),
    )
    return resolve_ancestors(classes, max_nodes_per_task).select(
        *RELEASE_ID,
        col("node").alias("class_name"),
        "parent",
        col("base").alias("base_class"),
        "depth",
        col("depth").isNull().alias("in_cycle"),
    )


def compute_tracker_reachability(
    corpus: DataFrame, rules: TrackerRules, max_nodes_per_task: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Count the tracker classes reachable from the manifest's entry points, per release and tracker."""
    text = col("content_text")
    # The manifest is added to the graph as the traversal's start node, one hop before the entry classes.
    nodes = corpus.where(is_smali() | is_manifest()).select(
        *RELEASE_ID,
        when(is_manifest(), MANIFEST_PATH)
        .otherwise(class_name(col("relative_path")))
        .alias("node"),
        when(is_manifest(), extract_entry_classes(text, col("app_id")))
        .otherwise(smali.extract_referenced_classes(text))
        .alias("links"),
        is_manifest().alias("is_start"),
    )
    classes = compute_hop_distances(nodes, max_nodes_per_task).where(
        col("node") != MANIFEST_PATH
    )
    return (
        with_tracker(classes, rules.classes, "node")
        .where(col("tracker").isNotNull())
        .groupBy(*RELEASE_ID, "tracker")
        .agg(
            count("*").alias("classes"),
            count("hops").alias("reachable_classes"),
            (F.min("hops") - 1).alias("min_hops"),
        )
    )


def frequent_string_constants(corpus: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return string constants making up at least ``min_share`` of all those in code, with estimated ``occurrences``.

    Tasks aggregate into fixed-size frequent-items sketches, so the full set of distinct values is never shuffled.
    There are no false negatives, and counts are overestimated by at most one eighth of the threshold.
    """
    smali_files = corpus.where(is_smali())
    duplicate_keys = materialize_with_size(
        smali_files.groupBy(*FILE_ID).count().where("count > 1")
    )
    files = with_bloom_filter_flag(smali_files, duplicate_keys, FILE_ID, "may_repeat")
    files = files.select(
        *FILE_ID,
        "may_repeat",
        smali.string_constants(col("content_text")).alias("constants"),
    )
    deduplicated = files.where("NOT may_repeat").union(
        files.where("may_repeat").distinct()
    )

    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    # Spark fails if a task has no sketch to combine, so add a null row and run the final merge in one partition.
    sketches = (
        deduplicated.select(explode_outer("constants").alias("value"))
        .union(corpus.sparkSession.sql("SELECT NULL"))
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            count("value").alias("total"),
        )
        .repartition(1)
    )
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k})"
    )
    return (
        sketches.agg(top_k.alias("top"), F.sum("total").alias("total"))
        .select("total", inline("top").alias("string_value", "occurrences"))
        .where(
            col("string_value").isNotNull()
            & (col("occurrences") >= col("total") * min_share)
        )
        .drop("total")
    )
