"""Shared library analysis: developer reach, library versions, dependency ranking and obfuscated library matching."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    split,
    struct,
    when,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import with_tracker
from apklake.functions import paths, smali
from apklake.functions.aggregates import length, collect_sorted_set
from apklake.functions.content import is_smali, sha256_hex
from apklake.operators.graphs import page_rank
from apklake.operators.joins import skew_safe_left_join
from apklake.operators.projections import with_class_name, with_column_evaluated_once
from apklake.operators.releases import get_latest_releases, with_latest_flag
from apklake.operators.set_similarity import set_id, set_similarity_join
from apklake.schemas import RELEASE_ID
from apklake.session import materialize

# Obfuscators rename a whole package (``a.b``) or its last segment (``com.vendor.a``), or use the default package.
OBFUSCATED_PACKAGE_PATTERN = r"^(?:[a-z]{1,2}(?:\.[a-z]{1,2})*+|.*\.[a-z]|)\z"
# A two-letter last segment, such as ``ui``, may be a real name. It counts as obfuscated if its class names are.
OBFUSCATED_CLASS_PATTERN = r"\.[a-z]{2}\.[a-z]{1,2}(?:\$[^.]*)?\z"


def compute_developer_reach(corpus: DataFrame) -> DataFrame:
    """Measure the use of each developer's code in foreign apps, i.e. apps whose id does not name that developer."""
    app_count = corpus.select("app_id").distinct().count()
    path = col("relative_path")
    smali_files = with_column_evaluated_once(
        corpus.where(is_smali()), "developer", paths.inferred_developer(path)
    )
    is_foreign = ~array_contains(split("app_id", r"\."), col("developer"))
    distinct_count_cols = {
        "foreign_apps": col("app_id"),
        "releases": col("apk_sha256"),
        "classes": paths.class_name(path),
    }
    return (
        smali_files.where(col("developer").isNotNull())
        .groupBy("developer")
        .agg(
            count_distinct("app_id").alias("apps"),
            *(
                count_distinct(when(is_foreign, column)).alias(name)
                for name, column in distinct_count_cols.items()
            ),
        )
        .where(col("foreign_apps") > 0)
        .withColumn("foreign_share", col("foreign_apps") / app_count)
    )


def find_library_versions(corpus: DataFrame, min_apps: int = 3) -> DataFrame:
    """List the builds of each package found in at least ``min_apps`` apps, identified by their file hashes."""
    builds = materialize(
        _fingerprint_builds(
            _get_classes_with_package(corpus).where(col("class_name").contains("."))
        )
    )
    shared_packages = (
        builds.groupBy("package")
        .agg(count_distinct("app_id").alias("apps"))
        .where(col("apps") >= min_apps)
    )
    return (
        with_latest_flag(builds, get_latest_releases(corpus))
        .groupBy("package", "build", "files")
        .agg(
            count("*").alias("releases"),
            count_distinct("app_id").alias("apps"),
            count_if("is_latest").alias("apps_now"),
        )
        .join(shared_packages.select("package"), "package")
    )


def library_rank(corpus: DataFrame) -> DataFrame:
    """Run PageRank over package roots such as ``com.acme``, using class references between roots as edges."""
    return page_rank(_extract_root_dependencies(corpus)).withColumnRenamed(
        "node", "package_root"
    )


def match_renamed_libraries(
    corpus: DataFrame, rules: TrackerRules, min_similarity: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Match each obfuscated package in each release to the most similar unobfuscated ``library`` and ``build``.

    Packages are compared by the Jaccard similarity of their class fingerprints, which are unaffected by renaming.
    Ties go to the build found in the most apps. ``tracker`` is set if the matched library is on the tracker list,
    which reveals trackers that the class scan misses. The match columns are null for unmatched packages.
    """
    classes = with_tracker(
        _get_classes_with_package(corpus), rules.classes, "class_name"
    )
    has_obfuscated_classes = (
        avg(col("class_name").rlike(OBFUSCATED_CLASS_PATTERN).cast("int")) > 0.5
    ).alias("is_shrunk")
    class_fingerprints = collect_sorted_set(
        smali.class_fingerprint(col("content_text"))
    ).alias("tokens")
    packages = materialize(
        _fingerprint_builds(
            classes.dropna(subset="content_text"),
            class_fingerprints,
            has_obfuscated_classes,
            F.min("tracker").alias("tracker"),
        )
    ).withColumn("set_id", set_id("tokens"))
    is_obfuscated = col("package").rlike(OBFUSCATED_PACKAGE_PATTERN) | col("is_shrunk")
    obfuscated_packages = packages.where(is_obfuscated)
    reference_builds = (
        packages.where(~is_obfuscated)
        .groupBy(col("set_id").alias("set_b"), col("package").alias("library"), "build")
        .agg(
            count_distinct("app_id").alias("library_apps"),
            F.min("tracker").alias("tracker"),
        )
    )
    candidate = struct(
        col("jaccard").alias("similarity"),
        "library_apps",
        "library",
        "build",
        "tracker",
    )
    best_matches = (
        set_similarity_join(
            obfuscated_packages, packages.where(~is_obfuscated), min_similarity
        )
        .join(reference_builds, "set_b")
        .groupBy(col("set_a").alias("set_id"))
        .agg(F.max(candidate).alias("best"))
    )
    match_cols = [
        f"best.{name}"
        for name in ("library", "build", "tracker", "similarity", "library_apps")
    ]
    return skew_safe_left_join(obfuscated_packages, best_matches, ["set_id"]).select(
        *RELEASE_ID, "package", "files", *match_cols
    )


def _get_classes_with_package(corpus: DataFrame) -> DataFrame:
    """Return each class with its ``package``, which is an empty string for the default package."""
    classes = with_class_name(corpus.where(is_smali())).dropna(subset="class_name")
    return classes.withColumn(
        "package", coalesce(paths.extract_package_name(col("class_name")), lit(""))
    )


def _fingerprint_builds(classes: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per release and package, where ``build`` is the hash of the sorted file hashes."""
    file_hashes = collect_sorted_set("file_sha256")
    return classes.groupBy(*RELEASE_ID, "package").agg(
        sha256_hex(array_join(file_hashes, ",")).alias("build"),
        length(file_hashes).alias("files"),
        *aggregates,
    )


def _extract_root_dependencies(corpus: DataFrame) -> DataFrame:
    """Return an edge for each reference to a class defined in the same release under a different package root."""
    classes = with_class_name(corpus.where(is_smali()))
    root = paths.package_root(col("class_name"))
    references = (
        classes.withColumn("src", root)
        .select(
            "apk_sha256",
            "src",
            explode(smali.extract_referenced_classes(col("content_text"))).alias(
                "class_name"
            ),
        )
        .withColumn("dst", root)
        .where(col("src") != col("dst"))
        .distinct()
    )
    defined_classes = classes.select("apk_sha256", "class_name")
    return references.join(defined_classes, ["apk_sha256", "class_name"]).select(
        "src", "dst"
    )
