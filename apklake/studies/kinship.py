"""Relate apps by common publisher, shared code, or similar permissions and trackers."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    lit,
    size,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.functions.aggregates import collect_sorted_set
from apklake.functions.content import is_smali
from apklake.operators.graphs import connected_components
from apklake.operators.joins import broadcast_if_small, with_group_aggregates
from apklake.operators.neighbours import find_nearest_neighbours
from apklake.operators.releases import LatestCorpus
from apklake.operators.set_similarity import find_similar_pairs
from apklake.session import materialize
from apklake.signing.certificates import release_fingerprints
from apklake.studies.profiles import build_app_profiles, to_prefixed_tokens


def find_app_families(corpus: DataFrame, store_records: DataFrame) -> DataFrame:
    """Assign each app a ``family``: its connected component over shared certificates and developer names."""
    apps = materialize(corpus.select("app_id").distinct())
    signer_links = release_fingerprints(corpus).select(
        "app_id", concat(lit("signer:"), "fingerprint").alias("link")
    )
    records_with_developer = store_records.where(col("listing.developer") != "")
    developer_links = records_with_developer.select(
        "app_id", concat(lit("developer:"), "listing.developer").alias("link")
    )
    links = materialize(
        signer_links.union(developer_links)
        .distinct()
        .join(apps, "app_id")
        .toDF("src", "link")
    )
    # One edge from each app to the minimum app id per link gives the same components as all pairwise edges.
    components = connected_components(
        with_group_aggregates(links, ["link"], F.min("src").alias("dst"))
    )
    members = apps.join(components, apps.app_id == components.node, "left").select(
        "app_id", coalesce("component", "app_id").alias("family")
    )
    return with_group_aggregates(members, ["family"], count("*").alias("family_size"))


def find_repackaged_apps(
    latest: LatestCorpus, min_similarity: Fraction = Fraction(7, 10)
) -> DataFrame:
    """Find all app pairs whose latest releases have near-duplicate sets of code files, and flag shared signers."""
    smali_files = latest.scan(lambda files: files.where(is_smali()))
    file_hash_sets = smali_files.groupBy(col("app_id").alias("item")).agg(
        collect_sorted_set("file_sha256").alias("tokens")
    )
    signers = broadcast_if_small(
        latest.scan(release_fingerprints)
        .groupBy("app_id")
        .agg(collect_sorted_set("fingerprint"))
    )
    return (
        find_similar_pairs(file_hash_sets, min_similarity)
        .join(signers.toDF("item_a", "signers_a"), "item_a", "left")
        .join(signers.toDF("item_b", "signers_b"), "item_b", "left")
        .select(
            col("item_a").alias("app_a"),
            col("item_b").alias("app_b"),
            col("shared").alias("shared_files"),
            "jaccard",
            arrays_overlap("signers_a", "signers_b").alias("same_signer"),
        )
    )


def find_similar_apps(
    latest: LatestCorpus, rules: TrackerRules, k: int = 5
) -> DataFrame:
    """Find each app's ``k`` approximate nearest neighbours by permissions and trackers. Similarity scores are exact."""
    profiles = build_app_profiles(latest, rules).select(
        col("app_id").alias("item"),
        to_prefixed_tokens("permissions", "trackers").alias("tokens"),
    )
    return find_nearest_neighbours(
        profiles.where(size("tokens") > 0), k
    ).withColumnRenamed("item", "app_id")
