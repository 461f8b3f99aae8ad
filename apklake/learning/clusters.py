"""Cluster apps by their permissions and trackers."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.operators.releases import LatestCorpus
from apklake.session import materialize
from apklake.studies.profiles import build_app_profiles, to_prefixed_tokens


def cluster_app_profiles(
    latest_corpus: LatestCorpus,
    rules: TrackerRules,
    permission_levels: DataFrame,
    num_clusters: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Run k-means on binary vectors with one feature per listed permission and per tracker.

    Return each app's ``cluster_no`` and squared distance to the cluster centroid. Identical profiles are
    deduplicated before clustering and weighted by their app count.
    """
    profiles = build_app_profiles(latest_corpus, rules, permission_levels)
    apps = materialize(
        profiles.select(
            "app_id", to_prefixed_tokens("permissions", "trackers").alias("tokens")
        )
    )
    distinct_profiles = materialize(
        apps.groupBy("tokens")
        .agg(count("*").alias("apps"))
        .sortWithinPartitions("tokens")
    )
    assignments = _with_centroid_distance(
        materialize(_assign_clusters(distinct_profiles, num_clusters, seed))
    )
    return apps.join(assignments, "tokens").select(
        "app_id",
        size("tokens").cast("long").alias("features"),
        "cluster_no",
        "sq_distance",
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    if profiles.count() <= num_clusters:
        return profiles.withColumn(
            "cluster_no", row_number().over(Window.orderBy("tokens")) - 1
        )
    # Safe to collect: tokens come only from the two lookup tables, which bounds the vocabulary size.
    vocabulary = sorted(
        token for (token,) in profiles.select(explode("tokens")).distinct().collect()
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "tokens", "features"
    ).transform(profiles)
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        weightCol="apps",
        predictionCol="cluster_no",
        maxIter=60,
        tol=5e-3,
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _with_centroid_distance(profiles: DataFrame) -> DataFrame:
    """Compute each profile's squared distance to its cluster centroid.

    For a binary vector x and centroid m, |x - m|^2 = |x| - 2 x.m + |m|^2, so only the nonzero entries of x are needed.
    """
    profile_tokens = profiles.select(
        "cluster_no", "apps", explode("tokens").alias("token")
    )
    cluster_sizes = profiles.groupBy("cluster_no").agg(F.sum("apps").alias("size"))
    frequency = col("holders") / col("size")
    centroids = (
        profile_tokens.groupBy("cluster_no", "token")
        .agg(F.sum("apps").alias("holders"))
        .join(cluster_sizes, "cluster_no")
        .groupBy("cluster_no")
        .agg(
            map_from_entries(collect_list(struct("token", frequency))).alias("mean"),
            F.sum(frequency**2).alias("norm"),
        )
    )
    dot_product = aggregate(
        "tokens", lit(0.0), lambda acc, token: acc + col("mean")[token]
    )
    sq_distance = greatest(size("tokens") - 2 * dot_product + col("norm"), lit(0.0))
    # Safe to broadcast: there is only one centroid per cluster.
    with_centroid = profiles.join(broadcast(centroids), "cluster_no", "left")
    return with_centroid.select(
        "tokens", "cluster_no", sq_distance.alias("sq_distance")
    )
