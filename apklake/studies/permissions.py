"""Permissions requested by each app's latest release: prevalence, frequent itemsets and outliers by genre."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    log,
    size,
    sort_array,
    struct,
)

from apklake.analyses.permissions import with_protection_level
from apklake.operators.ordering import rank_by_count
from apklake.operators.releases import LatestCorpus, collect_finding_sets
from apklake.session import materialize
from apklake.studies.listings import with_genre
from apklake.studies.profiles import get_latest_permissions


def compute_permission_prevalence(
    latest: LatestCorpus, protection_levels: DataFrame
) -> DataFrame:
    """Compute the number and ``share`` of apps requesting each permission, ranked within its protection level."""
    app_counts = (
        get_latest_permissions(latest)
        .groupBy("permission")
        .agg(count_distinct("app_id").alias("apps"))
    )
    prevalence = with_protection_level(app_counts, protection_levels).select(
        "permission",
        "protection_level",
        "apps",
        (col("apps") / latest.app_count).alias("share"),
    )
    return rank_by_count(prevalence, ["protection_level"], "apps", "rank_in_level")


def find_frequent_permission_sets(
    latest: LatestCorpus, min_apps: int = 3, min_share: Fraction = Fraction(2, 100)
) -> DataFrame:
    """Find all sets of permissions requested together by at least ``min_apps`` apps and ``min_share`` of all apps."""
    transactions = materialize(
        collect_finding_sets(
            latest.releases, permissions=get_latest_permissions(latest)
        )
    )
    min_count = max(min_apps, math.ceil(min_share * latest.app_count))
    # FP-growth rounds minSupport up to a whole count, so subtract 0.5 to keep the threshold exact.
    fp_growth = FPGrowth(
        itemsCol="permissions",
        minSupport=(min_count - 0.5) / max(latest.app_count, min_count),
        numPartitions=transactions.sparkSession.sparkContext.defaultParallelism,
    )
    frequent_itemsets = fp_growth.fit(transactions).freqItemsets.where(
        col("freq") >= min_count
    )
    return frequent_itemsets.select(
        array_join(sort_array("items"), ",").alias("bundle"),
        size("items").cast("long").alias("bundle_size"),
        col("freq").alias("apps"),
        (col("freq") / latest.app_count).alias("share"),
    )


def permission_outliers(
    latest: LatestCorpus, store_records: DataFrame, protection_levels: DataFrame
) -> DataFrame:
    """Score how unusual each app's permissions are for its genre, considering only those in ``protection_levels``.

    A permission requested by k of a genre's n apps has the Laplace-smoothed rate (k + 1) / (n + 2). An app's
    ``surprise`` is the sum of the negative logarithms of its permissions' rates.
    """
    profiles = collect_finding_sets(
        latest.releases, permissions=get_latest_permissions(latest, protection_levels)
    )
    apps = materialize(
        with_genre(profiles, store_records).select("app_id", "genre", "permissions")
    )
    app_permissions = apps.select(
        "app_id", "genre", explode("permissions").alias("permission")
    )
    genre_counts = (
        app_permissions.groupBy("genre", "permission")
        .agg(count("*").alias("holders"))
        .join(apps.groupBy("genre").agg(count("*").alias("peers")), "genre")
    )
    scores = (
        app_permissions.join(genre_counts, ["genre", "permission"])
        .groupBy("app_id")
        .agg(
            F.sum(-log((col("holders") + 1) / (col("peers") + 2))).alias("surprise"),
            F.min(struct("holders", "permission"))["permission"].alias(
                "rarest_permission"
            ),
        )
    )
    return (
        apps.drop("permissions")
        .join(scores, "app_id", "left")
        .fillna({"surprise": 0.0})
    )
