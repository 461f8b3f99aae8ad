"""Analyses of the domains hard-coded in apps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    row_number,
    size,
    when,
)

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import with_tracker
from apklake.analyses.urls import url_hits
from apklake.functions.aggregates import most_frequent_value, collect_sorted_set
from apklake.functions.paths import class_name, extract_vendor_prefix
from apklake.functions.urls import is_cleartext
from apklake.operators.releases import LatestCorpus
from apklake.schemas import FILE_ID, RELEASE_ID
from apklake.session import materialize


def find_top_domains(corpus: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` domains by number of apps, each with its most frequent URL."""
    hits = url_hits(corpus).select(*FILE_ID, "line_no", "url", "domain")
    url_counts = materialize(
        hits.distinct().groupBy(*RELEASE_ID, "domain", "url").count()
    )
    domain_stats = url_counts.groupBy("domain").agg(
        count_distinct("app_id").alias("apps"),
        count_distinct("apk_sha256").alias("releases"),
    )
    url_stats = (
        url_counts.groupBy("domain", "url")
        .agg(F.sum("count").alias("lines"))
        .groupBy("domain")
        .agg(
            count("*").alias("urls"),
            F.sum("lines").alias("line_count"),
            most_frequent_value("url", "lines").alias("top_url"),
        )
    )
    sort_cols = [desc("apps"), desc("releases"), "domain"]
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("long")
    top_domains = (
        domain_stats.orderBy(*sort_cols)
        .limit(top_n)
        .select("domain", rank.alias("place"), "apps", "releases")
    )
    return top_domains.join(url_stats, "domain")


def find_unlisted_domains(
    corpus: DataFrame, rules: TrackerRules, min_vendors: int = 3
) -> DataFrame:
    """Find candidates for new rules: domains used by at least ``min_vendors`` vendors with no tracker hit on any line."""
    domain_usage = materialize(
        with_tracker(url_hits(corpus), rules.domains, "line")
        .groupBy(
            "domain", "app_id", class_name(col("relative_path")).alias("class_name")
        )
        .agg(bool_or(col("tracker").isNotNull()).alias("listed"))
    )
    domain_stats = domain_usage.groupBy("domain").agg(
        count_distinct(extract_vendor_prefix(col("app_id"))).alias("makers"),
        count_distinct("app_id").alias("apps"),
        bool_or("listed").alias("listed"),
    )
    top_classes = (
        domain_usage.where(col("class_name").isNotNull())
        .groupBy("domain", "class_name")
        .count()
        .groupBy("domain")
        .agg(most_frequent_value("class_name", "count").alias("top_class"))
    )
    unlisted = domain_stats.where(~col("listed") & (col("makers") >= min_vendors)).drop(
        "listed"
    )
    return unlisted.join(top_classes, "domain", "left")


def find_cleartext_endpoints(latest_corpus: LatestCorpus) -> DataFrame:
    """Return the domains each app's latest release references over plain HTTP, and whether it also uses HTTPS."""
    is_cleartext_url = is_cleartext(col("url"))
    return (
        latest_corpus.scan(url_hits)
        .groupBy("app_id", "domain", "apk_sha256")
        .agg(
            collect_sorted_set(when(is_cleartext_url, col("url"))).alias("urls"),
            collect_sorted_set(
                when(is_cleartext_url, class_name(col("relative_path")))
            ).alias("classes"),
            bool_or(~is_cleartext_url).alias("also_https"),
        )
        .where(size("urls") > 0)
    )
