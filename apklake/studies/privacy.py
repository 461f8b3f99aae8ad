"""Combined privacy findings: a per-release report and a table of each app's latest findings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    lit,
    nullif,
    struct,
    when,
)

from apklake.analyses.permissions import (
    DANGEROUS,
    named_permissions,
    with_protection_level,
)
from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import UNATTRIBUTED, find_class_hits, with_tracker
from apklake.analyses.urls import (
    has_scheme,
    has_valid_url,
    find_http_string_constants,
    with_url,
)
from apklake.functions.aggregates import length, collect_sorted_set
from apklake.functions.urls import is_cleartext
from apklake.operators.projections import union_by_name
from apklake.operators.releases import (
    LatestCorpus,
    collect_finding_sets,
    aggregate_by_release,
)
from apklake.schemas import RELEASE_ID, RELEASE_KEY, RELEASE_ORDER
from apklake.session import materialize
from apklake.sources.batch_tables import KeyedTable
from apklake.studies.profiles import get_latest_permissions


def build_release_privacy_report(
    corpus: DataFrame, rules: TrackerRules, protection_levels: DataFrame
) -> DataFrame:
    """Summarize all four scans in one row per release, including releases with no findings.

    Hits from all scans are unioned and aggregated once. URLs and tracker domains share a single pass over the code.
    """
    url = col("url")
    is_url_hit = has_scheme() & has_valid_url()
    findings = union_by_name(
        aggregate_by_release(corpus, count_distinct("relative_path").alias("files")),
        with_protection_level(named_permissions(corpus), protection_levels),
        find_class_hits(corpus, rules).select(*RELEASE_KEY, "tracker"),
        with_tracker(
            with_url(find_http_string_constants(corpus)), rules.domains, "line"
        ).select(
            *RELEASE_KEY,
            "tracker",
            *(when(is_url_hit, col(name)).alias(name) for name in ("url", "domain"))
        ),
    )
    report = aggregate_by_release(
        findings,
        F.sum("files").alias("files"),
        length(collect_set("permission")).alias("permission_count"),
        collect_sorted_set(
            when(col("protection_level") == DANGEROUS, col("permission"))
        ).alias("dangerous_permissions"),
        length(collect_set("domain")).alias("domain_count"),
        length(collect_set(when(is_cleartext(url), url))).alias("cleartext_urls"),
        collect_sorted_set(nullif("tracker", lit(UNATTRIBUTED))).alias("trackers"),
    )
    return report.withColumn("tracker_count", length("trackers"))


class FindingsTable:
    """The permissions and tracker libraries of each app's latest release, maintained by incremental upserts."""

    _SCHEMA = "app_id string, version_code bigint, apk_sha256 string, permissions array<string>, trackers array<string>"

    def __init__(self, spark: SparkSession, path: str, rules: TrackerRules):
        self._table = KeyedTable(spark, path, self._SCHEMA, key=["app_id"])
        self._rules = rules

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, files: DataFrame) -> DataFrame:
        """Upsert a batch of releases and return the changed apps, with ``outcome`` ``inserted`` or ``updated``.

        Only ``files`` are analysed. An existing row is updated only if the incoming release is strictly newer.
        """
        incoming = LatestCorpus(files)
        class_hits = incoming.scan(lambda df: find_class_hits(df, self._rules)).select(
            *RELEASE_ID, "tracker"
        )
        findings = collect_finding_sets(
            incoming.releases,
            permissions=get_latest_permissions(incoming),
            trackers=class_hits.where(col("tracker") != UNATTRIBUTED),
        )
        release_order = struct(*RELEASE_ORDER)
        outcome = when(col("known").isNull(), "inserted").when(
            release_order > col("known"), "updated"
        )
        changes = materialize(
            findings.join(
                self.read().select("app_id", release_order.alias("known")),
                "app_id",
                "left",
            )
            .withColumn("outcome", outcome)
            .where(col("outcome").isNotNull())
        )
        self._table.upsert(changes)
        return changes.select("app_id", "outcome")
