"""Streaming jobs over incoming zipped decoded trees. Each job processes a release once, even if it is redelivered.

Job state is sorted by key and compacted as it grows, so a micro-batch reads only the pages containing its keys.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, explode, when
from pyspark.sql.streaming import StreamingQuery

from apklake.analyses.permissions import filter_dangerous_permissions, named_permissions
from apklake.functions.content import is_smali
from apklake.functions.manifest import is_manifest
from apklake.functions.paths import class_name
from apklake.functions.text import any_of, contains_all
from apklake.ingest.loading import get_new_tree_rows
from apklake.ingest.trees import INVALID, NEW, ZippedTrees, assign_tree_status
from apklake.operators.joins import materialize_with_size, prune_scan_by_keys
from apklake.operators.projections import explode_lines
from apklake.operators.releases import LatestCorpus, collect_finding_sets
from apklake.operators.row_expansion import limit_input_batch_size
from apklake.schemas import RELEASE_ID
from apklake.session import materialize, materialize_as_table
from apklake.sources.batch_tables import BatchTable, KeyedTable
from apklake.sources.corpus_store import CorpusStore
from apklake.streaming.jobs import StreamJob
from apklake.studies.profiles import get_latest_permissions


class _ArchiveIngestJob(StreamJob):
    """Base job that logs every archive's ingest status and passes the corpus rows of new releases to ``_handle``."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None):
        super().__init__(spark, folder, interval)
        self.receipts = BatchTable(
            spark,
            f"{folder}/receipts",
            "tree_root string, apk_sha256 string, app_id string, version_code bigint, version_name string,"
            " status string, problem string",
        )
        key = ["apk_sha256", "app_id"]
        self._admitted = KeyedTable(
            spark, f"{folder}/admitted", "apk_sha256 string, app_id string", key
        )

    def start(self, archives: DataFrame) -> list[StreamingQuery]:
        with limit_input_batch_size(archives.sparkSession):
            return [self._each_batch(archives, self._receive)]

    def quarantined(self) -> DataFrame:
        """Return the unreadable or invalid archives, with the reason in ``problem``."""
        return self.receipts.read().where(col("status") == INVALID)

    def _receive(self, archives: DataFrame, batch_id: int) -> None:
        trees = ZippedTrees(archives)
        identities = materialize(trees.identities())
        report = materialize_with_size(
            assign_tree_status(identities, self._known_releases(identities, batch_id))
        )
        self.receipts.append(report.rows, batch_id)
        self._handle(get_new_tree_rows(trees, report), batch_id)
        self._remember(report.rows.where(col("status") == NEW), batch_id)

    def _known_releases(self, incoming_releases: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the ``incoming_releases`` that are already known."""
        return self._admitted.read_near(incoming_releases, before=batch_id)

    def _remember(self, releases: DataFrame, batch_id: int) -> None:
        self._admitted.upsert(releases, batch_id)

    @abstractmethod
    def _handle(self, files: DataFrame, batch_id: int) -> None:
        """Process the corpus rows of one micro-batch."""


class IncrementalIngest(_ArchiveIngestJob):
    """Appends incoming releases to a stored corpus.

    Releases are deduplicated against the store itself, so replaying a micro-batch is idempotent.
    """

    def __init__(self, store: CorpusStore, folder: str, interval: str | None = None):
        super().__init__(store.spark, folder, interval)
        self._store = store

    def result(self) -> DataFrame:
        """Return the stored rows of the releases ingested by this job."""
        return self._store.read_releases(
            self.receipts.read().where(col("status") == NEW)
        )

    def _known_releases(self, incoming_releases: DataFrame, batch_id: int) -> DataFrame:
        return prune_scan_by_keys(self._store.releases(), incoming_releases, "app_id")

    def _remember(self, releases: DataFrame, batch_id: int) -> None:
        """No-op: the store already tracks ingested releases."""

    def _handle(self, files: DataFrame, batch_id: int) -> None:
        self._store.append(files)


class CodeSearchMonitor(_ArchiveIngestJob):
    """Runs saved, case-insensitive code searches, given as a mapping of name to terms. Each hit is recorded once."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watches: Mapping[str, Sequence[str]],
        interval: str | None = None,
    ):
        if not watches or not all(watches.values()):
            raise ValueError("there must be a watch, and every watch needs a term")
        super().__init__(spark, folder, interval)
        self._watches = watches
        self._hits = BatchTable(
            spark,
            f"{folder}/hits",
            "watch string, app_id string, apk_sha256 string, relative_path string, line_no bigint,"
            " class_name string, line string",
        )

    def result(self) -> DataFrame:
        return self._hits.read()

    def _handle(self, files: DataFrame, batch_id: int) -> None:
        file_predicates, line_predicates = (
            {
                name: contains_all(col(text_col), terms, case_sensitive=False)
                for name, terms in self._watches.items()
            }
            for text_col in ("content_text", "line")
        )
        hits = (
            explode_lines(files.where(is_smali() & any_of(file_predicates.values())))
            .withColumn(
                "watch",
                explode(
                    array(
                        *(
                            when(is_hit, name)
                            for name, is_hit in line_predicates.items()
                        )
                    )
                ),
            )
            .where(col("watch").isNotNull())
            .withColumn("class_name", class_name(col("relative_path")))
        )
        self._hits.append(hits, batch_id)


class PermissionAlerts(_ArchiveIngestJob):
    """Alerts on updates that request a dangerous permission missing from the app's baseline release.

    An app's baseline is its latest release with a manifest in ``corpus``. Incoming releases never update it.
    """

    def __init__(
        self,
        corpus: DataFrame,
        levels: DataFrame,
        folder: str,
        interval: str | None = None,
    ):
        super().__init__(corpus.sparkSession, folder, interval)
        self._dangerous = filter_dangerous_permissions(levels)
        self._stored = materialize_as_table(
            corpus.select(*RELEASE_ID).distinct().orderBy("apk_sha256")
        )
        latest_corpus = LatestCorpus(corpus.where(is_manifest()))
        baselines = collect_finding_sets(
            latest_corpus.releases,
            granted=get_latest_permissions(latest_corpus, self._dangerous),
        )
        renamed = baselines.withColumnsRenamed(
            {"version_code": "baseline_code", "apk_sha256": "baseline_sha256"}
        )
        self._baselines = materialize_as_table(renamed.orderBy("app_id"))
        self._alerts = BatchTable(
            self.spark,
            f"{folder}/alerts",
            "app_id string, version_code bigint, apk_sha256 string, baseline_sha256 string, permission string",
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _known_releases(self, incoming_releases: DataFrame, batch_id: int) -> DataFrame:
        return (
            super()
            ._known_releases(incoming_releases, batch_id)
            .unionByName(
                prune_scan_by_keys(self._stored, incoming_releases, "apk_sha256")
            )
        )

    def _handle(self, files: DataFrame, batch_id: int) -> None:
        requested_permissions = materialize(
            named_permissions(files)
            .join(self._dangerous, "permission", "left_semi")
            .distinct()
        )
        baselines = prune_scan_by_keys(self._baselines, requested_permissions, "app_id")
        is_update = col("version_code") > col("baseline_code")
        is_new = ~array_contains("granted", col("permission"))
        self._alerts.append(
            requested_permissions.join(baselines, "app_id").where(is_update & is_new),
            batch_id,
        )
