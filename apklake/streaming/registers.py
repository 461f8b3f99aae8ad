"""Tables with one row per package or app, maintained by a streaming aggregation.

In update mode Spark emits only the keys a micro-batch touched, so cost scales with batch size, not table size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from apklake.ingest.packages import hash_packages
from apklake.sources.batch_tables import KeyedTable
from apklake.streaming.jobs import StreamJob
from apklake.studies.listings import is_valid_snapshot, latest_snapshot_agg


class PackageRegistry(StreamJob):
    """Tracks the packages delivered to the buffer, deduplicated by content hash regardless of file name."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self._packages = KeyedTable(
            spark,
            f"{folder}/packages",
            "apk_sha256 string, first_path string, first_landed_at timestamp, last_landed_at timestamp,"
            " deliveries bigint, size_bytes bigint",
            key=["apk_sha256"],
        )

    def start(self, packages: DataFrame) -> list[StreamingQuery]:
        package_stats = (
            hash_packages(packages)
            .dropDuplicates(["apk_sha256", "file_path"])
            .groupBy("apk_sha256", "size_bytes")
            .agg(
                F.min(struct("landed_at", "file_path"))["file_path"].alias(
                    "first_path"
                ),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at"),
                count("*").alias("deliveries"),
            )
        )
        return [
            self._each_stateful_batch(
                package_stats, self._packages.upsert, mode="update"
            )
        ]

    def result(self) -> DataFrame:
        return self._packages.read()


class ListingRegistry(StreamJob):
    """Tracks each app's latest store listing. Snapshots missing an app ID, timestamp or listing are quarantined."""

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self._apps = KeyedTable(
            spark,
            f"{folder}/apps",
            "app_id string, record_id bigint, retrieved_at timestamp, title string, developer string, genre string,"
            " version string, installs bigint, score double, ad_supported boolean, first_retrieved_at timestamp,"
            " snapshots bigint",
            key=["app_id"],
        )

    def start(self, store_records: DataFrame) -> list[StreamingQuery]:
        latest_listings = (
            store_records.where(is_valid_snapshot())
            .dropDuplicates(["record_id"])
            .groupBy("app_id")
            .agg(
                latest_snapshot_agg().alias("newest"),
                F.min("retrieved_at").alias("first_retrieved_at"),
                count("*").alias("snapshots"),
            )
            .select("*", "newest.record_id", "newest.retrieved_at", "newest.listing.*")
        )
        return [
            self._each_stateful_batch(
                latest_listings, self._apps.upsert, mode="update"
            ),
            self._set_aside(store_records.where(~is_valid_snapshot())),
        ]

    def result(self) -> DataFrame:
        return self._apps.read()
