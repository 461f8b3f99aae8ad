"""Exact running counts.

Streaming aggregations support neither exact distinct counts nor retractions. The stream therefore only
deduplicates rows, and each micro-batch is converted to increments that are added to the stored counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from apklake.analyses.tracker_rules import TrackerRules
from apklake.analyses.trackers import find_class_hits
from apklake.functions.dates import utc_date
from apklake.operators.projections import union_by_name
from apklake.schemas import FILE_ID, RELEASE_ID
from apklake.session import materialize
from apklake.sources.batch_tables import KeyedTable
from apklake.streaming.jobs import StreamJob

_OBSERVATION_KEY = ["value", "measure", "tracker"]


class DailyDownloadCounts(StreamJob):
    """Counts downloads, failures, apps and new packages per UTC day. Records without a timestamp are quarantined.

    A package counts as new on the day of its earliest download, so a late record can move it to an earlier day.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self._days = KeyedTable(
            spark,
            f"{folder}/days",
            "download_day date, downloads bigint, failed bigint, apps bigint, new_packages bigint",
            key=["download_day"],
        )
        self._packages = KeyedTable(
            spark,
            f"{folder}/packages",
            "apk_sha256 string, first_day date",
            key=["apk_sha256"],
        )

    def start(self, download_records: DataFrame) -> list[StreamingQuery]:
        has_timestamp = col("created_at").isNotNull()
        record_id = col("record_id").cast("string")
        measures = {
            "downloads": record_id,
            "failed": when(col("apk_sha256").isNull(), record_id),
            "apps": col("app_id"),
            "packages": col("apk_sha256"),
        }
        deduplicated = (
            download_records.where(has_timestamp)
            .withColumns({"download_day": utc_date(col("created_at")), **measures})
            .unpivot("download_day", list(measures), "measure", "value")
            .where(col("value").isNotNull())
            .dropDuplicates()
        )
        return [
            self._each_stateful_batch(deduplicated, self._count),
            self._set_aside(download_records.where(~has_timestamp)),
        ]

    def result(self) -> DataFrame:
        return self._days.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        packages = batch_df.where(col("measure") == "packages").withColumnRenamed(
            "value", "apk_sha256"
        )
        known_packages = self._packages.read_near(
            packages, before=batch_id
        ).withColumnRenamed("first_day", "former_day")
        first_day_updates = materialize(
            packages.groupBy("apk_sha256")
            .agg(F.min("download_day").alias("first_day"))
            .join(known_packages, "apk_sha256", "left")
            .where(col("former_day").isNull() | (col("first_day") < col("former_day")))
        )
        increments = union_by_name(
            batch_df.select(
                "download_day", *_build_indicator_columns("downloads", "failed", "apps")
            ),
            first_day_updates.select(
                col("first_day").alias("download_day"), lit(1).alias("new_packages")
            ),
            first_day_updates.dropna().select(
                col("former_day").alias("download_day"), lit(-1).alias("new_packages")
            ),
        )
        _increment_counts(self._days, "download_day", increments, batch_id)
        self._packages.upsert(first_day_updates, batch_id)


class TrackerCounts(StreamJob):
    """Maintains running counts of the files, releases and apps that contain each tracker's classes."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: TrackerRules,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._rules = rules
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            "tracker string, files bigint, releases bigint, apps bigint",
            key=["tracker"],
        )
        self._sightings = KeyedTable(
            spark,
            f"{folder}/sightings",
            "value string, measure string, tracker string",
            key=_OBSERVATION_KEY,
        )

    def start(self, corpus: DataFrame) -> list[StreamingQuery]:
        deduplicated = (
            find_class_hits(corpus, self._rules)
            .select("tracker", *FILE_ID)
            .dropDuplicates()
        )
        return [self._each_stateful_batch(deduplicated, self._count)]

    def result(self) -> DataFrame:
        return self._counts.read()

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the counts, pre-aggregating files per release so that a very large app does not cause task skew."""
        file_counts = materialize(
            batch_df.groupBy("tracker", *RELEASE_ID).agg(count("*").alias("files"))
        )
        measure_values = file_counts.selectExpr(
            "tracker", "apk_sha256 AS releases", "app_id AS apps"
        )
        observations = measure_values.unpivot(
            "tracker", ["releases", "apps"], "measure", "value"
        ).distinct()
        new_observations = materialize(
            observations.join(
                self._sightings.read_near(observations, before=batch_id),
                _OBSERVATION_KEY,
                "left_anti",
            )
        )
        increments = union_by_name(
            file_counts.select("tracker", "files"),
            new_observations.select(
                "tracker", *_build_indicator_columns("releases", "apps")
            ),
        )
        _increment_counts(self._counts, "tracker", increments, batch_id)
        self._sightings.upsert(new_observations, batch_id)


def _build_indicator_columns(*measures: str) -> list[Column]:
    return [(col("measure") == name).cast("long").alias(name) for name in measures]


def _increment_counts(
    table: KeyedTable, key: str, increments: DataFrame, batch_id: int
) -> None:
    """Add the increments to the table's state from before this micro-batch, so that retries are idempotent."""
    combined = union_by_name(table.read(before=batch_id), increments).fillna(0)
    table.upsert(
        combined.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in combined.drop(key).columns)
        ),
        batch_id,
    )
