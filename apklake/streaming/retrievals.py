"""Match app retrieval requests to subsequent downloads to identify apps that were never downloaded."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from apklake.functions.dates import period_index
from apklake.functions.json_values import extract_string_field
from apklake.operators.asof import asof_join
from apklake.operators.projections import union_by_name
from apklake.service.requests import RETRIEVE
from apklake.sources.batch_tables import BatchTable, KeyedTable
from apklake.streaming.jobs import StreamJob


class RetrievalMatcher(StreamJob):
    """Matches each retrieval request to the first successful download of its app within ``match_window``, if any.

    A stream-stream join would need a watermark to emit unmatched requests, and would pair every request
    for a popular app with every download of it. Instead, both streams are appended to one event table, and each
    micro-batch recomputes matches only for requests close in time to its own events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        match_window: timedelta = timedelta(hours=1),
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._patience = match_window
        self._events = BatchTable(
            spark,
            f"{folder}/events",
            "app_id string, at timestamp, period bigint, task_id string, record_id bigint, apk_sha256 string",
        )
        self._matches = KeyedTable(
            spark,
            f"{folder}/matches",
            "task_id string, app_id string, requested_at timestamp, record_id bigint, apk_sha256 string,"
            " downloaded_at timestamp",
            key=["task_id"],
        )

    def start(
        self, service_tasks: DataFrame, download_records: DataFrame
    ) -> list[StreamingQuery]:
        requests = service_tasks.where(col("action_name") == RETRIEVE).select(
            extract_string_field(col("arguments_json"), "appid").alias("app_id"),
            "created_at",
            "task_id",
        )
        downloads = download_records.where(col("apk_sha256").isNotNull()).drop(
            "base_filename"
        )
        events = (
            union_by_name(requests, downloads)
            .withColumnRenamed("created_at", "at")
            .dropna(subset=["app_id", "at"])
        )
        return [
            self._each_batch(
                events.withColumn("period", period_index(col("at"), self._patience)),
                self._match,
            )
        ]

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, events: DataFrame, batch_id: int) -> None:
        self._events.append(events, batch_id)
        new_events = self._events.read_batches([batch_id])
        # The period bounds are pushed down to Parquet to skip history outside the range of the new events.
        min_period, max_period = new_events.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        history = self._events.read(before=batch_id + 1).where(
            col("period").between(min_period, max_period)
        )
        # A download can match requests in its own or the previous period; candidate downloads extend one period later.
        requests = _filter_to_nearby_periods(
            history, new_events, periods_after=0
        ).where(col("task_id").isNotNull())
        downloads = _filter_to_nearby_periods(
            history, new_events, periods_after=1
        ).where(col("task_id").isNull())
        matched = asof_join(
            requests.select(
                "task_id", "app_id", col("at").alias("requested_at")
            ).distinct(),
            downloads.select(
                "app_id", "record_id", "apk_sha256", col("at").alias("downloaded_at")
            ),
            key="app_id",
            event_time="requested_at",
            record_time="downloaded_at",
            tie_break="record_id",
            forward=True,
            period=self._patience,
        )
        is_within_window = col("downloaded_at") <= col("requested_at") + lit(
            self._patience
        )
        download_cols = {
            name: when(is_within_window, col(name))
            for name in ("record_id", "apk_sha256", "downloaded_at")
        }
        self._matches.upsert(matched.withColumns(download_cols), batch_id)


def _filter_to_nearby_periods(
    history: DataFrame, new_events: DataFrame, periods_after: int
) -> DataFrame:
    """Keep events for the same app as a new event, from one period before it to ``periods_after`` periods after."""
    affected_periods = new_events.selectExpr(
        "app_id", f"explode(sequence(period - 1, period + {periods_after})) AS period"
    )
    return history.join(affected_periods.distinct(), ["app_id", "period"], "left_semi")
