"""As-of join: match each event to the nearest record in time with the same key."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    floor,
    last,
    max_by,
    struct,
    unix_micros,
    when,
)

from apklake.session import materialize


def asof_join(
    events: DataFrame,
    records: DataFrame,
    key: str,
    event_time: str,
    record_time: str,
    tie_break: str,
    forward: bool = False,
    period: timedelta = timedelta(days=1),
) -> DataFrame:
    """Left join each event to the latest record at or before it, with null record columns if there is none.

    Among records with the same timestamp, the highest value of the numeric ``tie_break`` column wins. With
    ``forward``, both orderings are reversed: the earliest record at or after the event is matched, and the
    lowest value wins. Events with a null timestamp never match. The inputs must share no column but ``key``.

    Events and records are unioned into one sorted timeline, which avoids a many-to-many join. The timeline is
    partitioned by ``period`` to spread a hot key over many tasks, and the last record from earlier periods is
    carried forward into each one.
    """
    direction = -1 if forward else 1
    record_columns = [name for name in records.columns if name != key]
    record_sort_key = unix_micros(record_time) * direction
    precedence = bitwise_not(tie_break) if forward else col(tie_break)
    record_rows = records.where(
        col(key).isNotNull() & col(record_time).isNotNull()
    ).select(
        key,
        record_sort_key.alias("at"),
        precedence.alias("precedence"),
        struct(*record_columns).alias("record"),
    )
    event_rows = events.select(
        key,
        (unix_micros(event_time) * direction).alias("at"),
        struct("*").alias("event"),
    )
    timeline = materialize(
        record_rows.unionByName(event_rows, allowMissingColumns=True).withColumn(
            "period", floor(col("at") / (period / timedelta(microseconds=1)))
        )
    )
    is_event = col("event").isNotNull()
    has_key_and_time = col(key).isNotNull() & col("period").isNotNull()

    prior_periods_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        timeline.where(has_key_and_time)
        .groupBy(key, "period")
        .agg(
            max_by("record", when(~is_event, struct("at", "precedence"))).alias(
                "closing"
            )
        )
        .select(
            key,
            "period",
            last("closing", ignorenulls=True)
            .over(prior_periods_window)
            .alias("inherited"),
        )
    )
    forward_fill_window = (
        Window.partitionBy(key, "period")
        .orderBy("at", is_event, "precedence")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        timeline.where(has_key_and_time)
        .withColumn(
            "record", last("record", ignorenulls=True).over(forward_fill_window)
        )
        .where(is_event)
        .join(carried_forward, [key, "period"])
        .select("event", coalesce("record", "inherited").alias("record"))
    )
    unmatched = timeline.where(~has_key_and_time).select("event", "record")
    return matched.unionByName(unmatched).select("event.*", "record.*")
