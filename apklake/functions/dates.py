"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds


def period_index(moment: Column, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``moment``."""
    return floor(unix_seconds(moment) / period.total_seconds())


def utc_date(moment: Column) -> Column:
    return date_from_unix_date(period_index(moment, timedelta(days=1)).cast("int"))
