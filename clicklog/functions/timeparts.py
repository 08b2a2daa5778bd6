"""Time parts of epoch-second display times, read in the session time zone (UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# hour_bucket_cv: bucket -> hours, checked in bucket order (first match wins).
# Hour 1 sits in buckets 2 and 4, so it gets 2; hour 2 is in no list and gets null.
HOUR_LISTS_CV = [
    (1, [0, 3, 6, 21, 22, 23]),
    (2, [1, 4, 13, 15, 16, 17]),
    (3, [5, 7, 14, 18, 19, 20]),
    (4, [1, 8, 9, 10, 11, 12]),
]


def epoch_to_timestamp(c: Column | str = "context_timestamp") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(c)


def realtime(c: Column | str = "context_timestamp") -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of the display time."""
    return F.date_format(epoch_to_timestamp(c), "yyyy-MM-dd HH:mm:ss")


def day_of_month(c: Column | str = "context_timestamp") -> Column:
    return F.dayofmonth(epoch_to_timestamp(c))


def hour_of_day(c: Column | str = "context_timestamp") -> Column:
    return F.hour(epoch_to_timestamp(c))


def hour_bucket(hour: Column | str = "hour") -> Column:
    """Four parts of the day: <6 -> 1, <12 -> 2, <18 -> 3, else 4."""
    h = F.col(hour) if isinstance(hour, str) else hour
    return F.when(h < 6, 1).when(h < 12, 2).when(h < 18, 3).otherwise(4)


def hour_bucket_cv(hour: Column | str = "hour") -> Column:
    """Bucket by look-up lists, first list wins; hours in no list give null."""
    h = F.col(hour) if isinstance(hour, str) else hour
    expr = None
    for bucket, hours in HOUR_LISTS_CV:
        expr = F.when(h.isin(hours), bucket) if expr is None else expr.when(h.isin(hours), bucket)
    return expr


def time_part_columns(ts: str = "context_timestamp") -> list[Column]:
    """realtime, day, hour, hour_map, hour_bucket_cv."""
    hour = hour_of_day(ts)
    return [
        realtime(ts).alias("realtime"),
        day_of_month(ts).alias("day"),
        hour.alias("hour"),
        hour_bucket(hour).alias("hour_map"),
        hour_bucket_cv(hour).alias("hour_bucket_cv"),
    ]
