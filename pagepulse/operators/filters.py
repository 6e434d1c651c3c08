"""Row filters on events and hourly statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagepulse.functions.time import report_bounds, ts_lit


def filter_bots(events: DataFrame) -> DataFrame:
    """Events made by bots."""
    return events.where(F.col("user_is_bot"))


def filter_time_range(events: DataFrame, start, end, column: str = "event_time") -> DataFrame:
    """``start <= column <= end``, both ends included; pushed into the scan."""
    return events.where(F.col(column).between(ts_lit(start), ts_lit(end)))


def filter_half_open(events: DataFrame, start, end, column: str = "event_time") -> DataFrame:
    """``start <= column < end``."""
    return events.where((F.col(column) >= ts_lit(start)) & (F.col(column) < ts_lit(end)))


def filter_trailing_hours(hourly: DataFrame, as_of: dt.datetime | str | None, hours: int = 6) -> DataFrame:
    """Rows of complete hours in ``[H - hours, H)``, H being the query hour."""
    start, end = report_bounds(as_of, hours)
    return filter_half_open(hourly, start, end, "time_start")


def filter_nonempty_stats(stats: DataFrame) -> DataFrame:
    """Hourly statistics rows whose map has at least one entry."""
    return stats.where(F.size("statistics") > 0)


def filter_by_key(table: DataFrame, **keys) -> DataFrame:
    """Equality on key columns, e.g. ``filter_by_key(catalog, domain="x")``."""
    for name, value in keys.items():
        table = table.where(F.col(name) == F.lit(value))
    return table
