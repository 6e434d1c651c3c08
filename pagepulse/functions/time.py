"""Time expressions.

All of them work on instants and epoch arithmetic, so their results do not
depend on ``spark.sql.session.timeZone``: an hour is always a UTC hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time accepted for event times: date, 'T', hh:mm:ss, an optional
# fraction (digits beyond the ninth have no effect), then 'Z' or a +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
ISO_DATETIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

# Layout of event times on the flat event topic, e.g. 2025-02-01T00:02:03.000Z.
EVENT_TIME_JSON_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """ISO-8601 text with a zone to a timestamp; null when it does not parse.

    The layout is checked first (the parser alone is case-insensitive and
    accepts 't' and 'z'); impossible dates such as February 30 give null.
    """
    text = _col(text)
    return F.when(
        text.rlike(ISO_DATETIME_PATTERN),
        F.try_to_timestamp(F.regexp_replace(text, r"(\.\d{9})\d+", "$1"), F.lit(ISO_DATETIME_FORMAT)),
    )


def hour_floor(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def add_hours(ts: Column | str, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(hours * MICROS_PER_HOUR))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of ``ts`` in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_label(ts: Column | str) -> Column:
    """24-hour 'HH:MM' label of ``ts`` in UTC, without the date."""
    seconds = F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")
    return F.format_string(
        "%02d:%02d",
        F.pmod(F.floor(seconds / 3600), F.lit(24)),
        F.pmod(F.floor(seconds / 60), F.lit(60)),
    )


def to_utc(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A report bound as an aware UTC datetime.

    Naive values are taken as UTC; values with a zone are converted; a bare
    date means midnight. Bad text raises ``ValueError``.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def parse_range_bound(text: str) -> dt.datetime:
    """A report range bound from ISO text; a bare date is midnight UTC; bad text raises."""
    return to_utc(text)


def hour_start_of(as_of: dt.datetime | str) -> dt.datetime:
    """``as_of`` truncated to its UTC hour."""
    return to_utc(as_of).replace(minute=0, second=0, microsecond=0)


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(to_utc(value))


def report_bounds(as_of: dt.datetime | str | None, hours: int, lag_hours: int = 0) -> tuple[dt.datetime, dt.datetime]:
    """``[H - hours - lag, H - lag]`` where H is the query hour (now when unset)."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc)
    h = hour_start_of(as_of)
    end = h - dt.timedelta(hours=lag_hours)
    return end - dt.timedelta(hours=hours), end
