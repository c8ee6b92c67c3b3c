"""Time expressions that give the same answer whatever the session time zone is.

Timestamps are instants. Calendar dates, hour starts and display text are computed from epoch
seconds in UTC, so a report does not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_utc(value: datetime | str) -> datetime:
    """A timezone-aware UTC datetime from a datetime (naive means UTC) or ISO text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def timestamp_literal(value: datetime | str) -> Column:
    """A constant timestamp for ``value``, independent of the session time zone.

    It folds to a literal, so comparisons against it reach the Parquet scan as pushed filters.
    """
    micros = int(as_utc(value).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def parse_submission_time(col: Column | str) -> Column:
    """Timestamp text to a timestamp, in UTC unless the text names a zone; other text gives NULL."""
    text = F.trim(_col(col))
    as_written = [F.concat(text, F.lit("Z")), F.concat(text, F.lit(" 00:00:00Z")), text]
    return F.coalesce(*[F.try_to_timestamp(t) for t in as_written])


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(col)) / F.lit(86400)).cast("int"))


def utc_hour_start(col: Column | str) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(col)) / F.lit(3600)) * F.lit(3600))


def utc_text(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an instant in UTC."""
    secs = F.unix_seconds(_col(col))
    day_secs = F.pmod(secs, F.lit(86400))
    hh = F.lpad((day_secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod((day_secs / 60).cast("int"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(day_secs, F.lit(60)).cast("string"), 2, "0")
    return F.concat_ws(" ", utc_date(col).cast("string"), F.concat_ws(":", hh, mm, ss))


def utc_date_text(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text of an instant's UTC date."""
    return utc_date(col).cast("string")


def next_midnight(value: datetime) -> datetime:
    """Midnight UTC that follows ``value`` (the next day's start)."""
    v = as_utc(value)
    start = v.replace(hour=0, minute=0, second=0, microsecond=0)
    return datetime.fromtimestamp(start.timestamp() + 86400, tz=timezone.utc)
