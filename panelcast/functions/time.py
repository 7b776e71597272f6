"""Time expressions that do not depend on the session time zone.

Instants are handled as microseconds since the epoch, so the result of every
expression here is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.config import DAY_MICROS, HOUR_MICROS


def ts_literal(micros: int) -> Column:
    """A timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def on_whole_hour(ts: Column | str) -> Column:
    """True when minutes, seconds and microseconds are all zero (in UTC)."""
    return F.pmod(micros(ts), F.lit(HOUR_MICROS)) == 0


def within(ts: Column | str, start_micros: int, end_micros: int) -> Column:
    """start <= ts <= end; compared as timestamps so the filter reaches the Parquet scan."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= ts_literal(start_micros)) & (col <= ts_literal(end_micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(DAY_MICROS)).cast("int"))


def local_micros(ts: Column | str, tz: str | Column) -> Column:
    """Wall-clock time of an instant in ``tz``, written as epoch microseconds.

    ``from_utc_timestamp`` shifts an instant by the zone's offset at that
    instant; the shifted value's epoch micros are the local wall clock.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.unix_micros(F.from_utc_timestamp(col, zone))


def local_hour(ts: Column | str, tz: str | Column) -> Column:
    return F.pmod(F.floor(local_micros(ts, tz) / F.lit(HOUR_MICROS)), F.lit(24)).cast("int")


def local_day_number(ts: Column | str, tz: str | Column) -> Column:
    return F.floor(local_micros(ts, tz) / F.lit(DAY_MICROS))


def local_weekday(ts: Column | str, tz: str | Column) -> Column:
    """Monday 0 to Sunday 6; 1970-01-01 was a Thursday (3)."""
    return F.pmod(local_day_number(ts, tz) + F.lit(3), F.lit(7)).cast("int")


def local_month(ts: Column | str, tz: str | Column) -> Column:
    return F.month(F.date_from_unix_date(local_day_number(ts, tz).cast("int")))
