"""Time helpers that do not depend on the session time zone.

All instants are Spark ``TIMESTAMP`` values. Dates and clock times are derived
from epoch microseconds, so results are the same whatever
``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# The subjects' zone: Asia/Bangkok, UTC+7 all year.
LOCAL_TZ = "Asia/Bangkok"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_instant(c, unit: str) -> Column:
    """Epoch seconds ('s') or milliseconds ('ms') as a UTC instant."""
    c = _col(c)
    if unit == "s":
        return F.timestamp_seconds(c)
    if unit == "ms":
        return F.timestamp_millis(c)
    raise ValueError(f"unknown epoch unit {unit!r}")


def local_micros(ts, tz: str | None = LOCAL_TZ) -> Column:
    """Microseconds since 1970-01-01 00:00 on the local wall clock of ``tz``."""
    ts = _col(ts)
    if tz is None or tz == "UTC":
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def day_of(ts, tz: str | None = None) -> Column:
    """Calendar date of an instant in ``tz`` (UTC when None)."""
    return F.date_from_unix_date(F.floor(local_micros(ts, tz) / F.lit(MICROS_PER_DAY)).cast("int"))


def time_of_day_micros(ts, tz: str | None = LOCAL_TZ) -> Column:
    """Microseconds since local midnight."""
    return F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY))


def truncate_minute(ts) -> Column:
    """The instant truncated to its UTC minute."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_MINUTE)) * F.lit(MICROS_PER_MINUTE))


def truncate_day(ts) -> Column:
    """The instant truncated to its UTC day, as an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY))


def iso_weekday(d) -> Column:
    """ISO weekday of a date: Monday 1 .. Sunday 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def is_weekend(d) -> Column:
    return iso_weekday(d) >= 6


def whole_minutes_between(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (diff / F.lit(MICROS_PER_MINUTE)).cast("long")


def fold_clock_micros(ts, tz: str = LOCAL_TZ, fold_after_hour: int = 15) -> Column:
    """Signed microseconds of the local clock time on one overnight axis.

    A time of day strictly after ``fold_after_hour`` belongs to the evening
    before, so it is placed one day earlier: 23:00 gives -1 h, 07:00 gives +7 h.
    """
    tod = time_of_day_micros(ts, tz)
    cutoff = F.lit(fold_after_hour * 3_600_000_000)
    return F.when(tod > cutoff, tod - F.lit(MICROS_PER_DAY)).otherwise(tod)


def folded_clock(ts, tz: str = LOCAL_TZ, fold_after_hour: int = 15) -> Column:
    """Local clock time as a wall-clock timestamp on 1900-01-01, or on
    1899-12-31 when strictly after ``fold_after_hour``."""
    micros = fold_clock_micros(ts, tz, fold_after_hour)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1900-01-01 00:00:00").cast("timestamp_ntz"))
