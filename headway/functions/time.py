"""Wall-clock time helpers for ``timestamp_ntz`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def epoch() -> Column:
    """Midnight 1970-01-01 as a ``timestamp_ntz`` literal."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

# Accepted time text: a date, 'T' or a space, hours and minutes, optional
# seconds with an optional fraction, then an optional zone offset.
WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def parse_wallclock(c: Column | str) -> Column:
    """Parse time text to ``timestamp_ntz``, dropping any zone offset unconverted.

    Text that is not a date with a time of day gives NULL rather than an error.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(c)
    return F.when(text.rlike(WALLCLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def minutes_between(start: Column, end: Column) -> Column:
    """Minutes from ``start`` to ``end`` as a double (fractions kept)."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def epoch_micros(ts: Column) -> Column:
    return micros_between(epoch(), ts)


def floor_to_minutes(ts: Column, minutes: int) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``minutes`` since midnight 1970."""
    step = minutes * 60_000_000
    m = epoch_micros(ts)
    return F.timestamp_add("MICROSECOND", m - F.pmod(m, F.lit(step)), epoch())


def hour_of(ts: Column) -> Column:
    return F.hour(ts).cast("int")


def weekday_of(ts: Column) -> Column:
    """Day of week with Monday = 0 (Spark's ``weekday``)."""
    return F.weekday(ts).cast("int")


def month_of(ts: Column) -> Column:
    return F.month(ts).cast("int")


PEAK_HOURS = (7, 8, 9, 16, 17, 18)  # morning and evening peak hours of day


def is_peak_hour(hour: Column) -> Column:
    """1 for the morning (7-9) and evening (16-18) peaks, else 0."""
    return F.when(hour.isin(*PEAK_HOURS), 1).otherwise(0)


def is_weekend_day(weekday: Column) -> Column:
    return F.when(weekday >= 5, 1).otherwise(0)
