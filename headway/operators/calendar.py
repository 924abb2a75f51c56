"""Calendar columns derived from a wall-clock time and a holiday table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.time import hour_of, is_peak_hour, is_weekend_day, month_of, weekday_of

CALENDAR_COLUMNS = ["hour", "day_of_week", "month", "is_weekend", "peak_time", "is_holiday"]


def holiday_dates(holidays: DataFrame) -> DataFrame:
    return holidays.select(F.col("holiday_date").alias("_hol_date")).distinct()


def with_calendar(df: DataFrame, ts: Column, holidays: DataFrame, prefix: str = "") -> DataFrame:
    """Add hour, day_of_week (Monday 0), month, is_weekend, peak_time (7-9 and
    16-18 every day) and is_holiday computed from ``ts``.

    The holiday table is a small calendar; joined on the date it is broadcast
    by the optimizer's size check.
    """
    d = df.withColumn("_cal_ts", ts).withColumn("_cal_date", F.to_date(F.col("_cal_ts")))
    d = d.join(holiday_dates(holidays), F.col("_cal_date") == F.col("_hol_date"), "left")
    t = F.col("_cal_ts")
    dow = weekday_of(t)
    cols = {
        f"{prefix}hour": hour_of(t),
        f"{prefix}day_of_week": dow,
        f"{prefix}month": month_of(t),
        f"{prefix}is_weekend": is_weekend_day(dow),
        f"{prefix}peak_time": is_peak_hour(hour_of(t)),
        f"{prefix}is_holiday": F.when(F.col("_hol_date").isNotNull(), 1).otherwise(0),
    }
    return d.withColumns(cols).drop("_cal_ts", "_cal_date", "_hol_date")


def calendar_check(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Recompute the calendar of each panel row from its time; ``mismatch`` flags
    rows whose stored calendar columns disagree with it."""
    stored = panel.select("timestamp", "line", *[F.col(c).alias(f"_stored_{c}") for c in CALENDAR_COLUMNS])
    d = with_calendar(stored, F.col("timestamp"), holidays)
    mismatch = None
    for c in CALENDAR_COLUMNS:
        m = ~F.col(c).eqNullSafe(F.col(f"_stored_{c}"))
        mismatch = m if mismatch is None else (mismatch | m)
    return d.select("timestamp", "line", *[F.col(c).cast("int").alias(c) for c in CALENDAR_COLUMNS], mismatch.alias("mismatch"))
