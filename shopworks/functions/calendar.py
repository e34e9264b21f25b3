"""Calendar helpers: UTC days, metric time grains, weekday, season and opening hours.

All helpers assume the session time zone is UTC (see ``shopworks.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(_col(ts))


def metric_time(ts: Column | str, grain: str = "day") -> Column:
    """Bucket a time to a grain: day, week (starting Monday), month, quarter or year."""
    day = _col(ts).cast("date")
    if grain == "day":
        return day
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"unknown time grain {grain!r}")
    return F.trunc(day, grain)


def weekday(ts: Column | str) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(_col(ts))


# First day of each season as month * 100 + day: spring 21 March, summer
# 21 June, fall 21 September, winter 21 December.
SEASON_STARTS = (("winter", 1221), ("fall", 921), ("summer", 621), ("spring", 321))


def season(ts: Column | str) -> Column:
    """Meteorological-style season by month and day; NULL time gives NULL."""
    t = _col(ts)
    md = F.month(t) * 100 + F.dayofmonth(t)
    expr = F.when(t.isNull(), F.lit(None).cast("string"))
    for name, start in SEASON_STARTS:
        expr = expr.when(md >= start, F.lit(name))
    return expr.otherwise(F.lit("winter"))


def calendar_attributes(ts: Column | str) -> dict[str, Column]:
    """Weekday, weekend flag, minute of day and season of a time."""
    t = _col(ts)
    wd = weekday(t)
    return {
        "weekday": wd.cast("int"),
        "is_weekend": wd >= 5,
        "minute_of_day": (F.hour(t) * 60 + F.minute(t)).cast("int"),
        "season": season(t),
    }


# Opening hours as minutes of the day, [opens, closes): 07:00-20:00 on
# weekdays and 08:00-15:00 on Saturday and Sunday.
DEFAULT_HOURS = {"weekday": (7 * 60, 20 * 60), "weekend": (8 * 60, 15 * 60)}


def within_hours(ts: Column | str, hours: dict[str, tuple[int, int]] | None = None) -> Column:
    """Whether a time falls inside opening hours; NULL when the time is NULL."""
    h = hours or DEFAULT_HOURS
    t = _col(ts)
    minute = F.hour(t) * 60 + F.minute(t)
    is_weekend = weekday(t) >= 5
    wd_open, wd_close = h["weekday"]
    we_open, we_close = h["weekend"]
    return F.when(is_weekend, (minute >= we_open) & (minute < we_close)).otherwise(
        (minute >= wd_open) & (minute < wd_close)
    )
