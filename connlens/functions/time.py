"""Time labels and buckets of connection start times.

Connection times are epoch seconds with microseconds (``ts``).  Every label
uses the whole second ``floor(ts)`` (truncated, never rounded) in UTC, and is
computed with integer arithmetic so that it does not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Accepted spellings of the bucket grains and their length in seconds.
GRAIN_SECONDS = {
    "hour": 3600,
    "minute": 60,
    "min": 60,
    "second": 1,
    "sec": 1,
}

# Time-of-day label formats per grain: 'HH:mm:ss', 'HH:mm' and 'HH:00'.
LABEL_GRAINS = ("sec", "min", "hour")


def grain_seconds(grain: str) -> int:
    """Length of a bucket grain; unknown words are rejected."""
    try:
        return GRAIN_SECONDS[grain]
    except KeyError:
        raise ValueError(f"unknown time grain {grain!r}; use one of {sorted(GRAIN_SECONDS)}") from None


def label_grain(grain: str) -> str:
    """Normalise a time-of-day label grain to 'sec', 'min' or 'hour'."""
    seconds = grain_seconds(grain)
    return {1: "sec", 60: "min", 3600: "hour"}[seconds]


def epoch_second(ts: Column) -> Column:
    """Whole epoch seconds of a start time (truncated towards minus infinity)."""
    return F.floor(ts).cast("bigint")


def epoch_day(sec: Column) -> Column:
    """UTC day number since 1970-01-01 of an epoch second."""
    return F.floor(sec / SECONDS_PER_DAY).cast("int")


def second_of_day(sec: Column) -> Column:
    return F.pmod(sec, F.lit(SECONDS_PER_DAY))


def date_label_of_day(day: Column) -> Column:
    """'dd.MM.yy' of a UTC day number."""
    return F.date_format(F.date_from_unix_date(day), "dd.MM.yy")


def date_label(sec: Column) -> Column:
    """'dd.MM.yy' of an epoch second in UTC."""
    return date_label_of_day(epoch_day(sec))


def _two(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def time_label(sec: Column, grain: str = "sec") -> Column:
    """Time-of-day label of an epoch second in UTC.

    ``sec`` gives 'HH:mm:ss', ``min`` 'HH:mm' and ``hour`` 'HH:00'.  Labels
    carry no date, so the same time on different days gives the same label.
    """
    grain = label_grain(grain)
    sod = second_of_day(sec)
    hh = _two(F.floor(sod / 3600))
    if grain == "hour":
        return F.concat(hh, F.lit(":00"))
    mm = _two(F.floor(F.pmod(sod, F.lit(3600)) / 60))
    if grain == "min":
        return F.concat(hh, F.lit(":"), mm)
    ss = _two(F.pmod(sod, F.lit(60)))
    return F.concat(hh, F.lit(":"), mm, F.lit(":"), ss)


def day_offset(sec: Column, grain: str) -> Column:
    """Second of the day floored to the label grain; a compact grouping key."""
    step = grain_seconds(grain)
    sod = second_of_day(sec)
    return (F.floor(sod / step) * step).cast("int")


def bucket_second(sec: Column, grain: str) -> Column:
    """Epoch second floored to the start of its hour, minute or second."""
    step = grain_seconds(grain)
    if step == 1:
        return sec
    return (F.floor(sec / step) * step).cast("bigint")


def to_timestamp(sec: Column) -> Column:
    """Epoch second as a timestamp."""
    return F.timestamp_seconds(sec)


def parse_date_label(date: Column) -> Column:
    """Calendar date of a 'dd.MM.yy' label (years 2000-2099), NULL if unreadable."""
    return F.try_to_date(date, "dd.MM.yy")


def epoch_from_labels(date: Column, time: Column) -> Column:
    """Epoch second of a 'dd.MM.yy' date and an 'HH:mm:ss' time, read as UTC.

    Processed exports keep only these two labels; this rebuilds the start
    second so that time buckets work on them as well.
    """
    day = F.unix_date(parse_date_label(date)).cast("bigint")
    parts = F.split(time, ":")
    hh, mm, ss = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    return day * SECONDS_PER_DAY + hh * 3600 + mm * 60 + ss


def day_start_of_label(date: str) -> int | None:
    """Epoch second at which a 'dd.MM.yy' date (years 2000-2099) starts, UTC."""
    import datetime as dt

    try:
        day, month, year = (int(part) for part in date.split("."))
        start = dt.datetime(2000 + year, month, day, tzinfo=dt.timezone.utc)
    except (ValueError, TypeError):
        return None
    if len(date) != 8:
        return None
    return int(start.timestamp())
