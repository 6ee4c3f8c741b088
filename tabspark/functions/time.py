"""Time expressions over wall-clock timestamp_ntz values: ranges, report
periods, the venue's business day and display formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A business day runs from 06:00 of its date to 04:00 of the next date.
DAY_START_HOUR = 6
DAY_END_HOUR = 28

SLIP_FORMAT = "dd.MM.yyyy HH:mm"
SHORT_FORMAT = "HH:mm"
REPORT_FORMAT = "dd.MM.yyyy HH:mm:ss"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value).cast("timestamp_ntz")


def resolve_range(start=None, end=None, as_of=None):
    """Inclusive (start, end) bounds. A missing bound defaults to the start
    (00:00:00) or the end (23:59:59.999) of as_of's date when as_of is given,
    and stays open (None) otherwise."""
    if as_of is not None:
        if isinstance(as_of, str):
            as_of = dt.datetime.fromisoformat(as_of)
        day = dt.datetime.combine(as_of.date(), dt.time())
        if start is None:
            start = day
        if end is None:
            end = day + dt.timedelta(days=1) - dt.timedelta(milliseconds=1)
    return start, end


def in_range(ts: Column | str, start=None, end=None, as_of=None) -> Column:
    """Predicate start <= ts <= end on the bare column, so it reaches the scan."""
    start, end = resolve_range(start, end, as_of)
    c = _c(ts)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= _ts(start))
    if end is not None:
        cond = cond & (c <= _ts(end))
    return cond


def business_range(as_of) -> tuple[dt.datetime, dt.datetime]:
    """The business day containing as_of, as inclusive bounds (06:00 to 04:00)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    day = (as_of - dt.timedelta(hours=DAY_START_HOUR)).date()
    base = dt.datetime.combine(day, dt.time())
    return (base + dt.timedelta(hours=DAY_START_HOUR),
            base + dt.timedelta(hours=DAY_END_HOUR))


def business_day(ts: Column | str) -> Column:
    """Date of the business day a time belongs to: the date of ts − 6 hours."""
    return F.to_date(_c(ts) - F.expr(f"INTERVAL {DAY_START_HOUR} HOURS"))


def business_day_start(day: Column) -> Column:
    return F.to_timestamp_ntz(day) + F.expr(f"INTERVAL {DAY_START_HOUR} HOURS")


def business_day_end(day: Column) -> Column:
    return F.to_timestamp_ntz(day) + F.expr(f"INTERVAL {DAY_END_HOUR} HOURS")


def business_covered(ts: Column | str) -> Column:
    """True unless the time falls in the 04:00–06:00 gap between business days."""
    c = _c(ts)
    day = business_day(c)
    return (c >= business_day_start(day)) & (c <= business_day_end(day))


def week_number(ts: Column | str) -> Column:
    """Monday-first week of the calendar year, 00 to 53: week 01 is the first
    with at least four days in the year; earlier days are week 00."""
    c = _c(ts)
    return F.floor((F.dayofyear(c) - F.weekday(c) + 9) / 7).cast("int")


def period_label(ts: Column | str, period: str = "daily") -> Column:
    """'yyyy-MM-dd', 'yyyy-ww' (see week_number) or 'yyyy-MM'. Any period
    other than 'weekly' or 'monthly' means daily."""
    c = _c(ts)
    if period == "monthly":
        return F.date_format(c, "yyyy-MM")
    if period == "weekly":
        return F.format_string("%04d-%02d", F.year(c), week_number(c))
    return F.date_format(c, "yyyy-MM-dd")


def month_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), "yyyy-MM")


def format_time(ts: Column | str, style: str = "slip") -> Column:
    """'slip' dd.MM.yyyy HH:mm, 'short' HH:mm, 'report' dd.MM.yyyy HH:mm:ss."""
    fmt = {"slip": SLIP_FORMAT, "short": SHORT_FORMAT, "report": REPORT_FORMAT}[style]
    return F.date_format(_c(ts), fmt)


def whole_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end, rounded down."""
    seconds = F.unix_timestamp(_c(end).cast("timestamp")) - F.unix_timestamp(
        _c(start).cast("timestamp"))
    return F.floor(seconds / 60).cast("bigint")
