"""Which days a transform run processes.

A run processes either an explicit inclusive date range, when both bounds are
given, or by default the single day two days before it executes (a one-day
buffer for late files). Bounds are strict ``yyyyMMdd`` text whose month and
day may have one or two digits, read greedily from the left, so ``2026021``
means 2026-02-01. A reversed range is an error, never an empty or descending
list.

The same rules exist twice: as plain Python for the parameters of one run,
and as Spark columns for a whole table of requested runs.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.functions.stamps import day_text, utc_date_of

# Year, then greedy one- or two-digit month and day, nothing else.
_BOUND_TEXT = r"([0-9]{4})(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])"
_BOUND = re.compile(_BOUND_TEXT)
# For Spark, where ``$`` would also match before a final line break.
BOUND_REGEX = rf"\A{_BOUND_TEXT}\z"

# Days between a run's execution and the day it processes by default.
DEFAULT_LAG_DAYS = 2


class InvalidDateRange(ValueError):
    """A requested range whose bounds do not parse or are reversed."""


def parse_bound(value: str | int | date) -> date:
    """One range bound as a ``date``; raises ``InvalidDateRange`` when invalid."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    text = str(value)
    m = _BOUND.fullmatch(text)
    if not m:
        raise InvalidDateRange(f"date bound {text!r} is not yyyyMMdd")
    try:
        return date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError as exc:
        raise InvalidDateRange(f"date bound {text!r} is not a calendar day") from exc


def date_range(start: str | int | date, end: str | int | date) -> list[str]:
    """Every day from start to end inclusive as yyyyMMdd text."""
    lo, hi = parse_bound(start), parse_bound(end)
    if hi < lo:
        raise InvalidDateRange(f"end {hi:%Y%m%d} is before start {lo:%Y%m%d}")
    return [(lo + timedelta(days=i)).strftime("%Y%m%d") for i in range((hi - lo).days + 1)]


def process_dates(
    start_date: str | int | date | None = None,
    end_date: str | int | date | None = None,
    *,
    as_of: datetime | date | None = None,
) -> list[str]:
    """Days one run must process.

    Both bounds given: the inclusive range. Either missing: both are ignored
    and the run processes the UTC day ``DEFAULT_LAG_DAYS`` before ``as_of``
    (the execution time, the current time when not given).
    """
    if start_date is not None and end_date is not None:
        return date_range(start_date, end_date)
    if as_of is None:
        as_of = datetime.now(timezone.utc)
    if isinstance(as_of, datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(timezone.utc)
        as_of = as_of.date()
    return [(as_of - timedelta(days=DEFAULT_LAG_DAYS)).strftime("%Y%m%d")]


def _next_text(day: str) -> str:
    """The smallest text greater than every text starting with ``day``."""
    return day[:-1] + chr(ord(day[-1]) + 1)


def _consecutive_runs(days: Sequence[str]) -> list[tuple[str, str]]:
    """Sorted yyyyMMdd days grouped into runs of consecutive calendar days."""
    runs: list[tuple[str, str]] = []
    previous = None
    for day in days:
        current = date(int(day[:4]), int(day[4:6]), int(day[6:8]))
        if runs and previous is not None and current - previous == timedelta(days=1):
            runs[-1] = (runs[-1][0], day)
        else:
            runs.append((day, day))
        previous = current
    return runs


def day_ranges(text: Column, days: Sequence[str], prefix: str = "") -> Column:
    """A predicate Parquet can push down: one text range per run of consecutive days.

    It holds for every text that starts with ``prefix`` followed by one of the
    days (and may hold for a few other texts, which an exact day test must
    remove). With no prefix the text is a stamp; with a file-name prefix it is
    a raw file name.
    """
    cond = None
    for first, last in _consecutive_runs(sorted(set(days))):
        part = (text >= F.lit(prefix + first)) & (text < F.lit(prefix + _next_text(last)))
        cond = part if cond is None else cond | part
    return cond


def bound_to_date(text: Column | str) -> Column:
    """A range bound column as ``date``; null when it does not parse."""
    t = F.col(text) if isinstance(text, str) else text
    ok = t.rlike(BOUND_REGEX)
    y = F.regexp_extract(t, BOUND_REGEX, 1).try_cast("int")
    m = F.regexp_extract(t, BOUND_REGEX, 2).try_cast("int")
    d = F.regexp_extract(t, BOUND_REGEX, 3).try_cast("int")
    as_text = F.format_string("%04d%02d%02d", y, m, d)
    return F.when(ok, F.try_to_date(as_text, "yyyyMMdd"))


def execution_time(run_type: Column | str, logical_date: Column | str) -> Column:
    """When a requested run executes: a scheduled run a day after its logical date."""
    rt = F.col(run_type) if isinstance(run_type, str) else run_type
    ld = F.col(logical_date) if isinstance(logical_date, str) else logical_date
    # 24 hours, not a calendar day of the session's zone.
    day_later = F.timestamp_micros(F.unix_micros(ld) + F.lit(24 * 3600 * 1_000_000))
    return F.when(rt == F.lit("scheduled"), day_later).otherwise(ld)


def default_process_day(executed_at: Column | str) -> Column:
    """The default day of a run executing at an instant, as yyyyMMdd text."""
    return day_text(F.date_sub(utc_date_of(executed_at), DEFAULT_LAG_DAYS))


def day_spine(start: Column, end: Column) -> Column:
    """Array of every ``date`` from start to end inclusive (always a +1 day step)."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
