"""Column functions for snapshot stamps, date keys and broadcast start times.

Every function returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage codegen. None depends on the session time zone: stamps
denote UTC instants and are turned into UTC wall clocks without a detour
through the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poll stamp text, e.g. 20260201_T040000Z (UTC), as a Spark datetime pattern.
STAMP_PATTERN = "yyyyMMdd'_T'HHmmss'Z'"
# The same form with the trailing Z read as the UTC zone designator.
STAMP_INSTANT_PATTERN = "yyyyMMdd'_T'HHmmssX"
# The exact shape a stamp must have.
STAMP_REGEX = r"^[0-9]{8}_T[0-9]{6}Z$"
# The same form for Python's strftime.
STAMP_STRFTIME = "%Y%m%d_T%H%M%SZ"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_date_of(stamp: Column | str) -> Column:
    """Day text of a stamp: everything before the first underscore.

    The whole text when there is no underscore; null stays null.
    """
    return F.substring_index(_col(stamp), "_", 1)


def stamp_day_prefix(stamp: Column | str) -> Column:
    """The stamp's first eight characters, its UTC day as yyyyMMdd."""
    return F.substring(_col(stamp), 1, 8)


def _fail_unless(ok: Column, value: Column, message: Column) -> Column:
    return F.when(ok, value).otherwise(F.raise_error(message))


def _value_or_fail(value: Column, may_be_null: Column, message: Column) -> Column:
    """``value``, computed once; a null fails the query unless ``may_be_null``."""
    return F.coalesce(value, F.when(~may_be_null, F.raise_error(message)))


def stamp_to_wallclock(stamp: Column | str) -> Column:
    """Strictly parse a stamp into its UTC wall clock as ``timestamp_ntz``.

    Null stays null; any text not exactly of the stamp form fails the query.
    """
    s = _col(stamp)
    parsed = F.when(s.rlike(STAMP_REGEX), F.to_timestamp_ntz(s, F.lit(STAMP_PATTERN)))
    return _value_or_fail(parsed, s.isNull(), F.concat(F.lit("malformed snapshot stamp: "), s))


def stamp_to_instant(stamp: Column | str) -> Column:
    """A stamp as the UTC instant it denotes (``timestamp``)."""
    s = _col(stamp)
    parsed = F.to_timestamp(s, STAMP_INSTANT_PATTERN)
    ok = s.isNull() | (s.rlike(STAMP_REGEX) & parsed.isNotNull())
    return _fail_unless(ok, parsed, F.concat(F.lit("malformed snapshot stamp: "), s))


def is_stamp(text: Column | str) -> Column:
    """Whether a text is a stamp that denotes a real moment; false for null."""
    t = _col(text)
    plain = F.regexp_replace(t, r"\A([0-9]{4})([0-9]{2})([0-9]{2})_T([0-9]{2})([0-9]{2})([0-9]{2})Z\z", "$1-$2-$3T$4:$5:$6")
    return F.coalesce((plain != t) & plain.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def format_stamp(wallclock: Column | str) -> Column:
    """A UTC wall clock (``timestamp_ntz``) written back as stamp text."""
    return F.date_format(_col(wallclock), STAMP_PATTERN)


def utc_wallclock(instant: Column | str) -> Column:
    """The UTC wall clock of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(instant))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("int"))
    return F.timestamp_add("MICROSECOND", of_day, day.cast("timestamp_ntz"))


def instant_to_stamp(instant: Column | str) -> Column:
    """Stamp text of an instant, always in UTC."""
    return format_stamp(utc_wallclock(instant))


def python_stamp(moment: datetime) -> str:
    """Stamp text of a Python datetime; a naive value is taken as UTC."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).strftime(STAMP_STRFTIME)


def date_key_to_long(day: Column | str) -> Column:
    """``"20260215"`` as the bigint 20260215; text that is not a number fails."""
    d = _col(day)
    as_long = d.try_cast("bigint")
    return _fail_unless(
        d.isNull() | as_long.isNotNull(),
        as_long,
        F.concat(F.lit("malformed date key: "), d),
    )


# ISO-8601 date and time with separators, or without any; the zone is optional.
_ISO_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?"
_ISO_EXTENDED = rf"\A([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})T([0-9]{{2}}):([0-9]{{2}})(?::([0-9]{{2}}(?:[.,][0-9]+)?))?{_ISO_ZONE}\z"
_ISO_BASIC = rf"\A([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})T([0-9]{{2}})([0-9]{{2}})([0-9]{{2}}(?:[.,][0-9]+)?)?{_ISO_ZONE}\z"
# The usual form, whose first 19 characters are the wall clock.
_ISO_USUAL = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _started_wallclock(t: Column) -> Column:
    """The wall clock written in an ISO-8601 text, null for any other text."""
    plain = F.regexp_replace(F.regexp_replace(t, _ISO_EXTENDED, "$1-$2-$3T$4:$5:$6"), _ISO_BASIC, "$1-$2-$3T$4:$5:$6")
    # A time without seconds leaves an open colon.
    plain = F.regexp_replace(F.regexp_replace(plain, r":\z", ":00"), ",", ".")
    iso = t.rlike(_ISO_EXTENDED) | t.rlike(_ISO_BASIC) | t.rlike(_ISO_DATE)
    usual = F.substring(t, 1, 19).try_cast("timestamp_ntz")
    return F.when(t.rlike(_ISO_USUAL), usual).when(iso, plain.try_cast("timestamp_ntz"))


def is_started_at(text: Column | str) -> Column:
    """Whether ``parse_started_at`` accepts a text: null, empty or ISO-8601."""
    t = _col(text)
    return t.isNull() | (t == F.lit("")) | _started_wallclock(t).isNotNull()


def parse_started_at(text: Column | str) -> Column:
    """ISO-8601 broadcast start text as the wall clock written in it.

    Any zone suffix (Z or an offset) is ignored rather than applied, empty
    text and null give null, and any other unparsable text fails the query.
    """
    t = _col(text)
    return _value_or_fail(_started_wallclock(t), t.isNull() | (t == F.lit("")), F.concat(F.lit("unparsable started_at: "), t))


def file_date_of(source_file: Column | str) -> Column:
    """The eight digits after ``streams_`` or ``games_`` in a raw file name."""
    found = F.regexp_extract(_col(source_file), r"(?:streams|games)_([0-9]{8})", 1)
    return F.nullif(found, F.lit(""))


def utc_date_of(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    micros = F.unix_micros(_col(instant))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date(((micros - of_day) / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_text(date: Column | str) -> Column:
    """A ``date`` as yyyyMMdd text."""
    return F.date_format(_col(date), "yyyyMMdd")


def timestamp_from_nanos(nanos: Column | str) -> Column:
    """Epoch nanoseconds (as read with ``spark.sql.legacy.parquet.nanosAsLong``)
    as a microsecond ``timestamp``, the precision Spark stores; a part of a microsecond is cut off downwards."""
    n = _col(nanos).cast("bigint")
    return F.timestamp_micros(F.call_function("div", n - F.pmod(n, F.lit(1000)), F.lit(1000)))


def prefer_new_value(new: Column | str, old: Column | str) -> Column:
    """The new value, or the old one when the new is null."""
    return F.coalesce(_col(new), _col(old))
