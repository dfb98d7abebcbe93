"""Column functions: stamps, date keys, start times and run date resolution."""

from snapmart.functions.dates import (
    InvalidDateRange,
    date_range,
    parse_bound,
    process_dates,
)
from snapmart.functions.stamps import (
    date_key_to_long,
    file_date_of,
    format_stamp,
    instant_to_stamp,
    parse_started_at,
    python_stamp,
    snapshot_date_of,
    stamp_to_instant,
    stamp_to_wallclock,
    utc_wallclock,
)

__all__ = [
    "InvalidDateRange",
    "date_key_to_long",
    "date_range",
    "file_date_of",
    "format_stamp",
    "instant_to_stamp",
    "parse_bound",
    "parse_started_at",
    "process_dates",
    "python_stamp",
    "snapshot_date_of",
    "stamp_to_instant",
    "stamp_to_wallclock",
    "utc_wallclock",
]
