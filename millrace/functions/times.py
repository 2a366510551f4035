"""Formatting and arithmetic for dates and timezone-naive timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` use the session time zone and shift timestamps that fall in a
daylight-saving gap. These functions do not, so results are the same in every session.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column

_TIMESTAMP_SECONDS_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _format_to_seconds(time: ColumnOrName) -> Column:
    return F.substring(as_column(time).cast("string"), 1, _TIMESTAMP_SECONDS_LENGTH)


def whole_seconds(time: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return _format_to_seconds(time).cast("timestamp_ntz")


def batch_stamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd-HH-mm-ss``, which is filename-safe and sorts by time."""
    return F.translate(_format_to_seconds(time), " :", "--")


def to_iso(time: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601, with six fractional digits unless the fraction is zero."""
    text = F.translate(as_column(time).cast("string"), " ", "T")
    padded = F.rpad(text, _TIMESTAMP_SECONDS_LENGTH + len(".ffffff"), "0")
    return F.when(text.contains("."), padded).otherwise(text)


def from_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string as ``timestamp_ntz``, or return null if it is invalid."""
    return as_column(text).try_cast("timestamp_ntz")


def timestamp_ntz_literal(time: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return from_iso(F.lit(time and time.isoformat()))


def parse_batch_stamp(stamp: str) -> datetime:
    """Parse a string produced by :func:`batch_stamp` into a datetime."""
    return datetime.strptime(stamp, "%Y-%m-%d-%H-%M-%S")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def completed_years(birth: ColumnOrName, day: ColumnOrName) -> Column:
    """Return the age in years on ``day``, incrementing on each birthday; null before birth."""
    birth, day = as_column(birth), as_column(day)

    def to_yyyymmdd(date: Column) -> Column:
        return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)

    return F.when(
        birth <= day, F.floor((to_yyyymmdd(day) - to_yyyymmdd(birth)) / 10_000)
    )
