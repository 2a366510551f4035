"""Strict parsers for numbers, dates and durations stored as strings.

Each returns null for invalid input, so a single bad value never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_MINUTES_SECONDS_PATTERN = r"\A[0-9]{1,9}:[0-9]{1,9}\z"
_HOURS_MINUTES_SECONDS_PATTERN = r"\A[0-9]{1,9}:[0-9]{1,9}:[0-9]{1,9}\z"

# A double represents every integer below this magnitude exactly.
_NUMBER_LIMIT = 1e15


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a double, allowing an optional sign, decimal point, exponent and surrounding spaces.

    Return null for magnitudes of 1e15 or more, and for special literals that a plain cast accepts
    (``NaN``, ``Infinity``, ``7d``).
    """
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(
        text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < _NUMBER_LIMIT), number
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day string. Month and day may be unpadded; the date must be valid."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_duration(text: ColumnOrName) -> Column:
    """Parse ``M:S`` or ``H:M:S`` into seconds. Components may exceed 59, so ``65:00`` is 3900."""
    text = as_column(text)
    first = F.substring_index(text, ":", 1).cast("long")
    middle = F.substring_index(F.substring_index(text, ":", 2), ":", -1).cast("long")
    last = F.substring_index(text, ":", -1).cast("long")
    return F.when(text.rlike(_MINUTES_SECONDS_PATTERN), first * 60 + last).when(
        text.rlike(_HOURS_MINUTES_SECONDS_PATTERN), first * 3600 + middle * 60 + last
    )
