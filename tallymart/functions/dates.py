"""Strict parsers for source date and timestamp strings, plus calendar helpers.

All functions are independent of the session time zone. Malformed input returns null, not an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    dayofmonth,
    lit,
    rlike,
    rtrim,
    substring_index,
    weekday,
    when,
)

_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?Z?\z"


def parse_date(text: Column | str) -> Column:
    """Parse an M/D/YYYY string. Return null for invalid dates or any surrounding characters."""
    year = substring_index(text, "/", -1)
    month = substring_index(text, "/", 1)
    day = substring_index(substring_index(text, "/", 2), "/", -1)
    # Reordering and casting the string is twice as fast as parsing it with a date pattern.
    year_month_day = concat_ws("-", year, month, day)
    return when(rlike(text, lit(_DATE_PATTERN)), year_month_day.try_cast("date"))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``, truncating to microseconds and ignoring a Z."""
    local_time = rtrim(text, lit("Z"))
    return when(
        rlike(text, lit(_TIMESTAMP_PATTERN)), local_time.try_cast("timestamp_ntz")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date).cast("bigint") * 10000 + F.month(date) * 100 + dayofmonth(date)


def is_weekend(date: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5
