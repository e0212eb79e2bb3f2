"""Message timestamp helpers. Results are independent of the session and system time zones.

Timestamps are compared and subtracted as epoch microseconds, and durations are in microseconds.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from plimsoll.functions.columns import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A(?:19[7-9]\d|20\d\d)-\d\d-\d\d"
    r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)


def parse_timestamp(text: ColumnOrName = "timestamp") -> Column:
    """Parse an ISO 8601 timestamp from 1970 to 2099, otherwise return null. The zone defaults to UTC."""
    text = as_column(text)
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    with_zone = when(has_zone, text).otherwise(concat(text, lit("Z")))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_zone).try_cast("timestamp_ltz")


def parse_timestamp_micros(text: ColumnOrName = "timestamp") -> Column:
    """Return the result of `parse_timestamp` as epoch microseconds."""
    return unix_micros(parse_timestamp(text))


def extract_date_string(text: ColumnOrName = "timestamp") -> Column:
    """Return the receiver's date text before the first `T`, without validation or time zone conversion."""
    return substring_index(text, "T", 1)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(timestamp) / SECOND


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to a UTC date."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def micros_to_date(micros: ColumnOrName = "micros") -> Column:
    """Convert epoch microseconds to a UTC date."""
    return to_utc_date(timestamp_micros(micros))
