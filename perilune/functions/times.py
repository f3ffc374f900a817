"""UTC date and time arithmetic on epoch microseconds, and timestamp parsing for the event feed."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    date_from_unix_date,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    sequence,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
# Nearly all feed timestamps are in UTC with minute precision.
_COMMON_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}Z\z"
# A date with an optional time, which may include seconds, fractional seconds and a UTC offset.
_TIMESTAMP_PATTERN = rf"(?U)\A\s*+({_DATE_PATTERN}(?:T{_HOUR_MINUTE_PATTERN}(?::[0-9]{{2}}(?:\.[0-9]{{1,6}})?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?)\s*+\z"
# Fill in any missing time, seconds and offset so that the cast interprets the string as UTC.
_TIMESTAMP_NORMALIZATION_RULES = (
    (r"^.{10}$", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}[.0-9]*$", "$0Z"),
)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def processing_time(override: datetime | None) -> Column:
    """Build the `processed_at` column from `override` (UTC if naive), defaulting to the current timestamp."""
    timestamp = (
        current_timestamp()
        if override is None
        else lit(override.replace(tzinfo=override.tzinfo or timezone.utc))
    )
    return timestamp.alias("processed_at")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic to avoid floating-point precision loss."""
    return call_function("div", dividend - pmod(dividend, divisor), lit(divisor))


def time_bucket(instant: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor_div(unix_micros(instant), to_micros(width))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def time_between(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the fractional duration from `start` to `end` in the given unit."""
    return micros_between(start, end) / to_micros(unit)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the duration from `start` to `end` in the given unit, rounded down."""
    return floor_div(micros_between(start, end), to_micros(unit))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Return mission elapsed time in whole hours, ignoring fractional seconds in both timestamps."""
    return floor_div(unix_seconds(end) - unix_seconds(start), HOUR // SECOND)


def shift_timestamp(instant: Column | str, offset: timedelta) -> Column:
    """Add an exact duration. Unlike an interval, 24 hours is never a calendar day in the session time zone."""
    return timestamp_micros(unix_micros(instant) + to_micros(offset))


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(time_bucket(instant, DAY))


def explode_dates_within(instant: Column | str, tolerance: timedelta) -> Column:
    """Explode to one row per UTC date that overlaps the range `instant` +/- `tolerance`."""
    return explode(
        sequence(
            utc_date(shift_timestamp(instant, -tolerance)),
            utc_date(shift_timestamp(instant, tolerance)),
        )
    )


def utc_month(instant: Column | str) -> Column:
    return trunc(utc_date(instant), "month")


def utc_hour(instant: Column | str) -> Column:
    return pmod(time_bucket(instant, HOUR), 24).cast("int")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as 'YYYY-MM-DD HH:MM:SS' in UTC, with fractional seconds only if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch).cast("string")


def read_time_text(text: Column | str) -> Column:
    """Parse YYYY-MM-DD or YYYY-MM-DDTHH:MM[:SS[.f]][zone] as a timestamp, defaulting to UTC.

    Return null for any other format and for invalid dates or times.
    """
    normalized = regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    for pattern, replacement in _TIMESTAMP_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    is_common_format = rlike(text, lit(_COMMON_TIMESTAMP_PATTERN))
    return (
        when(is_common_format, replace(text, lit("Z"), lit(":00Z")))
        .otherwise(normalized)
        .try_cast("timestamp")
    )
