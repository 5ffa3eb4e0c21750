"""Strict parsers for hand-entered and spreadsheet dates. Bad input returns null, never an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    trim,
    try_to_timestamp,
    when,
)

from hopscope.functions.numbers import DECIMAL_PATTERN, as_column, floor_to
from hopscope.functions.text import null_unless_matches
from hopscope.functions.times import (
    US_PER_DAY,
    US_PER_SECOND,
    to_local_timestamp,
    micros_to_timestamp_ntz,
)

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# A hand-entered year outside 1900-2199 is treated as a typo.
_PLAUSIBLE_YEAR_PATTERN = r"(?:19|20|21)[0-9]{2}"

_SERIAL_ORIGIN = date(1899, 12, 30)
_SERIAL_RANGE = (-50_000, 100_000)


def parse_timestamp_ntz(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a ``timestamp_ntz``."""
    pattern = f"(?={_PLAUSIBLE_YEAR_PATTERN}){DATE_PATTERN} {TIME_PATTERN}"
    return null_unless_matches(text, pattern).try_cast("timestamp_ntz")


def parse_timestamp_with_format(text: Column | str, pattern: str) -> Column:
    """Parse text as a ``timestamp_ntz`` using a Spark datetime ``pattern`` with no time zone."""
    return to_local_timestamp(
        try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X")), "UTC"
    )


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, with up to six fractional digits, as a UTC timestamp."""
    pattern = rf"{DATE_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{1,6}})?"
    return concat(null_unless_matches(text, pattern), lit("Z")).try_cast("timestamp")


def parse_offset_timestamp(text: Column | str) -> Column:
    """Text shaped like ``2024-10-21T13:19:55-04:00`` as an instant."""
    pattern = f"{DATE_PATTERN}T{TIME_PATTERN}[+-][0-9]{{2}}:[0-9]{{2}}"
    return null_unless_matches(text, pattern).try_cast("timestamp")


def parse_month_first_date(text: Column | str) -> Column:
    """Strictly parse ``M/d/yyyy`` as a date."""
    pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({_PLAUSIBLE_YEAR_PATTERN})"
    return regexp_replace(
        null_unless_matches(text, pattern), pattern, "$3-$1-$2"
    ).try_cast("date")


def clean_decimal_text(text: Column | str) -> Column:
    """Return the trimmed text if it is a decimal number, otherwise null."""
    return null_unless_matches(trim(text), DECIMAL_PATTERN)


def hour_ending_start(day: Column, hour_ending: Column) -> Column:
    """Return the start of an hour-ending interval (1-24) on ``day`` as a ``timestamp_ntz``.

    Fractional hour numbers are rounded half to even.
    """
    hour = bround(hour_ending.try_cast("decimal(38,30)")).cast("int") - 1
    return when(
        hour.between(0, 23), timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))
    )


def timestamp_within_hour(
    hour_start: Column | str, quarter: Column | str, minute: Column | str
) -> Column:
    """Return the start of ``quarter`` (1-4) within the hour, falling back to ``minute`` if null."""
    minutes = coalesce((as_column(quarter).cast("bigint") - 1) * 15, minute)
    return when(minutes.between(0, 59), timestamp_add("MINUTE", minutes, hour_start))


def from_serial_days(serial: Column | str) -> Column:
    """Convert a spreadsheet serial date to a ``timestamp_ntz``, truncated to whole seconds.

    Rounding to the microsecond first prevents a stored 12:00:00 from becoming 11:59:59.
    """
    serial = as_column(serial)
    whole_days = floor(serial)
    epoch_days = whole_days + (_SERIAL_ORIGIN - date(1970, 1, 1)).days
    micros = epoch_days * US_PER_DAY + F.round((serial - whole_days) * US_PER_DAY).cast(
        "bigint"
    )
    return when(
        serial.between(*_SERIAL_RANGE),
        micros_to_timestamp_ntz(floor_to(micros, US_PER_SECOND)),
    )
