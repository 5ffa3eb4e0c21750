"""Conversions between epoch nanoseconds, timestamps and local wall-clock time.

Capture times are kept as 64-bit integers throughout: a double has only about 240 ns of resolution
at current epoch values, which is a noticeable fraction of a wired hop's latency.
"""

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    try_multiply,
    unix_micros,
)

from hopscope.functions.numbers import as_column, floor_div, floor_to

NS_PER_US = 1_000
NS_PER_MS = 1_000_000
NS_PER_SECOND = 1_000_000_000
US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_DAY = 86_400 * US_PER_SECOND

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def nanoseconds(value: datetime | timedelta) -> int:
    """Convert a timedelta to nanoseconds, or a timezone-aware datetime to epoch nanoseconds."""
    if isinstance(value, datetime):
        if value.tzinfo is None:
            raise ValueError(f"{value} needs a time zone")
        value -= _EPOCH
    return value // timedelta(microseconds=1) * NS_PER_US


def ns_to_datetime(ns: int) -> datetime:
    """Convert epoch nanoseconds to a UTC datetime, rounded down to the microsecond."""
    return _EPOCH + timedelta(microseconds=ns // NS_PER_US)


def midnight(day: date, tz: str) -> datetime:
    """Return the start of ``day`` in ``tz`` as a timezone-aware datetime."""
    return datetime.combine(day, time(), ZoneInfo(tz))


def ns_to_timestamp(ns: Column | str) -> Column:
    """Convert epoch nanoseconds to a timestamp, rounded down to the microsecond."""
    return timestamp_micros(floor_div(ns, NS_PER_US))


def to_ns(ts: Column | str) -> Column:
    """Convert a timestamp to epoch nanoseconds, or null on 64-bit overflow."""
    return try_multiply(unix_micros(ts), lit(NS_PER_US))


def bucket_start(ns: Column | str, interval: timedelta) -> Column:
    """Return the start of the epoch-aligned bucket of size ``interval`` that contains ``ns``."""
    return ns_to_timestamp(floor_to(ns, nanoseconds(interval)))


def truncate(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    return timestamp_micros(
        floor_to(unix_micros(ts), nanoseconds(interval) // NS_PER_US)
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(ts), US_PER_DAY).cast("int"))


def local_date(ts: Column | str, tz: str) -> Column:
    """Return the date of a timestamp in ``tz``."""
    return utc_date(from_utc_timestamp(ts, tz))


def utc_offset_minutes(ts: Column | str, tz: str) -> Column:
    """Return the UTC offset of ``tz`` at ``ts`` in minutes, positive if ahead of UTC."""
    offset_micros = unix_micros(from_utc_timestamp(ts, tz)) - unix_micros(ts)
    return (offset_micros / US_PER_MINUTE).cast("int")


def micros_to_timestamp_ntz(micros: Column | str) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", micros, expr("timestamp_ntz'1970-01-01 00:00:00'")
    )


def to_local_timestamp(ts: Column | str, tz: str) -> Column:
    """Convert a timestamp to wall-clock time in ``tz``, as a ``timestamp_ntz``."""
    return micros_to_timestamp_ntz(unix_micros(from_utc_timestamp(ts, tz)))


def localize(local_ts: Column | str, tz: str) -> Column:
    """Convert a ``timestamp_ntz`` holding wall-clock time in ``tz`` to a timestamp.

    Ambiguous times resolve to the earlier instant; nonexistent times shift forward by the gap.
    """
    as_utc = concat(as_column(local_ts).cast("string"), lit("Z")).cast("timestamp")
    return to_utc_timestamp(as_utc, tz)


def format_local_timestamp(ts: Column | str, tz: str) -> Column:
    """Format a timestamp in ``tz`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Avoids ``date_format``, which would shift times that fall in a DST gap of the session time zone.
    """
    datetime_text = substring(to_local_timestamp(ts, tz).cast("string"), 1, 19)
    micros = pmod(unix_micros(ts), lit(US_PER_SECOND)).cast("string")
    return concat(datetime_text, lit("."), lpad(micros, 6, "0"))


def arrival_lag_ns() -> Column:
    """Return a sighting's lag from capture to ingestion; negative if the probe's clock is ahead."""
    return to_ns("ingest_ts") - col("epoch_ns")


def is_on_time(allowed_lateness: timedelta) -> Column:
    """Check whether ingestion time and capture time differ by at most ``allowed_lateness``."""
    return F.abs(arrival_lag_ns()) <= nanoseconds(allowed_lateness)
