"""Time filters, written as simple range predicates to allow Parquet predicate pushdown."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hopscope.functions.times import NS_PER_US, midnight, nanoseconds


def filter_time_range(
    df: DataFrame,
    column: str,
    start: datetime | None = None,
    end: datetime | None = None,
    *,
    include_end: bool = True,
    prune: bool = True,
) -> DataFrame:
    """Keep rows where ``column`` (timestamp or epoch nanoseconds) is between ``start`` and ``end``.

    If present, ``event_date`` is also filtered to enable partition pruning. Pass ``prune=False``
    if ``event_date`` is not derived from ``column``.
    """
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    for bound, comparison in ((start, ">="), (end, "<=" if include_end else "<")):
        if bound is None:
            continue
        bound_ns = nanoseconds(bound)
        bound_expr = (
            f"timestamp_micros({bound_ns // NS_PER_US})" if is_timestamp else bound_ns
        )
        df = df.filter(f"{column} {comparison} {bound_expr}")
        if prune and "event_date" in df.columns:
            df = df.filter(
                f"event_date {comparison[0]}= date'{bound.astimezone(UTC).date()}'"
            )
    return df


def filter_since_midnight(
    df: DataFrame, column: str, as_of: datetime, timezone: str
) -> DataFrame:
    """Keep rows at or after the start of the local day containing ``as_of``."""
    return filter_time_range(
        df, column, midnight(as_of.astimezone(ZoneInfo(timezone)).date(), timezone)
    )


def filter_calendar_period(
    df: DataFrame,
    column: str,
    timezone: str,
    year: int,
    month: int,
    day: int | None = None,
) -> DataFrame:
    """Keep rows in a local calendar month, or a single local day if ``day`` is given."""
    start_date = date(year, month, day or 1)
    end_date = (
        start_date + timedelta(days=1)
        if day
        else (start_date + timedelta(days=31)).replace(day=1)
    )
    return filter_time_range(
        df,
        column,
        midnight(start_date, timezone),
        midnight(end_date, timezone),
        include_end=False,
    )


def filter_by_probes(df: DataFrame, *probes: str) -> DataFrame:
    """Keep rows from the given probes."""
    return df.filter(col("probe").isin(*probes))
