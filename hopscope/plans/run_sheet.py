"""Cleaning jobs for ``ping_runs``, the manually maintained spreadsheet of run metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.functions import dates
from hopscope.functions.text import label
from hopscope.functions.times import localize, to_local_timestamp
from hopscope.operators.columns import flatten_json
from hopscope.sources.readers import read_table
from hopscope.sources.tables import PING_RUNS

__all__ = [
    "flatten_settings",
    "hour_ending_timestamps",
    "parse_timestamps",
    "row_labels",
    "serial_dates",
]


def parse_timestamps(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.TIMEZONE,
    pattern: str | None = None,
) -> DataFrame:
    """Parse manually entered local start times into timestamps; invalid values become null.

    Values must match ``yyyy-MM-dd HH:mm:ss`` exactly, unless another ``pattern`` is given.
    """
    column = "started_text"
    start_ts = (
        dates.parse_timestamp_with_format(column, pattern)
        if pattern
        else dates.parse_timestamp_ntz(column)
    )
    return (
        read_table(spark, data_dir, PING_RUNS)
        .select("run_id", start_ts.alias("started_local"))
        .withColumn("started_at", localize("started_local", zone))
        .withColumn(
            "started_utc_text", to_local_timestamp("started_at", "UTC").cast("string")
        )
    )


def hour_ending_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each booked slot's start from a date, hour ending (1-24), and quarter hour or minute.

    Runs with a non-numeric hour are filtered out.
    """
    hour = dates.clean_decimal_text("booked_hour")
    hour_start = dates.hour_ending_start(
        dates.parse_month_first_date("booked_date"), hour
    )
    slot_start = dates.timestamp_within_hour(
        "hour_start", "booked_interval", "booked_minute"
    )
    return (
        read_table(spark, data_dir, PING_RUNS)
        .filter(hour.isNotNull())
        .withColumn("hour_start", hour_start)
        .select("run_id", "hour_start", slot_start.alias("slot_start"))
    )


def serial_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each run's end time from a spreadsheet serial date to a local timestamp."""
    end_ts = dates.from_serial_days("ended_serial").alias("ended_local")
    return read_table(spark, data_dir, PING_RUNS).select("run_id", end_ts)


def flatten_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = ("interval", "size", "band", "modem", "firmware"),
    prefixed: bool = True,
) -> DataFrame:
    """Flatten each run's JSON settings into one column per key; empty ``keys`` selects all keys."""
    settings = read_table(spark, data_dir, PING_RUNS).select("run_id", "settings")
    return flatten_json(settings, "settings", keys or None, prefixed=prefixed).drop(
        "settings"
    )


def row_labels(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = ("site", "mobility", "traffic", "booked_interval", "note"),
    delimiter: str = ", ",
) -> DataFrame:
    """Build a chart label for each run by concatenating the non-null values of ``columns``."""
    runs = read_table(spark, data_dir, PING_RUNS)
    return runs.select("run_id", label(columns, delimiter).alias("label"))
