"""Jobs that add human-readable local time columns and filter by calendar period."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, translate, unix_micros

from hopscope import defaults
from hopscope.functions.times import (
    local_date,
    format_local_timestamp,
    ns_to_timestamp,
    truncate,
    utc_offset_minutes,
    to_local_timestamp,
)
from hopscope.operators.filters import filter_calendar_period
from hopscope.path import PING_KEY
from hopscope.sources.readers import read_history, read_table
from hopscope.sources.tables import ICMP_OBSERVATIONS

__all__ = ["calendar_columns", "calendar_filter", "local_time_columns"]


def local_time_columns(
    spark: SparkSession, data_dir: str, *, zone: str = defaults.TIMEZONE
) -> DataFrame:
    """Add readable UTC and local times to every sighting.

    Local times repeat when daylight saving time ends; ``utc_offset_minutes`` disambiguates them.
    """
    return (
        read_table(spark, data_dir, ICMP_OBSERVATIONS)
        .withColumn("ts", ns_to_timestamp("epoch_ns"))
        .withColumn("htime", format_local_timestamp("ts", zone))
        .select(
            *(*PING_KEY, "probe", "epoch_ns"),
            unix_micros("ts").alias("time_us"),
            *("ts", "htime"),
            translate("htime", " :.", "---").alias("dashed"),
            utc_offset_minutes("ts", zone).alias("utc_offset_minutes"),
            truncate("ingest_ts", timedelta(seconds=1)).alias("arrived_second"),
        )
    )


def calendar_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = defaults.TIMEZONE,
    quarter_shift: int = -3,
) -> DataFrame:
    """Add local hour, month, quarter and year to archived pings, plus a comparison quarter."""
    archive = read_history(spark, data_dir)
    shifted_date_expr = f"add_months(started, {3 * quarter_shift})"
    return archive.withColumn(
        "started", to_local_timestamp(ns_to_timestamp("start_ns"), zone)
    ).selectExpr(
        *PING_KEY,
        "start_ns",
        *(
            f"{part}(started) as local_{part}"
            for part in ("hour", "month", "quarter", "year")
        ),
        *(
            f"{part}({shifted_date_expr}) as shifted_{part}"
            for part in ("quarter", "year")
        ),
    )


def calendar_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = ("2024-11-03", "2024-03"),
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Filter archived pings by local calendar periods, each given as ``year-month[-day]``."""
    archive = read_history(spark, data_dir)

    def select_period(year: int, month: int, day: int | None = None) -> DataFrame:
        return filter_calendar_period(
            archive, "start_ns", zone, year, month, day
        ).select(
            lit("day" if day else "month").alias("selection"),
            *(*PING_KEY, "measurement", "start_ns"),
            local_date(ns_to_timestamp("start_ns"), zone).alias("local_date"),
            expr("end_ns - start_ns as rtt_ns"),
        )

    selections = (select_period(*map(int, period.split("-"))) for period in periods)
    return reduce(DataFrame.unionByName, selections)
