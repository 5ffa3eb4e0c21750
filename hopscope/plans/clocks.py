"""Jobs that ingest and analyze device clock offsets.

Logs come from the ``clock_logs`` table or from a ``log_dir`` of text files.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hopscope import defaults
from hopscope.operators.clock import (
    SAMPLE_KEY,
    SAMPLE_VALUES,
    daily_offsets,
    fit_drift,
    get_latest_samples,
    median_offsets,
)
from hopscope.operators.filters import filter_time_range
from hopscope.operators.upkeep import upsert
from hopscope.session import materialize
from hopscope.sources.logs import parse_chrony, parse_clock_logs, parse_w32tm
from hopscope.sources.readers import read_files, read_table, get_or_seed_table
from hopscope.sources.store import Store
from hopscope.sources.tables import CLOCK_LOGS, CLOCK_OFFSETS

__all__ = [
    "chrony_log_ingest",
    "clock_drift_fit",
    "median_offset",
    "offset_trend",
    "offset_upsert",
    "w32tm_log_ingest",
]


def chrony_log_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest Linux clock logs, keeping the latest offset per device, server and second."""
    logs = read_files(spark, data_dir, CLOCK_LOGS, log_dir, assumed={"ostype": "LINUX"})
    samples = parse_chrony(logs)
    offsets = _upsert_samples(Store(spark, store_dir), samples).filter(
        "ostype = 'LINUX'"
    )
    return offsets.select("device_id", "ntpserver", "ts", *SAMPLE_VALUES)


def w32tm_log_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Ingest Windows clock logs, keeping the latest offset per device, server and second."""
    column_defaults = {"ostype": "WINDOWS"}
    logs = read_files(
        spark, data_dir, CLOCK_LOGS, log_dir, zone=zone, assumed=column_defaults
    )
    samples = parse_w32tm(logs, zone)
    offsets = _upsert_samples(Store(spark, store_dir), samples).filter(
        "ostype = 'WINDOWS'"
    )
    return offsets.select("device_id", "ntpserver", "ts", "offset_ns")


def offset_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Upsert the samples from both log formats into the stored offsets.

    Returns the full table after the upsert, with each sample marked ``inserted``, ``updated`` or
    ``kept``. A store without offsets is first seeded from ``data_dir``.
    """
    offsets_table = get_or_seed_table(Store(spark, store_dir), data_dir, CLOCK_OFFSETS)
    logs = read_files(spark, data_dir, CLOCK_LOGS, log_dir, zone=zone)
    samples = materialize(get_latest_samples(parse_clock_logs(logs, zone)))
    existing_keys = offsets_table.read().selectExpr(*SAMPLE_KEY, "true as was_stored")
    outcomes = materialize(
        samples.join(existing_keys, list(SAMPLE_KEY), "left").selectExpr(
            *SAMPLE_KEY, "if(was_stored, 'updated', 'inserted') as outcome"
        )
    )
    upsert(offsets_table, samples)
    return (
        offsets_table.read()
        .join(outcomes, list(SAMPLE_KEY), "left")
        .select(*SAMPLE_KEY, *SAMPLE_VALUES, expr("nvl(outcome, 'kept') as outcome"))
    )


def median_offset(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return each device's clock correction: its median offset, optionally within a time range."""
    return median_offsets(
        filter_time_range(read_table(spark, data_dir, CLOCK_OFFSETS), "ts", start, end)
    )


def offset_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's daily median clock offset, including days without samples."""
    return daily_offsets(read_table(spark, data_dir, CLOCK_OFFSETS))


def clock_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each device's clock drift, so that offsets can be estimated where samples are missing."""
    return fit_drift(read_table(spark, data_dir, CLOCK_OFFSETS))


def _upsert_samples(store: Store, samples: DataFrame) -> DataFrame:
    offsets_table = store.table(CLOCK_OFFSETS)
    upsert(offsets_table, samples)
    return offsets_table.read()
