"""Dashboard panel queries over the stored hop history.

All stored rows are included. ``start`` and ``end`` limit a panel to the pings that began in that
range, both inclusive; the default is the whole history.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from hopscope import defaults
from hopscope.functions.times import nanoseconds
from hopscope.operators import reports
from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import unpivot_metrics, pair_directions
from hopscope.operators.labels import with_site
from hopscope.path import CORRECTED_RADIO_HOPS, HOPS
from hopscope.sources.readers import list_history_dates, read_history, read_table
from hopscope.sources.tables import PING_RUNS

__all__ = [
    "bucketed_medians",
    "bucketed_stats",
    "describe_hops",
    "equal_width_histogram",
    "hop_summary",
    "latency_histogram",
    "latest_stats",
    "paired_directions",
    "rtt_summary",
    "trailing_range_medians",
]

TRAILING_RANGES = MappingProxyType(
    {"5m": timedelta(minutes=5), "1h": timedelta(hours=1), "24h": timedelta(hours=24)}
)

TimeBound = datetime | None


def hop_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return the median and standard deviation of the three uplink and three downlink hops."""
    return reports.hop_summary(_read_history_range(spark, data_dir, start, end))


def rtt_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return the median round-trip time, the median server time and the measurement count."""
    return reports.rtt_summary(
        _read_history_range(spark, data_dir, start, end, as_archived=True)
    )


def trailing_range_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = defaults.AS_OF,
    ranges: Mapping[str, timedelta] = TRAILING_RANGES,
) -> DataFrame:
    """Return each hop's median over all trailing ``ranges`` (default 5m, 1h and 24h) at once."""
    return reports.trailing_medians(_read_history_range(spark, data_dir), as_of, ranges)


def bucketed_medians(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: timedelta = timedelta(hours=1),
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return each hop's raw and corrected median per time bucket, including empty buckets."""
    return reports.bucket_medians(
        _read_history_range(spark, data_dir), bucket, start, end
    )


def bucketed_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: timedelta = timedelta(minutes=5),
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return each hop's median, min, max, mean and standard deviation per time bucket."""
    return reports.bucket_stats(
        _read_history_range(spark, data_dir, start, end), bucket
    )


def latest_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    bucket: timedelta = timedelta(seconds=1),
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return the latest value of each bucketed statistic per hop, for the live dashboard tiles."""
    history = _read_history_range(spark, data_dir, start, end)
    return reports.latest_stats(history, bucket, list_history_dates(spark, data_dir))


def latency_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    width: timedelta = timedelta(microseconds=500),
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Build fixed-width histograms of both clock-corrected radio hops, including outliers."""
    hop_values = unpivot_metrics(
        _read_history_range(spark, data_dir, start, end), CORRECTED_RADIO_HOPS
    )
    return reports.fixed_width_histogram(hop_values, ["hop"], nanoseconds(width))


def equal_width_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = 10,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Build per-site histograms of each hop and the RTT, with equal-width bins from min to max."""
    history_with_site = with_site(
        _read_history_range(spark, data_dir, start, end),
        read_table(spark, data_dir, PING_RUNS),
    )
    metric_values = unpivot_metrics(
        history_with_site, ["rtt", *HOPS], ["site"], "metric"
    )
    return reports.equal_width_histogram(metric_values, ["site", "metric"], bins)


def describe_hops(
    spark: SparkSession,
    data_dir: str,
    *,
    rounded: bool = False,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return summary statistics for each hop and the RTT, to two decimals if ``rounded``."""
    stats = reports.describe_metrics(
        _read_history_range(spark, data_dir, start, end), ["rtt", *HOPS]
    )
    return reports.rounded(stats) if rounded else stats


def paired_directions(
    spark: SparkSession,
    data_dir: str,
    *,
    start: TimeBound = None,
    end: TimeBound = None,
) -> DataFrame:
    """Return the archived uplink and downlink rows of the pings that have both."""
    return pair_directions(
        _read_history_range(spark, data_dir, start, end, as_archived=True)
    )


def _read_history_range(
    spark: SparkSession,
    data_dir: str,
    start: TimeBound = None,
    end: TimeBound = None,
    **options,
) -> DataFrame:
    return filter_time_range(
        read_history(spark, data_dir, **options), "start_ns", start, end
    )
