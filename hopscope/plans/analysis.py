"""Long-term analysis of the hop history, joined with run metadata."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hopscope.functions.times import nanoseconds, ns_to_timestamp, utc_date
from hopscope.operators import comparisons, models, sketches
from hopscope.operators.clipping import sigma_clip
from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import unpivot_metrics, select_round_trips
from hopscope.operators.labels import with_site
from hopscope.operators.level_shifts import segment_by_level
from hopscope.operators.quantiles import exact_median
from hopscope.operators.reports import to_ms_exprs
from hopscope.operators.upkeep import upsert
from hopscope.path import CORRECTED_NETWORK_HOPS, PING_KEY
from hopscope.session import materialize
from hopscope.sources.readers import read_history, read_table
from hopscope.sources.store import Store
from hopscope.sources.tables import DAILY_RTT, PING_RUNS

__all__ = [
    "approx_hop_percentiles",
    "clipped_hop_baseline",
    "device_site_effects",
    "factor_comparison",
    "latency_regimes",
    "monthly_rtt_rollup",
    "rtt_level_shifts",
    "tail_attribution",
    "uplink_radio_model",
]


def factor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare latency across test conditions: site, mobility and background traffic."""
    history, runs = _read_inputs(spark, data_dir)
    return comparisons.compare_conditions(
        history.filter("measurement = 'segments'"), runs
    )


def tail_attribution(
    spark: SparkSession, data_dir: str, *, percentile: int = 99
) -> DataFrame:
    """Attribute each site's tail latency to individual hops."""
    return comparisons.attribute_tail_latency(
        *_read_inputs(spark, data_dir), percentile
    )


def device_site_effects(
    spark: SparkSession, data_dir: str, *, sweeps: int = 5
) -> DataFrame:
    """Decompose round-trip time into device and site effects using median polish."""
    return comparisons.fit_median_polish(*_read_inputs(spark, data_dir), sweeps)


def clipped_hop_baseline(
    spark: SparkSession, data_dir: str, *, sigmas: float = 3.0, passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation per site and hop.

    Clipping keeps outliers from stalls and bad clocks from distorting the baseline.
    """
    hop_values = unpivot_metrics(
        with_site(*_read_inputs(spark, data_dir)), CORRECTED_NETWORK_HOPS, ["site"]
    )
    clipped_stats = sigma_clip(hop_values, ["site", "hop"], sigmas, passes)
    return clipped_stats.selectExpr(
        "site",
        "hop",
        "clips as rounds",
        "kept",
        "dropped",
        *to_ms_exprs("mean", "stddev"),
    )


def rtt_level_shifts(
    spark: SparkSession,
    data_dir: str,
    *,
    min_days: int = 7,
    min_shift: timedelta = timedelta(milliseconds=2),
) -> DataFrame:
    """Split each site's history into periods at the change points of its daily median RTT."""
    history, runs = _read_inputs(spark, data_dir)
    day = utc_date(ns_to_timestamp("start_ns"))
    round_trips = with_site(select_round_trips(history), runs).withColumn("day", day)
    daily_medians = exact_median(round_trips, ["site", "day"], "rtt_ns").selectExpr(
        "site", "day", "median value"
    )
    periods = segment_by_level(daily_medians, "site", min_days, nanoseconds(min_shift))
    return periods.selectExpr(
        "site", "first_date", "last_date", "points", *to_ms_exprs("level")
    )


def approx_hop_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles per site and hop in one pass over the history."""
    quantiles = {"p50_ns": 0.5, "p90_ns": 0.9, "p99_ns": 0.99, "p999_ns": 0.999}
    history_with_site = with_site(*_read_inputs(spark, data_dir))
    return sketches.estimate_percentiles(
        history_with_site, "site", CORRECTED_NETWORK_HOPS, quantiles
    )


def monthly_rtt_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store compact daily latency summaries, and merge them into monthly percentiles per device.

    Summaries are kept after their source rows expire: a summary is only replaced by one that
    covers at least as many pings.
    """
    summary_table = Store(spark, store_dir).table(DAILY_RTT)
    daily_summaries = sketches.daily_rtt_summaries(
        select_round_trips(read_history(spark, data_dir))
    )
    month_ts = expr("timestamp_seconds(unix_date(trunc(day, 'month')) * 86400L)")
    upsert(summary_table, daily_summaries.withColumn("month_ts", month_ts))
    return sketches.monthly_rtt_percentiles(summary_table.read(), (50, 95, 99))


def uplink_radio_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = datetime(2024, 8, 1, tzinfo=UTC),
    model_dir: str | None = None,
) -> DataFrame:
    """Train a model to predict the uplink radio hop from features a device measures without probes.

    Pings before ``train_until`` form the training set. The rest are returned with their actual
    and predicted hop latency. The model is saved to ``model_dir`` if given.
    """
    examples = materialize(models.build_uplink_examples(*_read_inputs(spark, data_dir)))
    model = models.train_uplink_model(
        filter_time_range(examples, "start_ns", end=train_until, include_end=False)
    )
    if model and model_dir:
        model.save(model_dir)
    predictions = models.predict_uplink(
        filter_time_range(examples, "start_ns", train_until), model
    )
    return predictions.select(
        *PING_KEY, "start_ns", "rtt_ms", "actual_ms", "predicted_ms"
    )


def latency_regimes(
    spark: SparkSession, data_dir: str, *, regimes: int = 4
) -> DataFrame:
    """Cluster runs into typical latency profiles by their radio, core and backhaul times."""
    profiles = models.build_run_profiles(read_history(spark, data_dir))
    return models.with_regime(profiles, regimes)


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_history(spark, data_dir), read_table(spark, data_dir, PING_RUNS)
