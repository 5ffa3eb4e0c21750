"""Aggregate clock offset samples and use them to correct radio hop latencies.

A positive offset means the device's clock is behind. This increases the measured uplink latency
and decreases the downlink latency by the same amount.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lag, lead, sequence, struct

from hopscope.functions.numbers import floor_div
from hopscope.functions.times import NS_PER_US, US_PER_DAY, nanoseconds, to_ns, utc_date
from hopscope.operators.quantiles import exact_median
from hopscope.operators.skew import prepare_lookup, join_summary
from hopscope.session import materialize
from hopscope.sources.tables import CLOCK_OFFSETS

SAMPLE_KEY = CLOCK_OFFSETS.key
SAMPLE_VALUES = ("offset_ns", "offset2_ns", "error_ns")

# These columns sort samples with the same key from earliest to latest collected.
COLLECTION_ORDER = CLOCK_OFFSETS.newest_by

_RANGE_SLOT_NS = nanoseconds(timedelta(minutes=5))


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the most recently collected sample for each device, server and second."""
    latest = F.max(struct(*COLLECTION_ORDER, *SAMPLE_VALUES)).alias("latest")
    return samples.groupBy(*SAMPLE_KEY).agg(latest).select(*SAMPLE_KEY, "latest.*")


def median_offsets(offsets: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute each device's median ``offset_ns`` and its sample count, ``offset_samples``.

    ``weight`` names an optional column holding the number of samples each row represents.
    """
    medians = exact_median(offsets, ["device_id"], "offset_ns", weight=weight)
    return medians.selectExpr(
        "device_id", "samples as offset_samples", "median as offset_ns"
    )


def correct_by_median(pings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Correct each ping by its device's median offset, or by 0 if the device has no samples."""
    return correct_by_device(prepare_lookup(median_offsets(offsets)), pings)


def make_median_corrector(offsets: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a :func:`correct_by_median` equivalent that reuses its medians across batches."""
    return partial(
        correct_by_device, prepare_lookup(median_offsets(offsets), reused=True)
    )


def correct_by_device(medians: DataFrame, pings: DataFrame) -> DataFrame:
    """Correct pings with the output of :func:`median_offsets`, using 0 for unmatched devices."""
    return _apply_offsets(
        _fill_missing_offsets(pings.join(medians, "device_id", "left"))
    )


def correct_by_run(
    pings: DataFrame, offsets: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`correct_by_group`, grouping by ``run_id`` and ``extra_keys``."""
    return correct_by_group(pings, offsets, ["run_id", *extra_keys])


def correct_by_group(
    pings: DataFrame, offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Correct pings by the median offset sampled within their group's time range.

    Pings are grouped by ``keys`` and device; groups with no samples use an offset of 0. The range
    join is keyed on device and time slot, so groups from an always-on device aren't compared with
    that device's entire history.
    """
    group_keys = [*keys, "device_id"]
    pings = materialize(pings)
    slots = sequence(
        floor_div("from_ns", _RANGE_SLOT_NS), floor_div("to_ns", _RANGE_SLOT_NS)
    )
    ranges = (
        pings.groupBy(*group_keys)
        .agg(expr("min(start_ns) as from_ns"), expr("max(start_ns) as to_ns"))
        .withColumn("slot", explode(slots))
    )
    samples = _select_valid_samples(offsets).withColumn(
        "slot", floor_div("sample_ns", _RANGE_SLOT_NS)
    )
    matched = samples.join(ranges, ["device_id", "slot"]).filter(
        "sample_ns between from_ns and to_ns"
    )
    medians = exact_median(
        materialize(matched.select(*group_keys, "offset_ns")), group_keys, "offset_ns"
    )
    medians = medians.selectExpr(
        *group_keys, "samples as offset_samples", "median as offset_ns"
    )
    return _apply_offsets(
        _fill_missing_offsets(join_summary(pings, medians, group_keys, "left"))
    )


def correct_by_nearest(
    pings: DataFrame, offsets: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Correct each ping by its device's nearest sample within ``tolerance``; null if unmatched.

    Each sample is assigned the interval in which it is the nearest, with ties going to the earlier
    sample. A ping falls in at most one interval, so a join on device and time slot finds its
    sample without sorting or re-aggregating the pings.
    """
    tolerance_ns = nanoseconds(tolerance)
    slot = floor_div("sample_ns", tolerance_ns)
    window = Window.partitionBy("device_id", "slot").orderBy("sample_ns")
    intervals = (
        _select_valid_samples(offsets)
        .groupBy("device_id", "sample_ts", "sample_ns")
        .agg(expr("min(offset_ns) as offset_ns"))
        .withColumn("slot", explode(sequence(slot - 1, slot + 1)))
        .withColumns(
            {
                "since_ns": col("sample_ns") - lag("sample_ns").over(window),
                "until_ns": lead("sample_ns").over(window) - col("sample_ns"),
            }
        )
        .selectExpr(
            "device_id as sample_device_id",
            "slot",
            f"sample_ns - least((since_ns - 1) div 2, {tolerance_ns}) as from_ns",
            f"sample_ns + least(until_ns div 2, {tolerance_ns}) as to_ns",
            "sample_ts",
            "offset_ns",
        )
        .filter(
            f"to_ns >= slot * {tolerance_ns} and from_ns < (slot + 1) * {tolerance_ns}"
        )
    )
    in_interval = expr(
        "device_id = sample_device_id and start_ns between from_ns and to_ns"
    )
    in_slot = floor_div("start_ns", tolerance_ns) == col("slot")
    matched = pings.join(prepare_lookup(intervals), in_interval & in_slot, "left")
    return _apply_offsets(matched.select(*pings.columns, "sample_ts", "offset_ns"))


def daily_offsets(offsets: DataFrame) -> DataFrame:
    """Compute each device's median offset per UTC date.

    Gaps between a device's first and last dates are filled with zero samples and a null median.
    """
    group_keys = ["device_id", "sample_date"]
    dated_offsets = offsets.withColumn("sample_date", utc_date("ts"))
    next_date = "lead(sample_date) over (partition by device_id order by sample_date)"
    return (
        exact_median(dated_offsets, group_keys, "offset_ns")
        .selectExpr("*", f"nvl({next_date} - 1, sample_date) as through")
        .selectExpr(
            "*", "posexplode(sequence(sample_date, through)) as (days_later, day)"
        )
        .selectExpr(
            "device_id",
            "day as sample_date",
            "if(days_later = 0, samples, 0) as samples",
            f"if(days_later = 0, median / {NS_PER_US}, null) as median_offset_us",
        )
    )


def fit_drift(offsets: DataFrame) -> DataFrame:
    """Estimate each device's clock drift by least-squares regression of offset on time.

    The fit is null for devices with fewer than three distinct timestamps.

    A second pass fits the residuals of the first to avoid catastrophic cancellation. The error of
    a good fit would otherwise be the small difference between two very large sums of squares.
    """
    points = offsets.filter("offset_ns is not null").selectExpr(
        "device_id", "unix_micros(ts) as at_us", "offset_ns"
    )
    initial_fit = points.groupBy("device_id").agg(
        expr("min(at_us) as first_us"),
        expr("max(at_us) as last_us"),
        expr("min(offset_ns) as base_ns"),
        expr("nvl(regr_slope(offset_ns, at_us), 0) as rough_slope"),
    )
    residual_fit = (
        join_summary(points, initial_fit, ["device_id"])
        .selectExpr("*", "at_us - last_us as x")
        .selectExpr("*", "offset_ns - base_ns - rough_slope * x as y")
        .groupBy("device_id", "last_us", "base_ns", "rough_slope")
        .agg(
            expr("count(*) as samples"),
            expr("bool_or(at_us > first_us and at_us < last_us) as fits"),
            expr("regr_slope(y, x) as slope"),
            expr("regr_intercept(y, x) as intercept"),
            expr("var_pop(y) - regr_slope(y, x) * covar_pop(y, x) as mean_square"),
        )
    )
    return residual_fit.selectExpr(
        "device_id",
        "samples",
        "timestamp_micros(last_us) as last_ts",
        f"if(fits, (rough_slope + slope) * {US_PER_DAY}, null) as drift_ns_per_day",
        "if(fits, base_ns + intercept, null) as fitted_last_ns",
        "if(fits, sqrt(greatest(mean_square, 0)), null) as rmse_ns",
    )


def _select_valid_samples(offsets: DataFrame) -> DataFrame:
    return offsets.filter("offset_ns is not null").select(
        "device_id",
        col("ts").alias("sample_ts"),
        to_ns("ts").alias("sample_ns"),
        "offset_ns",
    )


def _fill_missing_offsets(pings: DataFrame) -> DataFrame:
    return pings.fillna(0, ["offset_samples", "offset_ns"])


def _apply_offsets(pings: DataFrame) -> DataFrame:
    return pings.selectExpr(
        "*",
        "ue_xran_ns - offset_ns as ue_xran_adjust_ns",
        "xran_ue_ns + offset_ns as xran_ue_adjust_ns",
    )
