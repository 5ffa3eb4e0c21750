"""Single-pass estimates with known error, computed from mergeable sketches of bounded size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    percentile_approx,
    struct,
    xxhash64,
)

from hopscope.functions.numbers import log_bin, log_bin_midpoint
from hopscope.functions.times import ns_to_timestamp, utc_date
from hopscope.operators.forms import METRICS
from hopscope.operators.quantiles import Quantile, exact_quantiles
from hopscope.path import PING_KEY

# Gives a rank error of 0.005%.
_PERCENTILE_ACCURACY = 20_000

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A bin's midpoint is within 0.8% of every value in the bin.
_DAILY_RESOLUTION = 64


def estimate_percentiles(
    segments: DataFrame, key: str, hops: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``samples`` count and approximate quantiles per ``key`` and hop.

    Hops are unpivoted only after aggregation, which keeps the number of groups per task low.
    """

    def summarize_hop(hop: str) -> Column:
        value = expr(METRICS[hop])
        estimates = percentile_approx(
            value, list(quantiles.values()), _PERCENTILE_ACCURACY
        )
        return struct(
            count(value).alias("samples"), estimates.alias("estimates")
        ).alias(hop)

    quantile_exprs = (
        f"summary.estimates[{index}] as {name}" for index, name in enumerate(quantiles)
    )
    return (
        segments.groupBy(key)
        .agg(*map(summarize_hop, hops))
        .unpivot(key, list(hops), "hop", "summary")
        .selectExpr(key, "hop", "summary.samples", *quantile_exprs)
        .filter("samples > 0")
    )


def estimate_daily_counts(sightings: DataFrame) -> DataFrame:
    """Count sightings exactly and estimate distinct pings and devices, per probe and UTC date."""
    sketch_inputs = {"pings": xxhash64(*PING_KEY), "devices": col("device_id")}
    return sightings.groupBy(
        "probe", utc_date(ns_to_timestamp("epoch_ns")).alias("event_date")
    ).agg(
        expr("count(*) as sightings"),
        *(
            hll_sketch_estimate(hll_sketch_agg(column, _REGISTER_BITS)).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )


def daily_rtt_summaries(round_trips: DataFrame) -> DataFrame:
    """Compute the count, min, max and log-scale histogram of ``rtt_ns`` per device and UTC ``day``.

    A histogram always has fewer than 6,000 ``bins``, and typically about 100.
    """
    day = utc_date(ns_to_timestamp("start_ns")).alias("day")
    bin_stats = round_trips.groupBy(
        "device_id", day, log_bin("rtt_ns", _DAILY_RESOLUTION).alias("bin")
    ).agg(
        expr("count(*) as held"),
        expr("min(rtt_ns) as min_ns"),
        expr("max(rtt_ns) as max_ns"),
    )
    return bin_stats.groupBy("device_id", "day").agg(
        expr("sum(held) as samples"),
        expr("min(min_ns) as min_ns"),
        expr("max(max_ns) as max_ns"),
        expr("map_from_entries(sort_array(collect_list(struct(bin, held)))) as bins"),
    )


def monthly_rtt_percentiles(
    daily_summaries: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Roll up :func:`daily_rtt_summaries` by month, with percentiles accurate to within 1%."""
    group_keys = ["device_id", "month_start"]
    bins = daily_summaries.selectExpr(
        "*",
        "trunc(day, 'month') as month_start",
        "posexplode(bins) as (place, bin, held)",
    )
    quantiles = {
        f"p{percent}_ns": Quantile(percent, interpolate=False) for percent in percents
    }
    extra_aggregates = [
        expr("count_if(place = 0) as active_days"),
        expr("min(min_ns) as min_ns"),
        expr("max(max_ns) as max_ns"),
    ]
    monthly_stats = exact_quantiles(
        bins,
        group_keys,
        "bin",
        quantiles,
        also=extra_aggregates,
        weight="held",
        hot=False,
    )
    estimates = (
        least(
            greatest(log_bin_midpoint(name, _DAILY_RESOLUTION), "min_ns"), "max_ns"
        ).alias(name)
        for name in quantiles
    )
    return monthly_stats.select(
        *group_keys, "active_days", "samples", "min_ns", "max_ns", *estimates
    )
