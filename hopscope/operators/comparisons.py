"""Attribute ping latency to test conditions, devices, sites or individual hops."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hopscope.operators.forms import METRICS, unpivot_metrics, select_round_trips
from hopscope.operators.labels import CONDITIONS, with_conditions, with_site
from hopscope.operators.quantiles import MEDIAN, Quantile, exact_median, exact_quantiles
from hopscope.operators.reports import to_ms_exprs
from hopscope.operators.skew import HotKeyDetector, prepare_lookup, join_summary
from hopscope.path import CORRECTED_HOPS, HOP_COLUMNS
from hopscope.session import materialize


def compare_conditions(segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize RTT and radio latency per test condition level, against the overall median RTT."""
    level_keys = ["factor", "factor_level"]

    def unpivot_conditions(df: DataFrame) -> DataFrame:
        enriched = with_conditions(df, runs).withColumn("overall", lit(""))
        return enriched.unpivot(df.columns, [*CONDITIONS, "overall"], *level_keys)

    values = unpivot_metrics(
        unpivot_conditions(segments), ["rtt", "radio"], level_keys, "metric"
    )
    quantiles = {"median": MEDIAN, "p95": Quantile(95)}
    stats = materialize(
        exact_quantiles(values, [*level_keys, "metric"], "value", quantiles, hot=True)
        .groupBy(*level_keys)
        .agg(
            expr("max(samples) filter (where metric = 'rtt') as samples"),
            expr("max(median) filter (where metric = 'rtt') as median_rtt"),
            expr("max(p95) filter (where metric = 'rtt') as p95_rtt"),
            expr("max(median) filter (where metric = 'radio') as median_radio"),
        )
    )
    overall_median = stats.filter("factor = 'overall'").select("median_rtt").scalar()
    run_counts = (
        unpivot_conditions(segments.select("run_id").distinct())
        .groupBy(*level_keys)
        .count()
    )
    return (
        stats.filter("factor != 'overall'")
        .withColumn("excess", col("median_rtt") - overall_median)
        .join(run_counts, level_keys)
        .selectExpr(
            *level_keys,
            "samples",
            "count as runs",
            *to_ms_exprs("median_rtt", "p95_rtt", "median_radio", "excess"),
        )
    )


def attribute_tail_latency(
    segments: DataFrame, runs: DataFrame, percentile: int
) -> DataFrame:
    """Attribute slow pings to the hop that most exceeds its median, aggregated by site and hop.

    A ping is slow if its RTT is at or above the given ``percentile`` for its site.
    """
    complete_pings = with_site(
        segments.dropna(subset=[*HOP_COLUMNS, "offset_ns"]), runs
    )
    values = unpivot_metrics(complete_pings, [*CORRECTED_HOPS, "rtt"], ["site"])
    quantiles = {"median": MEDIAN, "tail": Quantile(percentile, interpolate=False)}
    medians = (
        expr(f"max(if(hop = '{hop}', median, null)) usual_{hop}")
        for hop in CORRECTED_HOPS
    )
    baselines = (
        exact_quantiles(values, ["site", "hop"], "value", quantiles, hot=True)
        .groupBy("site")
        .agg(expr("max(tail) filter (where hop = 'rtt') as threshold_ns"), *medians)
    )
    excess_structs = ", ".join(
        f"struct({METRICS[hop]} - usual_{hop} as excess, {-index} as earliness, '{hop}' as hop)"
        for index, hop in enumerate(CORRECTED_HOPS)
    )
    return (
        join_summary(complete_pings, baselines, ["site"])
        .filter(f"{METRICS['rtt']} >= threshold_ns")
        .selectExpr("site", "threshold_ns", f"greatest({excess_structs}) as blamed")
        .groupBy("site", "blamed.hop", "threshold_ns")
        .agg(expr("count(*) as slow_pings"), expr("avg(blamed.excess) as mean_excess"))
        .selectExpr(
            "site", "hop", "threshold_ns", "slow_pings", *to_ms_exprs("mean_excess")
        )
    )


def fit_median_polish(archive: DataFrame, runs: DataFrame, sweeps: int) -> DataFrame:
    """Decompose RTT into device and site effects using Tukey's median polish.

    Each sweep sets each effect to the median residual after subtracting the other. The archive is
    scanned once; the sweeps run on pre-aggregated counts per device, site and RTT value.
    """
    if sweeps < 1:
        raise ValueError("median polish needs at least one sweep")
    counts = (
        with_site(select_round_trips(archive), runs)
        .groupBy("device_id", "site", "rtt_ns")
        .count()
    )
    counts = materialize(counts)
    overall_median = exact_median(
        counts, [], "rtt_ns", weight="count", hot=True
    ).first()["median"]
    centred = counts.withColumn("value", col("rtt_ns") - (overall_median or 0.0))
    hot_key_detectors = {
        key: HotKeyDetector(counts, [key]) for key in ("site", "device_id")
    }

    def fit_effects(
        df: DataFrame, key: str, other_effect: str, output_column: str
    ) -> DataFrame:
        medians = hot_key_detectors[key].route(
            df.selectExpr(key, "count", f"value - {other_effect} as rest"),
            lambda subset, hot: exact_median(
                subset, [key], "rest", weight="count", hot=hot
            ),
        )
        return prepare_lookup(
            medians.selectExpr(key, f"median as {output_column}"), reused=True
        )

    with_devices = centred.withColumn("device_effect_ns", lit(0.0))
    for _ in range(sweeps):
        site_effects = fit_effects(
            with_devices, "site", "device_effect_ns", "site_effect_ns"
        )
        with_sites = centred.join(site_effects, "site")
        device_effects = fit_effects(
            with_sites, "device_id", "site_effect_ns", "device_effect_ns"
        )
        with_devices = centred.join(device_effects, "device_id")

    device_sites = counts.groupBy("device_id", "site").agg(
        expr("sum(count) as samples")
    )
    return (
        device_sites.join(device_effects, "device_id")
        .join(site_effects, "site")
        .select("device_id", "site", "samples", "device_effect_ns", "site_effect_ns")
    )
