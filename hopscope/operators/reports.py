"""Dashboard metrics computed from the stored segments of either table.

All medians and quartiles are exact. Negative hop latencies are kept, as they reveal clock problems.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bround,
    col,
    collect_set,
    desc,
    explode,
    lit,
    when,
)

from hopscope.functions.numbers import floor_to
from hopscope.functions.times import (
    NS_PER_MS,
    bucket_start,
    midnight,
    ns_to_datetime,
    nanoseconds,
    ns_to_timestamp,
    to_ns,
)
from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import unpivot_metrics, select_round_trips
from hopscope.operators.ordering import top_n_per_group
from hopscope.operators.quantiles import Quantile, exact_median, exact_quantiles
from hopscope.operators.skew import (
    prepare_lookup,
    join_summary,
    apply_with_skew_handling,
)
from hopscope.path import (
    CORRECTED_HOPS,
    CORRECTED_NETWORK_HOPS,
    CORRECTED_RADIO_HOPS,
    HOP_COLUMNS,
    NETWORK_HOPS,
    SERVER_HOP,
    UPLINK_HOPS,
)
from hopscope.session import materialize

_DIRECTION = (
    f"if(replace(hop, '_adjust') in {UPLINK_HOPS}, 'uplink', 'downlink') as direction"
)
_MOMENTS = {"min": "min", "max": "max", "mean": "avg", "stddev": "stddev_samp"}


def to_ms_exprs(*columns: str) -> list[str]:
    """Return SQL expressions that convert each nanosecond column to ``<name>_ms``."""
    return [f"{name} / {NS_PER_MS} as {name}_ms" for name in columns]


def hop_medians(segments: DataFrame) -> DataFrame:
    """Compute the median of each corrected hop and of the RTT. Evaluates ``segments`` only once."""
    hops = (*CORRECTED_HOPS, "rtt")
    segments = materialize(
        segments.select("start_ns", "end_ns", *HOP_COLUMNS, "offset_ns")
    )
    medians = exact_median(unpivot_metrics(segments, hops), ["hop"], "value", hot=True)
    return _reindex_by_labels(medians, hop=hops).selectExpr(
        "hop", "samples as pings", *to_ms_exprs("median")
    )


def hop_summary(segments: DataFrame) -> DataFrame:
    """Compute the median and standard deviation of each of the six corrected network hops."""
    long_df = unpivot_metrics(segments, CORRECTED_NETWORK_HOPS)
    stats = exact_median(
        long_df, ["hop"], "value", also=_moment_aggregates("stddev"), hot=True
    )
    return _reindex_by_labels(stats, hop=CORRECTED_NETWORK_HOPS).selectExpr(
        "hop", _DIRECTION, "samples", *to_ms_exprs("median", "stddev")
    )


def rtt_summary(archive: DataFrame) -> DataFrame:
    """Compute the ping count, median RTT and median server time for each stored format."""
    long_df = unpivot_metrics(
        select_round_trips(archive), ["rtt", "cloudlet_proc"], ["measurement"]
    )
    medians = exact_median(long_df, ["measurement", "hop"], "value", hot=True)
    stats = medians.groupBy("measurement").agg(
        F.expr("max(samples) filter (where hop = 'rtt') as samples"),
        F.expr("max(median) filter (where hop = 'rtt') as median_rtt"),
        F.expr("max(median) filter (where hop = 'cloudlet_proc') as median_proc"),
    )
    return _reindex_by_labels(stats, measurement=("segments", "downlink")).selectExpr(
        "measurement",
        "samples as measurements",
        *to_ms_exprs("median_rtt", "median_proc"),
    )


def trailing_medians(
    segments: DataFrame, as_of: datetime, ranges: Mapping[str, timedelta]
) -> DataFrame:
    """Compute the median of each corrected network hop per named time range ending at ``as_of``."""
    recent_segments = filter_time_range(
        segments, "start_ns", as_of - max(ranges.values()), as_of
    )
    range_labels = (
        when(col("start_ns") >= nanoseconds(as_of) - nanoseconds(duration), name)
        for name, duration in ranges.items()
    )
    labeled_segments = recent_segments.withColumn(
        "time_range", explode(array(*range_labels))
    )
    long_df = unpivot_metrics(
        labeled_segments.filter("time_range is not null"),
        CORRECTED_NETWORK_HOPS,
        ["time_range"],
    )
    medians = exact_median(long_df, ["time_range", "hop"], "value", hot=True)
    return _reindex_by_labels(
        medians, time_range=list(ranges), hop=CORRECTED_NETWORK_HOPS
    ).selectExpr("time_range", "hop", "samples", *to_ms_exprs("median"))


def bucket_medians(
    segments: DataFrame,
    bucket_size: timedelta,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute the median of each raw and corrected network hop per time bucket.

    Empty buckets are included. ``start`` and ``end`` default to the earliest and latest row times.
    """
    segments = filter_time_range(segments, "start_ns", start, end)
    data_bounds = (
        None
        if start and end
        else segments.selectExpr("min(start_ns)", "max(start_ns)").first()
    )
    first_ns = nanoseconds(start) if start else data_bounds[0]
    last_ns = nanoseconds(end) if end else data_bounds[1]
    hops = (*NETWORK_HOPS, *CORRECTED_RADIO_HOPS)
    buckets = _generate_buckets(
        segments.sparkSession, first_ns, last_ns, nanoseconds(bucket_size)
    )
    return _fill_gaps(
        _aggregate_by_bucket(segments, hops, bucket_size), buckets, hop=hops
    ).selectExpr("bucket", "hop", "samples", *to_ms_exprs("median"))


def bucket_stats(
    segments: DataFrame, bucket_size: timedelta, hops: Sequence[str] = NETWORK_HOPS
) -> DataFrame:
    """Compute each hop's median, min, max, mean and standard deviation per non-empty time bucket."""
    return _aggregate_by_bucket(segments, hops, bucket_size, *_MOMENTS).selectExpr(
        "bucket", "hop", _DIRECTION, "samples", *to_ms_exprs("median", *_MOMENTS)
    )


def bucket_updates(
    pings: DataFrame, new_pings: DataFrame, bucket_size: timedelta
) -> DataFrame:
    """Compute :func:`bucket_stats` as of each ``poll_ts`` at which a bucket received ``new_pings``.

    ``pings`` must contain all pings in the affected buckets, including the new ones. A ping counts
    in every update of its bucket from its own poll onward, so cost grows with the polls per bucket.
    """
    bucket = bucket_start("start_ns", bucket_size).alias("bucket")
    refreshes = new_pings.groupBy(bucket).agg(collect_set("poll_ts").alias("refreshes"))
    pings_by_refresh = join_summary(
        pings.select("*", bucket), refreshes, ["bucket"]
    ).withColumn(
        "refresh_ts",
        explode(F.expr("filter(refreshes, refresh -> refresh >= poll_ts)")),
    )
    age_ns = to_ns("refresh_ts") - to_ns("bucket")
    return (
        _aggregate_by_group(
            pings_by_refresh, ["refresh_ts", "bucket"], NETWORK_HOPS, *_MOMENTS
        )
        .withColumn("in_progress", age_ns < nanoseconds(bucket_size))
        .selectExpr(
            "refresh_ts",
            "bucket",
            "hop",
            "in_progress",
            "samples",
            *to_ms_exprs("median", *_MOMENTS),
        )
    )


def get_latest_updates(
    updates: DataFrame, start: datetime, end: datetime, as_of: datetime | None = None
) -> DataFrame:
    """Return the latest :func:`bucket_updates` up to ``as_of`` for buckets starting in the range."""
    visible_updates = filter_time_range(
        filter_time_range(updates, "bucket", start, end),
        "refresh_ts",
        end=as_of,
        prune=False,
    )
    return top_n_per_group(
        visible_updates, ["bucket", "hop"], [desc("refresh_ts")], 1, "age"
    ).drop("age")


def directional_stats(df: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Like :func:`bucket_stats`, but per direction and metric for uplink and downlink rows.

    Server time and RTT are reported under the downlink.
    """
    group_keys = ["direction", "metric", "bucket"]
    metrics = {name: f"{name}_ns" for name in (*UPLINK_HOPS, "ue_xran_adjust")}
    metrics |= {
        name: f"if(direction = 'downlink', {name}_ns, null)"
        for name in (SERVER_HOP, "rtt")
    }

    def compute_stats(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        cast_exprs = (f"double({expr}) as {name}" for name, expr in metrics.items())
        wide_df = subset_df.selectExpr("direction", "bucket", *cast_exprs)
        long_df = wide_df.unpivot(
            ["direction", "bucket"], list(metrics), "metric", "value"
        )
        return exact_median(
            long_df, group_keys, "value", also=_moment_aggregates(*_MOMENTS), hot=is_hot
        )

    bucketed_df = df.withColumn("bucket", bucket_start("start_ns", bucket_size))
    stats = apply_with_skew_handling(bucketed_df, ["bucket"], compute_stats)
    return stats.selectExpr(*group_keys, "samples", *to_ms_exprs("median", *_MOMENTS))


def latest_stats(
    segments: DataFrame, bucket_size: timedelta, partition_dates: Sequence[date] = ()
) -> DataFrame:
    """Return the latest non-null value of each :func:`bucket_stats` statistic, per hop.

    Statistics are computed only for each hop's latest non-empty bucket and its latest bucket with
    at least two samples. Given ascending ``partition_dates``, the search starts at the newest
    partition and extends further back only while one of those buckets is missing.
    """
    latest_bucket_exprs = [
        f"max(bucket_ns) filter (where {hop} >= {min_samples})"
        for hop in NETWORK_HOPS
        for min_samples in (1, 2)
    ]
    bucket_size_ns = nanoseconds(bucket_size)
    lookback_dates = (
        partition_dates[-(8**exponent)]
        for exponent in range(5)
        if 8**exponent < len(partition_dates)
    )
    scan_starts = [
        ns_to_datetime(
            nanoseconds(midnight(day, "UTC")) // bucket_size_ns * bucket_size_ns
        )
        for day in lookback_dates
    ]
    for start in (*scan_starts, None):
        scanned_segments = filter_time_range(segments, "start_ns", start)
        counts = scanned_segments.groupBy(
            floor_to("start_ns", bucket_size_ns).alias("bucket_ns")
        ).agg(*(F.expr(f"count({hop}_ns) as {hop}") for hop in NETWORK_HOPS))
        if None not in (
            target_buckets := set(counts.selectExpr(*latest_bucket_exprs).first())
        ):
            break
    target_buckets -= {None}
    recent_segments = filter_time_range(
        segments, "start_ns", ns_to_datetime(min(target_buckets, default=0))
    )
    recent_segments = materialize(
        recent_segments.filter(
            floor_to("start_ns", bucket_size_ns).isin(target_buckets)
        )
    )
    non_null_cols = ("median_ms", "min_ms", "max_ms", "mean_ms")
    return (
        bucket_stats(recent_segments, bucket_size)
        .groupBy("hop", "direction")
        .agg(
            F.expr("max(bucket) as bucket"),
            *(F.expr(f"max_by({name}, bucket) as {name}") for name in non_null_cols),
            F.expr("max_by(stddev_ms, bucket) filter (where samples > 1) as stddev_ms"),
            F.expr("max(bucket) filter (where samples > 1) as stddev_bucket"),
        )
    )


def fixed_width_histogram(
    df: DataFrame, keys: Sequence[str], width_ns: int
) -> DataFrame:
    """Build a histogram of ``value`` per group, with bins starting at multiples of ``width_ns``."""
    bin_start = floor_to("value", width_ns).cast("bigint").alias("bin_start_ns")
    return df.groupBy(*keys, bin_start).agg(F.expr("count(*) as samples"))


def equal_width_histogram(df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Build an equal-width histogram of the integer ``value`` from each group's min to its max.

    Empty bins are included. A group whose values are all equal has a single bin.
    """
    keys = list(keys)
    # Compute the lower edge of each bin once per group, using exact arithmetic.
    edges = ", ".join(
        f"min(value) + ((cast(max(value) as decimal(20)) - min(value)) * {n} + {bins - 1})"
        f" div {bins}"
        for n in range(bins)
    )
    group_bounds = df.groupBy(*keys).agg(
        F.expr("min(value) as lo"),
        F.expr("max(value) as hi"),
        F.expr(f"array({edges}) as edges"),
    )
    count_exprs = ", ".join(f"count_if(value >= edges[{n}])" for n in range(bins))
    cumulative_counts = (
        df.join(prepare_lookup(group_bounds), keys)
        .groupBy(*keys, "lo", "hi")
        .agg(F.expr(f"array({count_exprs}, 0) as at_least"))
    )
    return cumulative_counts.selectExpr(
        "*", f"explode(sequence(1, if(lo = hi, 1, {bins}))) bin"
    ).selectExpr(
        *keys,
        "bin",
        f"lo + (bin - 1) * double(hi - lo) / {bins} as lower_ns",
        f"lo + bin * double(hi - lo) / {bins} as upper_ns",
        "at_least[bin - 1] - if(lo = hi, 0, at_least[bin]) as samples",
    )


def describe_metrics(segments: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute the count, mean, standard deviation, quartiles, min and max of each metric."""
    quartiles = {f"p{percent}": Quantile(percent) for percent in (25, 50, 75)}
    long_df = unpivot_metrics(segments, metrics, name="metric")
    stats = exact_quantiles(
        long_df,
        ["metric"],
        "value",
        quartiles,
        also=_moment_aggregates(*_MOMENTS),
        hot=True,
    )
    return _reindex_by_labels(stats, metric=metrics).selectExpr(
        "metric", "samples", *to_ms_exprs("mean", "stddev", "min", *quartiles, "max")
    )


def rounded(report: DataFrame, decimals: int = 2) -> DataFrame:
    """Round a report's double columns for display, using half-even rounding."""
    double_cols = (name for name, dtype in report.dtypes if dtype == "double")
    return report.withColumns({name: bround(name, decimals) for name in double_cols})


def _moment_aggregates(*names: str) -> list[Column]:
    return [F.expr(f"{_MOMENTS[name]}(value) as {name}") for name in names]


def _aggregate_by_bucket(
    segments: DataFrame, hops: Sequence[str], bucket_size: timedelta, *moments: str
) -> DataFrame:
    bucketed_df = segments.withColumn("bucket", bucket_start("start_ns", bucket_size))
    return _aggregate_by_group(bucketed_df, ["bucket"], hops, *moments)


def _aggregate_by_group(
    segments: DataFrame, keys: Sequence[str], hops: Sequence[str], *moments: str
) -> DataFrame:
    def compute_stats(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        long_df = unpivot_metrics(subset_df, hops, keys)
        return exact_median(
            long_df,
            [*keys, "hop"],
            "value",
            also=_moment_aggregates(*moments),
            hot=is_hot,
        )

    return apply_with_skew_handling(segments, keys, compute_stats)


def _generate_buckets(
    spark: SparkSession, first_ns: int | None, last_ns: int | None, bucket_size_ns: int
) -> DataFrame:
    if first_ns is None or last_ns is None:
        bucket_ids = spark.range(0)
    else:
        bucket_ids = spark.range(
            first_ns // bucket_size_ns, last_ns // bucket_size_ns + 1
        )
    return bucket_ids.select(
        ns_to_timestamp(col("id") * bucket_size_ns).alias("bucket")
    )


def _fill_gaps(
    stats: DataFrame, expected_keys: DataFrame, **labels: Sequence[str]
) -> DataFrame:
    """Return ``stats`` with a row for every expected key and label, with 0 samples if missing."""
    for name, values in labels.items():
        expected_keys = expected_keys.withColumn(name, explode(lit(list(values))))
    return expected_keys.join(stats, expected_keys.columns, "left").fillna(
        0, ["samples"]
    )


def _reindex_by_labels(stats: DataFrame, **labels: Sequence[str]) -> DataFrame:
    """Return ``stats`` with exactly one row per label combination, in the given order."""
    single_row_df = stats.sparkSession.range(1, numPartitions=1).drop("id")
    sort_keys = (
        array_position(lit(list(values)), col(name)) for name, values in labels.items()
    )
    return _fill_gaps(stats, single_row_df, **labels).orderBy(*sort_keys)
