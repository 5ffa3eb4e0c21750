"""Sigma clipping for an outlier-robust mean and standard deviation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hopscope.operators.quantiles import exact_median
from hopscope.operators.skew import join_summary, with_join_hint
from hopscope.session import materialize


def sigma_clip(
    df: DataFrame, keys: Sequence[str], sigmas: float, max_iterations: int
) -> DataFrame:
    """Iteratively drop each ``value`` over ``sigmas`` standard deviations from its group's mean.

    Returns one row per group with ``clips`` (the number of iterations that dropped values), the
    ``kept`` and ``dropped`` counts, and the ``mean`` and ``stddev`` of the retained values.

    The input is scanned once and aggregated to counts per value. A group's retained values always
    form an interval, so each iteration stores one row per group and skips converged groups.
    """
    keys = list(keys)
    counts = materialize(df.groupBy(*keys, "value").count())
    has_outlier = f"nvl(greatest(hi - mean, mean - lo) > {sigmas} * stddev, false)"
    medians = exact_median(counts, keys, "value", weight="count", hot=True)
    remaining = join_summary(counts, medians, keys)

    results = []
    for iteration in range(max_iterations + 1):
        stats = materialize(
            _moments(remaining, keys).withColumn("clips", lit(iteration))
        )
        unconverged = stats.filter(has_outlier)
        unconverged_count = unconverged.count() if iteration < max_iterations else 0
        if not unconverged_count:
            results.append(stats)
            break
        results.append(stats.filter(f"not {has_outlier}"))
        remaining = counts.join(
            with_join_hint(unconverged, unconverged_count), keys
        ).filter(f"value between lo and hi and abs(value - mean) <= {sigmas} * stddev")

    return reduce(DataFrame.unionByName, results).selectExpr(
        *keys, "clips", "kept", "samples - kept as dropped", "mean", "stddev"
    )


def _moments(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute weighted moments, centred on the group median to avoid catastrophic cancellation."""
    sums = counts.groupBy(*keys, "samples", "median").agg(
        expr("sum(count) as kept"),
        expr("min(value) as lo"),
        expr("max(value) as hi"),
        expr("sum(count * (value - median)) as total"),
        expr("sum(count * (value - median) * (value - median)) as squares"),
    )
    return sums.selectExpr(
        "*",
        "median + total / kept as mean",
        "sqrt(greatest(squares - total * total / kept, 0) / nullif(kept - 1, 0)) as stddev",
    )
