"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all distinct values of a group in one task's memory.
This module ranks small groups with a window and large ones in two passes: a histogram locates the
few narrow bins that contain the target ranks, and only the values in those bins are sorted. A bin
that is still too large for one task is subdivided first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from hopscope.functions.numbers import log_bin
from hopscope.operators.skew import (
    apply_with_skew_handling,
    fits_one_task,
    join_lookup,
    with_join_hint,
)
from hopscope.session import materialize

# Bins have a relative width of 0.1%, so every group has fewer than 100,000 bins.
_BIN_RESOLUTION = 1024


@dataclass(frozen=True)
class Quantile:
    """A percentile, computed by linear interpolation or the nearest-rank method."""

    percent: int
    interpolate: bool = True

    def ranks(self) -> tuple[str, ...]:
        """Return SQL for the 1-based ranks, among ``_samples`` values, that this quantile needs."""
        if not self.interpolate:
            return (f"greatest(({self.percent} * _samples + 99) div 100, 1)",)
        position = f"{self.percent} * (_samples - 1)"
        return f"({position}) div 100 + 1", f"({position} + 99) div 100 + 1"

    def aggregate(self, value_col: str) -> str:
        """Return the quantile's SQL aggregate, given each value's cumulative count in ``_rank``."""
        value_exprs = [
            f"min({value_col}) filter (where _rank >= {rank})" for rank in self.ranks()
        ]
        if not self.interpolate:
            return value_exprs[0]
        low, high = (f"double({expr})" for expr in value_exprs)
        return f"{low} + ({high} - {low}) * ({self.percent} * (max(_samples) - 1) % 100 / 100)"


MEDIAN = Quantile(50)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Quantile],
    *,
    also: Sequence[Column] = (),
    weight: str | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Return the keys, ``samples`` and ``quantiles`` of each group with a non-null ``value_col``.

    ``also`` adds regular aggregates over the same rows. ``weight`` names a column of frequency
    weights. By default, group sizes are measured to choose a plan. Pass ``hot=True`` to skip this
    when all groups grow with the table, such as when grouping by hop.
    """
    df = df.filter(f"{value_col} is not null").selectExpr(
        "*", f"bigint({weight or 1}) as _weight"
    )
    agg_exprs = [F.expr("max(_samples) as samples")]
    agg_exprs += [
        F.expr(f"{quantile.aggregate(value_col)} as {name}")
        for name, quantile in quantiles.items()
    ]

    def compute_quantiles(subset_df: DataFrame, is_hot: bool) -> DataFrame:
        if not is_hot:
            return (
                _rank_all(subset_df, keys, value_col)
                .groupBy(*keys)
                .agg(*agg_exprs, *also)
            )
        quantiles_df = (
            _rank_target_bins(subset_df, keys, value_col, list(quantiles.values()))
            .groupBy(*keys)
            .agg(*agg_exprs)
        )
        return (
            _merge_group_results(
                quantiles_df, subset_df.groupBy(*keys).agg(*also), keys
            )
            if also
            else quantiles_df
        )

    return apply_with_skew_handling(df, keys, compute_quantiles, hot)


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    also: Sequence[Column] = (),
    weight: str | None = None,
    hot: bool | None = None,
) -> DataFrame:
    """Compute the exact ``median`` of each group using :func:`exact_quantiles`."""
    return exact_quantiles(
        df, keys, value_col, {"median": MEDIAN}, also=also, weight=weight, hot=hot
    )


def _merge_group_results(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine two results per group. Unlike a join, this also works for null keys or no keys."""
    combined_df = left.unionByName(right, allowMissingColumns=True)
    agg_exprs = [
        F.expr(f"max({name}) as {name}")
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)


def _partition_by(keys: Sequence[str]) -> str:
    return f"partition by {', '.join(keys)}" if keys else ""


def _running_weight(keys: Sequence[str], order_col: str) -> str:
    return f"sum(_weight) over ({_partition_by(keys)} order by {order_col} rows unbounded preceding)"


def _rank_all(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    return df.selectExpr(
        "*",
        f"{_running_weight(keys, order_col)} as _rank",
        f"sum(_weight) over ({_partition_by(keys)}) as _samples",
    )


def _rank_target_bins(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Sequence[Quantile]
) -> DataFrame:
    """Rank only the distinct values in bins that contain a target rank."""
    total_weight = F.expr("sum(_weight) as _weight")
    bin_aggregates = (
        total_weight,
        count("*").alias("_rows"),
        F.min(value_col).alias("_low"),
    )
    bin_aggregates += ((F.max(value_col) - F.min(value_col)).alias("_width"),)
    target_ranks = [rank for quantile in quantiles for rank in quantile.ranks()]
    has_target_rank = " or ".join(
        f"{rank} between _rank - _weight + 1 and _rank" for rank in target_ranks
    )

    def aggregate_and_rank(order_col: str, *aggregates: Column) -> DataFrame:
        aggregated_df = candidates.groupBy(
            *bin_keys, "_samples", "_below", order_col
        ).agg(*aggregates)
        return aggregated_df.selectExpr(
            "*", f"_below + {_running_weight(bin_keys, order_col)} as _rank"
        )

    bin_keys = [*keys, "_bin"]
    candidates = df.withColumn("_bin", log_bin(value_col, _BIN_RESOLUTION))
    bins = _rank_all(candidates.groupBy(*bin_keys).agg(*bin_aggregates), keys, "_bin")
    while True:
        target_bins = materialize(bins.filter(has_target_rank))
        bin_count, max_values_per_bin = target_bins.selectExpr(
            "count(*)", "max(least(_rows, _width))"
        ).first()
        target_bins = target_bins.selectExpr(
            *bin_keys, "_samples", "_rank - _weight as _below", "_low", "_width"
        )
        candidates = candidates.select(*bin_keys, value_col, "_weight")
        candidates = join_lookup(
            candidates, with_join_hint(target_bins, bin_count), bin_keys, "inner"
        )
        if fits_one_task(df, max_values_per_bin or 0):
            return aggregate_and_rank(value_col, total_weight)
        sub_bin_col = f"_part{len(bin_keys)}"
        relative_position = f"({value_col} - _low) / (_width + 1)"
        candidates = candidates.selectExpr(
            "*", f"floor({relative_position} * {_BIN_RESOLUTION}) as {sub_bin_col}"
        )
        bins = aggregate_and_rank(sub_bin_col, *bin_aggregates)
        bin_keys = [*bin_keys, sub_bin_col]
