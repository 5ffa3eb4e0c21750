"""Change point detection for level shifts in daily time series, using binary segmentation."""

import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def segment_by_level(
    daily_df: DataFrame, key: str, min_points: int, min_shift: int
) -> DataFrame:
    """Split each key's ``day``/``value`` series at change points, with segment means as ``level``.

    Each series has one point per day, so it fits in a single task regardless of raw data volume.
    """

    def segment_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("day")
        values = [Fraction(value) for value in series["value"].to_pylist()]
        ranges = _find_segment_ranges(values, min_points, min_shift)
        starts = [start for start, _ in ranges]
        return pa.table(
            {
                key: series[key].take(starts),
                "first_date": series["day"].take(starts),
                "last_date": series["day"].take([end - 1 for _, end in ranges]),
                "points": [end - start for start, end in ranges],
                "level": [
                    float(sum(values[start:end]) / (end - start))
                    for start, end in ranges
                ],
            }
        )

    schema = "first_date date, last_date date, points bigint, level double"
    return daily_df.groupBy(key).applyInArrow(
        segment_series, f"{key} {dict(daily_df.dtypes)[key]}, {schema}"
    )


def _find_segment_ranges(
    values: Sequence[Fraction], min_points: int, min_shift: int
) -> list[tuple[int, int]]:
    """Return half-open index ranges. Exact fractions ensure ties resolve to the earliest split."""
    prefix_sums = [Fraction(0), *accumulate(values)]

    def compute_shift(start: int, split: int, end: int) -> Fraction:
        return (prefix_sums[end] - prefix_sums[split]) / (end - split) - (
            prefix_sums[split] - prefix_sums[start]
        ) / (split - start)

    def find_best_split(start: int, end: int) -> int | None:
        # Maximising between-segment variance minimises the residual sum of squares.
        return max(
            range(start + min_points, end - min_points + 1),
            key=lambda split: (split - start)
            * (end - split)
            * compute_shift(start, split, end) ** 2,
            default=None,
        )

    ranges, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = find_best_split(start, end)
        if split is not None and abs(compute_shift(start, split, end)) >= min_shift:
            pending += [(split, end), (start, split)]
        else:
            ranges.append((start, end))
    return ranges
