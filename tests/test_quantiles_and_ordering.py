"""Test the skew-aware operators against plain Python, on both the default and hot-key plans."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, spark_partition_id

from hopscope.operators.ordering import (
    top_n_per_group,
    with_previous_value,
    with_row_number,
)
from hopscope.operators.quantiles import (
    Quantile,
    _rank_target_bins,
    exact_median,
    exact_quantiles,
)
from tests.support.comparing import assert_has_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("large_scale_plans")
parametrize_skew = pytest.mark.parametrize("hot", [False, True])


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return (key, place, value, copies) rows with a hot key, a null key and an all-null group."""
    rng = Random(3)
    values = [None, 0, 0, 1, -1, 20_000_000, 20_000_001, 20_000_003, -(10**10), 2**52]
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [
        (rng.choice(keys), n, rng.choice(values), rng.randint(1, 4)) for n in range(300)
    ]
    rows += [("hot", 300 + n, None, 1) for n in range(150)] + [("hot", 500, 5, 1)]
    return [*rows, ("single", 0, 7, 1), ("valueless", 0, None, 1)]


@pytest.fixture(scope="module")
def rows(spark, records):
    return spark.createDataFrame(
        records, "key string, place int, value bigint, copies int"
    )


def group_records(records) -> dict:
    groups = defaultdict(list)
    for key, *rest in records:
        groups[key].append(rest)
    return groups


@parametrize_skew
def test_weighted_quantiles(rows, records, hot):
    percentiles = (0, 25, 50, 99, 100)
    quantiles = {f"p{percent}": Quantile(percent) for percent in percentiles}
    quantiles |= {
        f"rank{percent}": Quantile(percent, interpolate=False)
        for percent in percentiles
    }
    expected = []
    for key, group in group_records(records).items():
        values = sorted(
            v for _, v, weight in group if v is not None for _ in range(weight)
        )
        if values:
            row = {"key": key, "samples": len(values), "least": values[0]}
            for percent in percentiles:
                row[f"p{percent}"] = float(np.percentile(values, percent))
                row[f"rank{percent}"] = values[
                    max(-(-percent * len(values) // 100), 1) - 1
                ]
            expected.append(row)
    extra_aggs = [F.min("value").alias("least")]
    actual_df = exact_quantiles(
        rows, ["key"], "value", quantiles, also=extra_aggs, weight="copies", hot=hot
    )
    assert_has_rows(actual_df, expected)


def test_global_median_averages_two_middle_values(spark):
    values_df = spark.sql("select explode(array(-0.5, 2.0, 3000.0, 1e12)) as value")
    assert collect_sorted_rows(exact_median(values_df, [], "value")) == [(4, 1501.0)]


def test_dense_bin_avoids_full_sort(spark):
    clustered_df = spark.range(40 * 10**9, 40 * 10**9 + 50_000).toDF("value")
    assert collect_sorted_rows(exact_median(clustered_df, [], "value")) == [
        (50_000, 40_000_024_999.5)
    ]
    weighted_df = clustered_df.withColumn("_weight", lit(1))
    assert _rank_target_bins(weighted_df, [], "value", [Quantile(50)]).count() == 2


@parametrize_skew
def test_row_numbers(rows, records, hot):
    expected = [
        {"key": key, "place": position, "number": row_number}
        for key, group in group_records(records).items()
        for row_number, (position, *_) in enumerate(reversed(group), start=1)
    ]
    numbered_df = with_row_number(rows, ["key"], [desc("place")], "number", hot=hot)
    assert_has_rows(numbered_df.select("key", "place", "number"), expected)


def test_duplicate_rows_are_numbered_consecutively_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=4).selectExpr(
        "id div 4000 as same"
    )
    numbered_df = with_row_number(duplicates_df, ["same"], ["same"], "number")
    assert collect_sorted_rows(numbered_df, "number") == [(n,) for n in range(1, 4001)]
    assert max(
        collect_sorted_rows(numbered_df.groupBy(spark_partition_id()).count(), "count")
    ) == (1000,)


def test_row_numbers_are_stable_after_shuffle_output_loss(spark, rows):
    numbered_df = with_row_number(
        rows, ["key"], ["value"], "number", hot=True
    ).repartition("place")
    before = collect_sorted_rows(numbered_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(numbered_df) == before


@parametrize_skew
def test_previous_value_is_forward_filled_across_nulls_and_partitions(
    rows, records, hot
):
    expected = []
    for key, group in group_records(records).items():
        previous = None
        for position, value, _ in group:
            expected.append({"key": key, "place": position, "previous": previous})
            previous = previous if value is None else value
    actual_df = with_previous_value(
        rows, ["key"], ["place"], "value", "previous", hot=hot
    )
    assert_has_rows(actual_df.select("key", "place", "previous"), expected)


def test_top_n_per_group(rows, records):
    expected = [
        {"key": key, "place": position, "number": row_number}
        for key, group in group_records(records).items()
        for row_number, (position, *_) in enumerate(group[:3], start=1)
    ]
    top_n_df = top_n_per_group(rows, ["key"], ["place"], 3, "number")
    assert_has_rows(top_n_df.select("key", "place", "number"), expected)
