"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from hopscope.operators.pings import get_complete_pings
from hopscope.operators.skew import join_summary, apply_with_skew_handling
from hopscope.plans import dashboards, inspection, segments
from hopscope.session import default_settings
from hopscope.sources.frames import decode_captures
from hopscope.sources.readers import read_table, read_tables, get_or_seed_table
from hopscope.sources.store import Store
from hopscope.sources.tables import CAPTURE_FILES, ICMP_OBSERVATIONS, TOPOLOGY
from tests.support.building import parse_utc
from tests.support.comparing import collect_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    with default_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def test_ping_assembly_shuffles_once_after_partial_aggregation_and_prunes_columns(
    spark, small_dir
):
    plan = get_executed_plan(
        get_complete_pings(*read_tables(spark, small_dir, ICMP_OBSERVATIONS, TOPOLOGY))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan and "BroadcastHashJoin" in plan
    assert "gtp_src" not in plan and "data_time" not in plan


def test_time_filter_and_projection_are_pushed_down(spark, small_dir):
    plan = get_executed_plan(
        dashboards.latency_histogram(spark, small_dir, start=parse_utc("2024-11-01"))
    )
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(start_ns", plan)
    assert (
        "struct<start_ns:bigint,ue_xran_ns:bigint,xran_ue_ns:bigint,offset_ns:bigint>"
        in plan
    )


def test_store_partitions_are_pruned_by_date_and_probe(spark, small_dir, store_dir):
    get_or_seed_table(Store(spark, store_dir), small_dir, ICMP_OBSERVATIONS)
    plan = get_executed_plan(segments.segments_since_midnight(spark, store_dir))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ >= 2024-11-11[^\]]*probe#", plan
    )


def test_head_tail_applies_limits_before_shuffle(spark, small_dir):
    plan = get_executed_plan(inspection.head_tail(spark, small_dir))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 2


def test_decoding_avoids_shuffle_and_is_not_reevaluated_by_filter(spark, small_dir):
    packets_df = decode_captures(read_table(spark, small_dir, CAPTURE_FILES))
    plan = get_executed_plan(packets_df)
    filtered_plan = get_executed_plan(
        packets_df.filter("icmp_seq > 0 and tcp_seq is null")
    )
    assert "Exchange" not in plan and plan.count("MapInArrow") == 1
    assert filtered_plan.count("record#") == plan.count("record#")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a skewed DataFrame in which one third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as key"
    )


@pytest.mark.parametrize(
    ("rows", "key", "hot_keys"),
    [
        (2_000_000, "id % 100", []),
        (2_000_000, "if(id % 3 = 0, null, id % 100)", [(None,)]),
        (2_000_000, "least(id % 100, 1)", [(0,), (1,)]),
        (100_000, "0", []),
        (100_001, "0", [(0,)]),
    ],
    ids=["even", "one hot key", "mostly hot", "at the limit", "just over it"],
)
def test_skew_handling_applies_only_to_hot_keys(spark, rows, key, hot_keys):
    result_df = apply_with_skew_handling(
        spark.range(rows).selectExpr(f"{key} as key"),
        ["key"],
        lambda df, hot: df.withColumn("hot", lit(hot)),
    )
    assert result_df.count() == rows
    assert (
        collect_sorted_rows(result_df.filter("hot").select("key").distinct())
        == hot_keys
    )


def test_summary_is_broadcast_only_when_small(skewed, large_scale_plans):
    counts_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        join_summary(skewed, counts_df.filter("key < 9"), ["key"])
    )
    assert "BroadcastHashJoin" not in get_executed_plan(
        join_summary(skewed, counts_df, ["key"])
    )


def test_large_summary_uses_aqe_skew_join(spark, skewed, large_scale_plans):
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, low_skew_thresholds):
        max_ids_df = skewed.groupBy("key").agg(F.max("id").alias("top"))
        joined_df = join_summary(skewed, max_ids_df, ["key"], "left")
        assert len(joined_df.collect()) == 30_000
    assert "SortMergeJoin(skew=true)" in get_executed_plan(joined_df)
