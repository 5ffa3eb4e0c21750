"""Tests for experiment RTT reports, using hand-computed expected results."""

from itertools import product

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from hopscope.functions.times import ns_to_datetime
from hopscope.operators.experiments import cross_match_rtts, with_roles
from hopscope.plans import experiments as jobs
from hopscope.sources.readers import read_tables
from hopscope.sources.tables import EXPERIMENT_RTTS, NETWORK_NODES, PING_LOGS, PING_RUNS
from tests.support import building as b
from tests.support.building import (
    MS,
    NOON,
    SECOND,
    make_ping_log,
    make_timed_reply,
    write_table,
)
from tests.support.comparing import collect_sorted_rows

ROLES = ("xran", "epc", "cloudlet")


def make_replies_per_role(*millis: int, **kwargs) -> list[dict]:
    return [
        make_timed_reply(role, rtt_ms * MS, **kwargs)
        for role, rtt_ms in zip(ROLES, millis)
    ]


@pytest.fixture
def study(data_dir) -> str:
    """Experiment 1 has a duplicate and a missing reply, 2 is clean, and 3 has only an empty log."""
    second_ping_times = {"sent_ns": NOON + SECOND, "arrived_ns": NOON + SECOND}
    rtts = [
        *make_replies_per_role(9, 5, 1),
        make_timed_reply("xran", 8 * MS),
        *make_replies_per_role(7, 9, 2, **second_ping_times),
        *make_replies_per_role(6, 4, sent_ns=NOON + 2 * SECOND),
        *make_replies_per_role(4, 3, 1, experiment=2),
    ]
    logs = [
        make_ping_log(2, 40, 50),
        make_ping_log(1, 20, 30),
        make_ping_log(3, 10, experiment=2),
    ]
    write_table(data_dir, EXPERIMENT_RTTS, rtts)
    write_table(data_dir, PING_LOGS, [*logs, make_ping_log(4, experiment=3)])
    return data_dir


def test_breakdown_joins_replies_to_combinations_by_position(spark, study):
    assert collect_sorted_rows(jobs.experiment_breakdown(spark, study)) == [
        (1, 1, 12 * MS, 3 * MS, 4 * MS, False),
        (1, 2, 21 * MS, 4 * MS, 4 * MS, False),
        (1, 3, 33 * MS, -2 * MS, 7 * MS, False),
        (1, 4, None, None, None, False),
        (2, 1, 6 * MS, 1 * MS, 2 * MS, True),
    ]


def test_role_counts_include_combination_count(spark, study):
    assert collect_sorted_rows(jobs.experiment_role_counts(spark, study)) == [
        (1, 4, 4, 3, 2, 3, False),
        (2, 1, 1, 1, 1, 1, True),
        (3, 0, 0, 0, 0, 0, True),
    ]


def test_rtt_join_uses_each_row_at_most_once(spark, study):
    assert collect_sorted_rows(jobs.experiment_rtt_join(spark, study)) == [
        (1, ns_to_datetime(NOON), 8 * MS, 5 * MS, 1 * MS),
        (1, ns_to_datetime(NOON + SECOND), 7 * MS, 9 * MS, 2 * MS),
        (2, ns_to_datetime(NOON), 4 * MS, 3 * MS, 1 * MS),
    ]


def test_summary_subtracts_medians(spark, study):
    assert collect_sorted_rows(jobs.experiment_summary(spark, study)) == [
        (1, 35.0, 27.5, 2.5, 3.5, 1.5),
        (2, 10.0, 6.0, 1.0, 2.0, 1.0),
    ]


def test_campaign_aggregates_by_condition_and_reruns_without_source_logs(
    spark, study, store_dir, tmp_path
):
    runs = [
        {"run_id": 1, "experiment": 1, "site": " Yard ", "mobility": ""},
        {"run_id": 2, "experiment": 1, "site": "roof", "mobility": "still"},
        {"run_id": 3, "experiment": 2, "site": "yard"},
    ]
    write_table(study, PING_RUNS, runs)
    result_df = jobs.experiment_campaign(spark, study, store_dir)
    assert set(collect_sorted_rows(result_df, "site", "mobility", "traffic")) == {
        ("yard", "unknown", "unknown")
    }
    assert collect_sorted_rows(result_df.drop("site", "mobility", "traffic")) == [
        ("epc_cloudlet", 4, 2, 1, 4.0, pytest.approx(6.55)),
        ("rtt", 5, 2, 1, 30.0, pytest.approx(48.0)),
        ("ue_xran", 4, 2, 1, 16.5, pytest.approx(31.2)),
        ("xran_epc", 4, 2, 1, 2.0, pytest.approx(3.85)),
    ]
    rerun_df = jobs.experiment_campaign(
        spark, tmp_path / "nothing", store_dir, only=[2]
    )
    assert collect_sorted_rows(rerun_df) == [
        (*["unknown"] * 3, "rtt", 1, 1, 1, 10.0, 10.0)
    ]


def test_skewed_payload_time_is_distributed_across_partitions(spark, data_dir):
    reply_counts = (130, 100, 70)
    rows = [
        b.make_timed_reply(role, n)
        for role, count in zip(ROLES, reply_counts)
        for n in range(count)
    ]
    write_table(
        data_dir,
        EXPERIMENT_RTTS,
        rows + make_replies_per_role(3, 2, 1, sent_ns=NOON + SECOND),
    )
    combinations_df = cross_match_rtts(
        with_roles(*read_tables(spark, data_dir, EXPERIMENT_RTTS, NETWORK_NODES))
    )
    combination_key = expr(
        "(xran_rtt_ns * 1000 + epc_rtt_ns) * 1000 + cloudlet_rtt_ns as code"
    )
    result_pdf = combinations_df.select(
        combination_key, spark_partition_id().alias("task")
    ).toPandas()
    expected = [*product(*map(range, reply_counts)), (3 * MS, 2 * MS, MS)]
    assert sorted(result_pdf.code) == [
        (xran * 1000 + epc) * 1000 + cloudlet for xran, epc, cloudlet in expected
    ]
    assert result_pdf.task.value_counts().max() < len(result_pdf) / 3
