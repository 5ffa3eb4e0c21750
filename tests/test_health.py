"""Tests for network, probe and clock health reports, using hand-computed expected results."""

from datetime import date

import pytest

from hopscope.functions.times import ns_to_datetime
from hopscope.plans import clocks, health
from hopscope.sources.tables import (
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    PING_RUNS,
    SEGMENT_ARCHIVE,
)
from tests.support import building as b
from tests.support.building import (
    DAY,
    LINKS,
    MS,
    NOON,
    SECOND,
    ping,
    sample,
    sighting,
    write_table,
)
from tests.support.comparing import collect_sorted_rows


def test_loss_by_step_distinguishes_packet_loss_from_missed_observations(
    spark, data_dir
):
    write_table(data_dir, PING_RUNS, [{"run_id": 1, "site": "yard"}, {"run_id": 2}])
    rows = [
        *ping("whole") * 2,
        *ping("missed", without=[2]),
        *ping("lost", without=range(4, 8)),
    ]
    rows += [sighting("stray", b.UNMATCHED_LINK, NOON), *ping("whole", run_id=2)]
    write_table(data_dir, ICMP_OBSERVATIONS, rows)
    assert collect_sorted_rows(health.loss_by_step(spark, data_dir)) == [
        ("unknown", 7, 1, 0, 1.0),
        ("yard", -1, 1, 0, 0.25),
        ("yard", 3, 1, 0, 0.25),
        ("yard", 7, 2, 1, 0.5),
    ]


def test_run_quality_reports_consecutive_losses_and_jitter(spark, data_dir):
    def make_observations(
        sequence: str, second: int, rtt_ms: int | None, run_id: int = 1
    ) -> list[dict]:
        step_times = {0: 0} if rtt_ms is None else {0: 0, 7: rtt_ms * MS}
        sent_ns = NOON + second * SECOND
        return [
            sighting(sequence, LINKS[step], sent_ns + ns, run_id=run_id)
            for step, ns in step_times.items()
        ]

    pings = [("a", 0, 20), ("b", 1, None), ("d", 2, 30), ("c", 2, None), ("e", 3, None)]
    pings += [("f", 4, 24), ("f", 5, 99), ("lost", 0, None, 2), ("once", 0, 5, 3)]
    rows = [row for ping_args in pings for row in make_observations(*ping_args)]
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        [*rows, sighting("unsent", LINKS[7], NOON, run_id=4)],
    )
    assert collect_sorted_rows(health.run_quality(spark, data_dir)) == [
        (1, 6, 3, 2, 24.0, 8.0),
        (2, 1, 0, 1, None, None),
        (3, 1, 1, 0, 5.0, None),
    ]


def test_probe_outage_spans_runs_until_next_observed_ping(spark, data_dir):
    later_ns = NOON + SECOND
    rows = [*ping("z", without=[3, 4]), *ping("a", later_ns, without=[3, 4], run_id=2)]
    rows += [
        *ping("b", later_ns, without=[3], run_id=2),
        *ping("c", later_ns, without=[3, 4], run_id=2),
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, rows)
    assert collect_sorted_rows(health.probe_outages(spark, data_dir)) == [
        (1, "cloudlet", 1, "z", NOON, later_ns, 2),
        (1, "cloudlet", 2, "c", later_ns, later_ns, 1),
    ]


def test_observation_is_late_when_absolute_lag_exceeds_30_seconds(spark, data_dir):
    delays = [-30_001 * MS, 0, 30_000 * MS]
    rows = [sighting("a", LINKS[0], NOON, delay_ns=delay) for delay in delays]
    write_table(data_dir, ICMP_OBSERVATIONS, rows)
    assert collect_sorted_rows(health.arrival_lag(spark, data_dir)) == [
        ("ue", 3, 1, -30_001, 0, 29_400, 30_000)
    ]


def test_unknown_address_pairs_counts_invalidated_pings(spark, data_dir):
    link = ("core", "unlisted", b.SERVER)
    unmatched_rows = [
        sighting(sequence, link, NOON + n) for n, sequence in enumerate("aab")
    ]
    other_rows = [
        *ping("a"),
        *ping("b", without=[5]),
        sighting("a", ("xran", "", ""), NOON),
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, unmatched_rows + other_rows)
    assert collect_sorted_rows(health.unknown_address_pairs(spark, data_dir)) == [
        (*link, None, "cloudlet", 3, 2, 1, NOON, NOON + 2)
    ]


def test_server_clock_skew_is_half_the_difference_of_min_one_way_delays(
    spark, data_dir
):
    rows = [
        b.make_archived_segment(NOON, epc_cloudlet_ns=601, cloudlet_epc_ns=-400),
        b.make_archived_segment(NOON + DAY // 2 - 1, cloudlet_epc_ns=0),
        b.make_archived_segment(NOON + DAY // 2, epc_cloudlet_ns=-1),
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, rows)
    assert collect_sorted_rows(health.clock_skew_audit(spark, data_dir)) == [
        ("unknown", date(2024, 10, 20), 1, 2, 0, 1, 601, -400, 500.5)
    ]


@pytest.fixture
def samples(data_dir) -> str:
    """Device 1 drifts by 1000 ns per day, 2 has two timestamps, and 3 has only a null offset."""
    drift_rows = [
        sample(NOON, -30),
        sample(NOON, 30, ntpserver="tock"),
        sample(NOON + 2 * DAY, None),
    ]
    drift_rows += [sample(NOON + days * DAY, 1000 * days) for days in (1, 3)]
    other_rows = [sample(NOON + n * SECOND, n, device_id=2) for n in (1, 2)]
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [*drift_rows, *other_rows, sample(NOON, None, device_id=3)],
    )
    return data_dir


def test_median_offset_uses_all_samples_or_inclusive_time_range(spark, samples):
    assert collect_sorted_rows(clocks.median_offset(spark, samples)) == [
        (1, 4, 515),
        (2, 2, 1.5),
    ]
    time_range = {
        "start": ns_to_datetime(NOON + 2 * SECOND),
        "end": ns_to_datetime(NOON + DAY),
    }
    assert collect_sorted_rows(clocks.median_offset(spark, samples, **time_range)) == [
        (1, 1, 1000),
        (2, 1, 2),
    ]


def test_offset_trend_includes_days_without_samples(spark, samples):
    assert collect_sorted_rows(clocks.offset_trend(spark, samples)) == [
        (1, date(2024, 10, 20), 2, 0.0),
        (1, date(2024, 10, 21), 1, 1.0),
        (1, date(2024, 10, 22), 0, None),
        (1, date(2024, 10, 23), 1, 3.0),
        (2, date(2024, 10, 20), 2, 0.0015),
    ]


def test_drift_fit_requires_at_least_three_distinct_timestamps(spark, samples):
    assert collect_sorted_rows(clocks.clock_drift_fit(spark, samples)) == [
        (
            1,
            4,
            ns_to_datetime(NOON + 3 * DAY),
            *map(pytest.approx, (1000, 3000, 450**0.5)),
        ),
        (2, 2, ns_to_datetime(NOON + 2 * SECOND), None, None, None),
    ]
