"""Test the inspection jobs on hand-crafted observations, covering ties, boundaries and nulls."""

import pytest

from hopscope.functions.times import ns_to_datetime
from hopscope.plans import inspection as jobs
from hopscope.sources.tables import ICMP_OBSERVATIONS
from tests.support import building as b
from tests.support.building import LINKS, MS, NOON, US, ping, sighting, write_table
from tests.support.comparing import collect_sorted_rows

RADIO_LINK = ("xran", b.ENB, b.S1)


@pytest.fixture
def run(spark, data_dir):
    def run_job(job, observations: list[dict], *columns: str) -> list[tuple]:
        write_table(data_dir, ICMP_OBSERVATIONS, observations)
        return collect_sorted_rows(job(spark, data_dir), *columns)

    return run_job


def test_labels_steps_from_topology_and_address_rules(run):
    edge_cases = [
        b.UNMATCHED_LINK,
        RADIO_LINK,
        ("ue", b.SERVER, b.SERVER),
        ("core", b.UE, "unlisted"),
    ]
    rows = [sighting("a", link, n) for n, link in enumerate([*LINKS, *edge_cases])]
    columns = ("epoch_ns", "step", "leg", "rule_step", "rule_direction", "rule_leg")
    assert [row[1:] for row in run(jobs.label_steps, rows, *columns)] == [
        (0, "start", 0, "uplink", "start"),
        (1, "ue_xran", 1, "uplink", "ue_xran"),
        (2, "xran_epc", 2, "uplink", "xran_epc"),
        (3, "epc_cloudlet", 3, "uplink", "epc_cloudlet"),
        (4, "cloudlet_proc", 4, "downlink", "cloudlet_proc"),
        (5, "cloudlet_epc", 5, "downlink", "epc_cloudlet"),
        (6, "epc_xran", 6, "downlink", "xran_epc"),
        (7, "xran_ue", 7, "downlink", "ue_xran"),
        (None, "unknown", 2, "uplink", "xran_epc"),
        (None, "unknown", None, "uplink", "unknown"),
        (None, "unknown", 0, "uplink", "start"),
        (None, "unknown", None, None, "unknown"),
    ]


def test_enriches_known_addresses_with_role_and_host(run):
    rows = [sighting("a", LINKS[1], NOON)] * 2 + [
        sighting("a", ("ue", "unlisted", b.UE), NOON)
    ]
    assert run(
        jobs.name_addresses, rows, "src_role", "src_host", "dst_role", "dst_host"
    ) == [
        (None, None, "ue", "ue"),
        *[("enb", "enb", "s1", None)] * 2,
    ]


def test_probe_coverage_lists_missing_probes(run):
    rows = [*ping("four"), *ping("three"), *ping("two", without=[0, 7])]
    rows += [
        sighting(sequence, RADIO_LINK, NOON) for sequence in ("four", "radio", "two")
    ]
    assert run(jobs.probe_coverage, rows) == [
        (1, "four", True, True, True, ""),
        (1, "radio", False, False, False, "cloudlet,core,ue"),
        (1, "three", True, True, False, ""),
        (1, "two", True, False, False, "ue"),
    ]


def test_duplicate_reports_aggregate_to_earliest_latest_and_first_ingested(run):
    rows = [
        sighting("a", LINKS[1], NOON, delay_ns=9 * MS),
        sighting("a", LINKS[1], NOON + 2, delay_ns=MS)
        | {"data_time": ns_to_datetime(NOON)},
        *[sighting("a", LINKS[1], NOON + 1, delay_ns=MS)] * 2,
    ]
    assert run(jobs.collapse_double_reports, rows) == [
        (
            1,
            "a",
            *LINKS[1],
            4,
            NOON,
            NOON + 2,
            NOON + 1,
            ns_to_datetime(NOON + 9 * MS),
            ns_to_datetime(NOON),
        )
    ]


def test_exact_dedup_requires_equal_capture_times(run):
    rows = [
        *[sighting("a", ("ue", "b", "x"), NOON)] * 2,
        sighting("a", ("ue", "B", "x"), NOON),
        sighting("a", ("ue", "A", "x"), NOON, delay_ns=3 * MS),
        sighting("a", ("ue", "b", "x"), NOON + 1),
    ]
    assert run(
        jobs.exact_dedup, rows, "epoch_ns", "src", "copies", "distinct_copies"
    ) == [
        (NOON, "B", 4, 3),
        (NOON + 1, "b", 1, 1),
    ]


def test_gap_is_short_when_under_100_ms_or_negative(run):
    capture_offsets = [0, 0, 100 * MS, 200 * MS - 1, 200 * MS - 9, 200 * MS - 4]
    rows = [
        sighting("a", LINKS[1], NOON + offset_ns, run_id=n)
        | {"ingest_ts": ns_to_datetime(NOON + n * US)}
        for n, offset_ns in enumerate(capture_offsets)
    ]
    rows += [sighting("a", LINKS[1], NOON, device_id=2), sighting("a", LINKS[2], NOON)]
    assert run(jobs.double_report_gap, rows) == [(*LINKS[1], 5, 4, 2.5)]


def test_timeline_has_one_row_per_ingest_millisecond(run):
    rows = [
        sighting("device", LINKS[0], NOON, delay_ns=MS - US),
        sighting("b", LINKS[1], NOON + 5, delay_ns=0),
        sighting("a", LINKS[2], NOON + 5, delay_ns=0),
        sighting("next", LINKS[7], NOON, delay_ns=MS),
        sighting("radio", RADIO_LINK, NOON, delay_ns=5 * MS),
    ]
    assert run(jobs.probe_timeline, rows) == [
        (1, ns_to_datetime(NOON), "a", NOON, NOON + 5, None),
        (1, ns_to_datetime(NOON + MS), "next", NOON, None, None),
    ]


def test_probe_pair_delay_compares_first_ingested_observations(run):
    rows = [
        sighting("a", LINKS[0], NOON),
        sighting("a", LINKS[1], NOON + 10, delay_ns=9 * MS),
        *(sighting("a", LINKS[6], NOON + offset_ns) for offset_ns in (31, 30)),
        sighting("a", RADIO_LINK, NOON - 4),
        sighting("alone", LINKS[3], NOON),
    ]
    assert run(jobs.probe_pair_delay, rows, "probe_a", "probe_b", "delay_ns") == [
        ("ue", "core", -30),
        ("ue", "xran", 4),
        ("xran", "core", -34),
    ]


def test_two_probes_are_interleaved_by_capture_time(run):
    rows = [
        sighting(sequence, LINKS[step], NOON + 1)
        for sequence in ("2", "10")
        for step in (3, 1, 0)
    ]
    rows += [sighting("2", LINKS[4], NOON), sighting("core only", LINKS[1], NOON)]
    assert run(
        jobs.two_probe_interleave, rows, "row_no", "probe", "sequence", "epoch_text"
    ) == [
        (1, "cloudlet", "2", "1729425600.000000000"),
        (2, "core", "10", "1729425600.000000001"),
        (3, "core", "2", "1729425600.000000001"),
        (4, "cloudlet", "10", "1729425600.000000001"),
        (5, "cloudlet", "2", "1729425600.000000001"),
    ]


def test_distinct_values_are_numbered_in_byte_order(run):
    link = ("ue", "a", "A")
    rows = [sighting("2", link, NOON, run_id=n) for n in (1, 1, 2)]
    assert run(
        jobs.distinct_values, [*rows, sighting("10", link, NOON) | {"gtp_src": ""}]
    ) == [
        ("dst", "A", 1, 4, 2),
        ("gtp_src", "", 1, 1, 1),
        ("probe", "ue", 1, 4, 2),
        ("sequence", "10", 1, 1, 1),
        ("sequence", "2", 2, 3, 2),
        ("src", "a", 1, 4, 2),
    ]
