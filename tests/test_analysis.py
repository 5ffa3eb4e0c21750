"""Tests for analyses of stored hop latencies, using hand-computed expected results."""

from hopscope.path import HOP_COLUMNS
from hopscope.plans import analysis, dashboards
from hopscope.sources.tables import PING_RUNS, SEGMENT_ARCHIVE
from tests.support.building import MS, NOON, make_archived_segment, write_table
from tests.support.comparing import collect_sorted_rows


def test_factor_comparison_normalizes_case_and_whitespace(spark, data_dir):
    runs = [
        {"run_id": 1, "site": " Yard", "mobility": "STILL"},
        {"run_id": 2, "site": "yard "},
    ]
    write_table(data_dir, PING_RUNS, runs)
    rows = [
        make_archived_segment(NOON, 10 * MS, ue_xran_ns=MS, xran_ue_ns=3 * MS),
        make_archived_segment(NOON, 30 * MS),
    ]
    rows += [
        make_archived_segment(NOON, 50 * MS, run_id=2, ue_xran_ns=MS),
        make_archived_segment(NOON, measurement="uplink"),
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, rows)
    assert collect_sorted_rows(analysis.factor_comparison(spark, data_dir)) == [
        ("mobility", "still", 2, 1, 20, 29, 4, -10),
        ("mobility", "unknown", 1, 1, 50, 50, None, 20),
        ("site", "yard", 3, 2, 30, 48, 4, 0),
        ("traffic", "unknown", 3, 2, 30, 48, 4, 0),
    ]


def test_tail_attribution_selects_first_hop_with_max_excess(spark, data_dir):
    def make_row(rtt_ms: int, **overrides_ms: int) -> dict:
        values = dict.fromkeys(HOP_COLUMNS, 1) | {"offset_ns": 0} | overrides_ms
        return make_archived_segment(
            NOON, rtt_ms * MS, **{name: ms * MS for name, ms in values.items()}
        )

    tail_rows = [make_row(9, ue_xran_ns=2, xran_epc_ns=2), make_row(9, epc_xran_ns=3)]
    tail_rows += [
        make_row(12, ue_xran_ns=6, offset_ns=5),
        make_row(99) | {"offset_ns": None},
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, [make_row(7)] * 97 + tail_rows)
    assert collect_sorted_rows(analysis.tail_attribution(spark, data_dir)) == [
        ("unknown", "epc_xran", 9 * MS, 1, 2),
        ("unknown", "ue_xran_adjust", 9 * MS, 1, 1),
        ("unknown", "xran_ue_adjust", 9 * MS, 1, 5),
    ]


def test_recovers_additive_device_and_site_effects(spark, data_dir):
    write_table(data_dir, PING_RUNS, [{"run_id": 1, "site": "yard"}])
    cells = [(1, 1, 10), (1, 2, 14), (2, 1, 20), (2, 2, 24)]
    rows = [
        make_archived_segment(NOON, ms * MS, device_id=device, run_id=run)
        for device, run, ms in cells
    ]
    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [*rows, make_archived_segment(NOON, 99 * MS, measurement="uplink")],
    )
    assert collect_sorted_rows(analysis.device_site_effects(spark, data_dir)) == [
        (1, "unknown", 1, -5 * MS, 2 * MS),
        (1, "yard", 1, -5 * MS, -2 * MS),
        (2, "unknown", 1, 5 * MS, 2 * MS),
        (2, "yard", 1, 5 * MS, -2 * MS),
    ]


def test_sigma_clipping_iterates_and_keeps_values_at_exactly_three_sigma(
    spark, data_dir
):
    rows = [
        make_archived_segment(NOON, xran_epc_ns=ms * MS) for ms in (*[1] * 20, 10, 1000)
    ]
    rows += [
        make_archived_segment(NOON, epc_xran_ns=ms * MS) for ms in (*[0] * 17, -3, 3)
    ]
    rows += [
        make_archived_segment(NOON, ue_xran_ns=5 * MS, offset_ns=ns)
        for ns in (None, 7 * MS)
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, rows)
    assert collect_sorted_rows(analysis.clipped_hop_baseline(spark, data_dir)) == [
        ("unknown", "epc_xran", 0, 19, 0, 0, 1),
        ("unknown", "ue_xran_adjust", 0, 1, 0, -2, None),
        ("unknown", "xran_epc", 2, 20, 2, 1, 0),
    ]


def test_paired_directions_keeps_original_and_rewritten_rows(spark, data_dir):
    uplink = make_archived_segment(
        NOON, measurement="uplink", ue_xran_ns=1, xran_epc_ns=2
    )
    downlink = make_archived_segment(
        NOON, measurement="downlink", cloudlet_epc_ns=3, cloudlet_proc_ns=4
    )
    rows = [
        uplink,
        uplink,
        downlink,
        downlink | {"offset_ns": 5},
        uplink | {"sequence": "alone"},
    ]
    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [*rows, make_archived_segment(NOON, sequence="alone")],
    )
    assert collect_sorted_rows(dashboards.paired_directions(spark, data_dir)) == [
        (1, "1/256", "downlink", NOON, 20 * MS, None, None, 3, 4, None),
        (1, "1/256", "downlink", NOON, 20 * MS, None, None, 3, 4, 5),
        (1, "1/256", "uplink", NOON, 20 * MS, 1, 2, None, 0, None),
    ]
