"""Tests for archive migration and reports that combine archived and newly stored hops."""

from datetime import timedelta

from hopscope.functions.times import ns_to_datetime
from hopscope.path import HOP_COLUMNS
from hopscope.plans import dashboards, history, maintenance
from hopscope.sources.tables import CLOCK_OFFSETS, ICMP_OBSERVATIONS, SEGMENT_ARCHIVE
from tests.support import building as b
from tests.support.building import (
    DAY,
    MS,
    NOON,
    SECOND,
    US,
    make_archived_segment,
    ping,
    sample,
    write_table,
)
from tests.support.comparing import collect_sorted_rows


def test_migration_keeps_latest_row_per_measurement_type(spark, data_dir):
    later_ts = ns_to_datetime(NOON + DAY)
    rows = [
        *[make_archived_segment(NOON, sequence="whole", ue_xran_ns=9, offset_ns=1)] * 2,
        make_archived_segment(
            NOON,
            sequence="whole",
            measurement="uplink",
            ue_xran_ns=5,
            ingest_ts=later_ts,
        ),
        make_archived_segment(
            NOON, sequence="paired", measurement="uplink", ue_xran_ns=5, offset_ns=None
        ),
        make_archived_segment(
            NOON, sequence="paired", measurement="uplink", ue_xran_ns=4, offset_ns=-1
        ),
        make_archived_segment(
            NOON, sequence="paired", measurement="downlink", xran_ue_ns=7, offset_ns=2
        ),
        make_archived_segment(
            NOON,
            sequence="rewritten",
            measurement="downlink",
            xran_ue_ns=7,
            offset_ns=2,
        ),
        make_archived_segment(
            NOON, sequence="rewritten", measurement="downlink", ingest_ts=later_ts
        ),
        make_archived_segment(NOON, sequence="unknown form", measurement="Uplink"),
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, rows)
    for _ in range(2):
        migrated_df = history.archive_migration(spark, data_dir, data_dir)
    columns = (
        "sequence",
        "origin",
        "source_rows",
        "ue_xran_adjust_ns",
        "xran_ue_adjust_ns",
    )
    assert collect_sorted_rows(migrated_df, *columns) == [
        ("paired", "paired", 3, 2, 9),
        ("rewritten", "downlink_only", 2, None, None),
        ("whole", "segments", 3, 8, None),
    ]
    rtt_stats_df = dashboards.describe_hops(spark, data_dir).filter("metric = 'rtt'")
    # Each of the three pings is counted once, plus the row with an unknown measurement type.
    assert collect_sorted_rows(rtt_stats_df, "samples") == [(4,)]


def test_migration_does_not_change_reports_by_measurement_type(
    spark, small_dir, tmp_path
):
    def collect_reports(store_dir) -> list[list[tuple]]:
        jobs = (dashboards.paired_directions, dashboards.rtt_summary)
        return [collect_sorted_rows(job(spark, store_dir)) for job in jobs]

    maintenance.store_restore(
        spark, small_dir, tmp_path / "both", tables=[SEGMENT_ARCHIVE.name]
    )
    history.archive_migration(spark, tmp_path / "both", tmp_path / "both")
    assert collect_reports(tmp_path / "both") == collect_reports(small_dir)

    migrated_df = history.archive_migration(
        spark, small_dir, tmp_path / "migrated only"
    )
    counts = collect_sorted_rows(
        dashboards.rtt_summary(spark, tmp_path / "migrated only"), "measurements"
    )
    assert counts == [(0,), (migrated_df.count(),)]


def test_directional_reports_combine_new_and_archived_rows(spark, data_dir, store_dir):
    archived_row = make_archived_segment(
        NOON, sequence="old", measurement="uplink", ue_xran_ns=10 * MS, offset_ns=None
    )
    write_table(data_dir, SEGMENT_ARCHIVE, [archived_row])
    write_table(
        data_dir, ICMP_OBSERVATIONS, ping("old") + ping("new", NOON + 3599 * SECOND)
    )
    write_table(data_dir, CLOCK_OFFSETS, [sample(NOON, 400 * US)])
    for _ in range(2):
        dashboard_df = history.directional_dashboard(spark, data_dir, store_dir)
    assert collect_sorted_rows(
        dashboard_df, "direction", "metric", "samples", "median_ms"
    ) == [
        ("downlink", "cloudlet_proc", 1, 0.03),
        ("downlink", "epc_cloudlet", 1, 0.18),
        ("downlink", "rtt", 1, 19.98),
        ("downlink", "ue_xran", 1, 6.6),
        ("downlink", "ue_xran_adjust", 1, 7.0),
        ("downlink", "xran_epc", 1, 0.35),
        ("uplink", "epc_cloudlet", 1, 0.12),
        ("uplink", "ue_xran", 2, 11.2),
        ("uplink", "ue_xran_adjust", 1, 12.0),
        ("uplink", "xran_epc", 1, 0.3),
    ]
    assert collect_sorted_rows(dashboards.rtt_summary(spark, store_dir))[0] == (
        "downlink",
        1,
        19.98,
        0.03,
    )
    assert collect_sorted_rows(
        dashboards.paired_directions(spark, store_dir), "direction", "radio_ns"
    ) == [
        ("downlink", 6600 * US),
        ("uplink", 12_400 * US),
    ]
    first_minute_options = {"bucket": timedelta(minutes=1), "end": ns_to_datetime(NOON)}
    dashboard_df = history.directional_dashboard(
        spark, data_dir, store_dir, **first_minute_options
    )
    assert collect_sorted_rows(dashboard_df, "metric", "bucket", "max_ms") == [
        ("ue_xran", ns_to_datetime(NOON), 10.0)
    ]


def test_latest_stats_scans_only_required_date_partitions(spark, data_dir, store_dir):
    def make_row(days_ago: int, hop_ms: int) -> dict:
        return make_archived_segment(
            NOON - days_ago * DAY, **dict.fromkeys(HOP_COLUMNS, hop_ms * MS)
        )

    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [make_row(3, 3), *(make_row(days, days) for days in range(25))],
    )
    maintenance.store_restore(spark, data_dir, store_dir)
    b.corrupt_files(store_dir, "event_date=2024-09-*/*/*.parquet")
    stats_df = dashboards.latest_stats(spark, store_dir)
    assert set(
        collect_sorted_rows(
            stats_df, "bucket", "median_ms", "stddev_bucket", "stddev_ms"
        )
    ) == {(ns_to_datetime(NOON), 0.0, ns_to_datetime(NOON - 3 * DAY), 0.0)}
