"""Tests for report parameters, using hand-computed expected values."""

import json
from datetime import datetime, timedelta

import pytest

from hopscope.operators.columns import flatten_json
from hopscope.path import CORRECTED_NETWORK_HOPS
from hopscope.plans import dashboards, inspection, local_time, run_sheet
from hopscope.sources.tables import ICMP_OBSERVATIONS, PING_RUNS, SEGMENT_ARCHIVE
from tests.support import building as b
from tests.support.building import (
    MS,
    NOON,
    SECOND,
    US,
    make_archived_segment,
    parse_utc,
    write_table,
)
from tests.support.comparing import collect_sorted_rows


@pytest.fixture
def history(data_dir) -> str:
    """Write core hops of 1 and 3 ms at noon, and of 8 ms two minutes and one nanosecond later."""
    latencies = {0: 1, 1: 3, 120 * SECOND + 1: 8}
    pings = [
        make_archived_segment(NOON + elapsed_ns, xran_epc_ns=hop_ms * MS)
        for elapsed_ns, hop_ms in latencies.items()
    ]
    write_table(data_dir, SEGMENT_ARCHIVE, pings)
    return data_dir


def test_time_range_is_inclusive_with_nanosecond_precision(spark, history):
    start = parse_utc("2024-10-20 12:00")
    end = parse_utc("2024-10-20 12:02")
    summary_df = dashboards.hop_summary(spark, history, start=start, end=end)
    assert collect_sorted_rows(
        summary_df.filter("samples > 0"), "hop", "median_ms"
    ) == [("xran_epc", 2)]


def test_rejects_naive_datetime(spark, history):
    with pytest.raises(ValueError, match="needs a time zone"):
        dashboards.hop_summary(spark, history, start=datetime(2024, 10, 20))


def test_empty_buckets_fill_the_requested_range(spark, history):
    start = parse_utc("2024-10-20 11:59:30")
    end = parse_utc("2024-10-20 12:03")
    medians_df = dashboards.bucketed_medians(
        spark, history, bucket=timedelta(minutes=1), start=start, end=end
    )
    points = collect_sorted_rows(
        medians_df.filter("hop = 'xran_epc'"), "bucket", "median_ms"
    )
    assert [median for _, median in points] == [None, 2, None, 8, None]


def test_latest_stddev_uses_last_bucket_with_multiple_samples(spark, history):
    stats_df = dashboards.latest_stats(spark, history)
    assert collect_sorted_rows(
        stats_df, "bucket", "median_ms", "stddev_bucket", "stddev_ms"
    ) == [
        (
            parse_utc("2024-10-20 12:02"),
            8,
            parse_utc("2024-10-20 12:00"),
            pytest.approx(2**0.5),
        )
    ]


def test_histogram_bin_count_is_configurable(spark, history):
    histogram_df = dashboards.equal_width_histogram(spark, history, bins=2)
    assert collect_sorted_rows(histogram_df, "metric", "upper_ns", "samples") == [
        ("rtt", 20 * MS, 3),
        ("xran_epc", 4.5 * MS, 2),
        ("xran_epc", 8 * MS, 1),
    ]


def test_describe_hops_rounds_half_to_even(spark, data_dir):
    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [make_archived_segment(NOON, 125 * US), make_archived_segment(NOON, 375 * US)],
    )
    stats_df = dashboards.describe_hops(spark, data_dir, rounded=True).filter(
        "metric = 'rtt'"
    )
    assert collect_sorted_rows(stats_df, "min_ms", "max_ms") == [(0.12, 0.38)]


def test_calendar_filter_uses_local_year_boundary(spark, data_dir):
    new_year = b.parse_epoch_ns("2024-12-31 15:00")
    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [make_archived_segment(new_year - 1), make_archived_segment(new_year)],
    )
    periods = ["2024-12", "2025-01-01"]
    filtered_df = local_time.calendar_filter(
        spark, data_dir, periods=periods, zone="Asia/Tokyo"
    )
    expected = [(new_year - 1, "month"), (new_year, "day")]
    assert collect_sorted_rows(filtered_df, "start_ns", "selection") == expected


def test_leg_series_selects_direction_and_rejects_invalid_leg(spark, data_dir):
    write_table(data_dir, ICMP_OBSERVATIONS, b.ping("a"))
    series_df = inspection.leg_series(
        spark, data_dir, leg="xran_epc", direction="downlink"
    )
    assert collect_sorted_rows(series_df, "delta_ns") == [(350 * US,)]
    with pytest.raises(ValueError, match="no leg"):
        inspection.leg_series(spark, data_dir, leg="cloudlet_proc", direction="uplink")


def test_inspection_accepts_sequence_arrival_range_and_csv_dir(
    spark, data_dir, tmp_path
):
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        b.ping("a") + b.ping("b", delay_ns=b.DAY, without=[2]),
    )
    assert inspection.sequence_trace(spark, data_dir, sequence="b").count() == 7
    assert (
        inspection.probe_epoch_series(
            spark, data_dir, start=parse_utc("2024-10-21")
        ).count()
        == 7
    )
    inspection.seen_by_all_probes(spark, data_dir, csv_dir=tmp_path / "dump")
    assert (
        spark.read.csv(str(tmp_path / "dump"), header=True)
        .filter("sightings = 7")
        .count()
        == 7
    )


def test_flatten_settings_infers_keys_from_data(spark, data_dir):
    settings = ['{"b": "1", "a.b": "2"}', None, '{"b": "3", "c": null}']
    write_table(
        data_dir,
        PING_RUNS,
        [{"run_id": n, "settings": s} for n, s in enumerate(settings)],
    )
    flattened_df = run_sheet.flatten_settings(spark, data_dir, keys=[], prefixed=False)
    assert flattened_df.columns == ["run_id", "a.b", "b", "c", "key_count"]
    assert collect_sorted_rows(flattened_df) == [
        (0, "2", "1", None, 2),
        (1, *[None] * 4),
        (2, None, "3", None, 2),
    ]


def test_flatten_settings_handles_many_keys(spark, data_dir):
    settings = {f"key{n:04}": str(n) for n in range(1500)}
    write_table(data_dir, PING_RUNS, [{"run_id": 1, "settings": json.dumps(settings)}])
    flattened_df = run_sheet.flatten_settings(spark, data_dir, keys=[], prefixed=False)
    assert flattened_df.first().asDict() == {"run_id": 1, **settings, "key_count": 1500}


def test_flatten_json_preserves_number_formatting(spark):
    text = r'{"a": 0.0001, "b": 1e999, "c": [-0.12345678901234567890, {"d\"1": 2.50}], "e": "7 \\"}'
    df = spark.createDataFrame([(text,), ('{"a": 01}',), ("{1: 2}",)], "options string")
    assert collect_sorted_rows(
        flatten_json(df, "options").drop("options").dropna(how="all")
    ) == [("0.0001", "1e999", r'[-0.12345678901234567890,{"d\"1":2.50}]', "7 \\", 4)]


def test_flatten_json_supports_map_columns(spark):
    df = spark.sql("select map('a', 1, 'b', 2) as options")
    assert collect_sorted_rows(
        flatten_json(df, "options", ["b"]), "options_b", "key_count"
    ) == [("2", 2)]


def test_parse_timestamps_accepts_custom_pattern_and_time_zone(spark, data_dir):
    timestamp_strings = ["31.3.2024 02:30", "2024-03-31 02:30:00"]
    runs = [
        {"run_id": run_id, "started_text": text}
        for run_id, text in enumerate(timestamp_strings)
    ]
    write_table(data_dir, PING_RUNS, runs)
    parsed_df = run_sheet.parse_timestamps(
        spark, data_dir, zone="Asia/Tokyo", pattern="d.M.y HH:mm"
    )
    assert collect_sorted_rows(parsed_df, "run_id", "started_at") == [
        (0, parse_utc("2024-03-30 17:30")),
        (1, None),
    ]


def test_hop_summary_lists_hops_in_path_order(spark, history):
    summary = dashboards.hop_summary(spark, history).collect()
    assert tuple(row.hop for row in summary) == CORRECTED_NETWORK_HOPS


def test_colliding_inferred_keys_are_suffixed_and_round_trip_through_parquet(
    spark, medium_dir, tmp_path
):
    settings = '{"Band": "1", "band": "2", "band_2": "3", "ID": "4", "key_count": "5", "a.`b": "6"}'
    df = spark.createDataFrame([(7, settings)], "id int, settings string")
    flatten_json(df, "settings", prefixed=False).write.parquet(f"{tmp_path}/made up")
    assert spark.read.parquet(f"{tmp_path}/made up").drop(
        "settings"
    ).first().asDict() == {
        **{"id": 7, "Band": "1", "band_3": "2", "band_2": "3", "ID_2": "4"},
        **{"key_count": "5", "a.`b": "6", "key_count_2": 6},
    }
    flattened_df = run_sheet.flatten_settings(spark, medium_dir, keys=())
    flattened_df.write.parquet(f"{tmp_path}/found")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/found")
    ) == collect_sorted_rows(flattened_df)
