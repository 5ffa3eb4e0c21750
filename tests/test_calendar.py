"""Tests for local times and run sheet dates and labels, using hand-computed expected results."""

from datetime import datetime

from hopscope.plans import local_time, run_sheet
from hopscope.sources.tables import ICMP_OBSERVATIONS, PING_RUNS, SEGMENT_ARCHIVE
from tests.support import building as b
from tests.support.building import write_table
from tests.support.comparing import collect_sorted_rows


def write_runs(data_dir: str, columns: tuple[str, ...], *rows: tuple) -> None:
    runs = [
        {"run_id": run_id, **dict(zip(columns, row))} for run_id, row in enumerate(rows)
    ]
    write_table(data_dir, PING_RUNS, runs)


def test_ambiguous_dst_times_differ_only_by_utc_offset(spark, data_dir):
    times = [b.parse_epoch_ns(f"2024-11-03 {hour}:30") + 1999 for hour in ("05", "06")]
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        [b.sighting("a", b.LINKS[0], epoch_ns) for epoch_ns in times],
    )
    columns = ("time_us", "htime", "dashed", "utc_offset_minutes", "arrived_second")
    formatted_times = ("2024-11-03 01:30:00.000001", "2024-11-03-01-30-00-000001")
    assert collect_sorted_rows(
        local_time.local_time_columns(spark, data_dir), *columns
    ) == [
        (1730611800_000001, *formatted_times, -240, b.parse_utc("2024-11-03 05:30")),
        (1730615400_000001, *formatted_times, -300, b.parse_utc("2024-11-03 06:30")),
    ]


def test_year_and_quarter_roll_over_at_local_midnight(spark, data_dir):
    new_year = b.parse_epoch_ns("2024-01-01 05:00")
    write_table(
        data_dir,
        SEGMENT_ARCHIVE,
        [b.make_archived_segment(new_year - 1), b.make_archived_segment(new_year)],
    )
    assert collect_sorted_rows(
        local_time.calendar_columns(spark, data_dir).drop("run_id", "sequence")
    ) == [
        (new_year - 1, 23, 12, 4, 2023, 1, 2023),
        (new_year, 0, 1, 1, 2024, 2, 2023),
    ]


def test_booked_hour_rounds_half_even_and_uses_hour_ending_convention(spark, data_dir):
    write_runs(
        data_dir,
        ("booked_date", "booked_hour", "booked_interval", "booked_minute"),
        ("2/29/2024", " 2.5 ", 4, 7),
        ("02/29/2024", "23.5", None, 59),
        ("2/29/2024", "+1", None, 60),
        ("2/29/2023", "1", 1, None),
        ("2/29/2024", "0.5", 1, None),
        ("2/29/2024", "1e1", 1, None),
        ("2/29/2024", None, 1, None),
    )
    assert collect_sorted_rows(run_sheet.hour_ending_timestamps(spark, data_dir)) == [
        (0, datetime(2024, 2, 29, 1), datetime(2024, 2, 29, 1, 45)),
        (1, datetime(2024, 2, 29, 23), datetime(2024, 2, 29, 23, 59)),
        (2, datetime(2024, 2, 29), None),
        (3, None, None),
        (4, None, None),
    ]


def test_serial_dates_round_to_microseconds_then_floor_to_seconds(spark, data_dir):
    serials = (
        25569.5,
        -1.25,
        1 - 1e-12,
        1 - 1e-10,
        100_000,
        100_000.1,
        float("nan"),
        None,
    )
    write_runs(data_dir, ("ended_serial",), *((serial,) for serial in serials))
    assert [
        ended_at
        for _, ended_at in collect_sorted_rows(run_sheet.serial_dates(spark, data_dir))
    ] == [
        datetime(1970, 1, 1, 12),
        datetime(1899, 12, 28, 18),
        datetime(1899, 12, 31),
        datetime(1899, 12, 30, 23, 59, 59),
        datetime(2173, 10, 14),
        *[None] * 3,
    ]


def test_row_labels_skip_nulls_and_keep_empty_strings(spark, data_dir):
    columns = ("site", "mobility", "traffic", "booked_interval", "note")
    write_runs(data_dir, columns, (" Yard", None, "", 2, "é,\nx"), ())
    assert collect_sorted_rows(run_sheet.row_labels(spark, data_dir)) == [
        (0, " Yard, , 2, é,\nx"),
        (1, ""),
    ]
