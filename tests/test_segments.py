"""Tests for the main segment jobs, using pings with hand-computed expected values."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hopscope.path import HOP_COLUMNS, PING_KEY
from hopscope.plans import segments as jobs
from hopscope.plans.captures import capture_replay
from hopscope.plans.dashboards import hop_summary
from hopscope.plans.polling import segments_incremental
from hopscope.plans.segments_sql import PATH_SIGHTINGS
from hopscope.sources.store import Store, Table
from hopscope.sources.tables import CLOCK_OFFSETS, ICMP_OBSERVATIONS, REJECTS, SEGMENTS
from tests.support import building as b
from tests.support.building import (
    MS,
    NOON,
    SECOND,
    US,
    ping,
    sample,
    sighting,
    write_table,
)
from tests.support.captures import write_ping_captures
from tests.support.comparing import collect_sorted_rows, run_sql


@pytest.fixture
def one_ping(data_dir) -> str:
    write_table(data_dir, ICMP_OBSERVATIONS, ping("a"))
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(NOON, 300 * US), sample(NOON + SECOND, 500 * US)],
    )
    return data_dir


def test_splits_ping_into_hops_and_corrects_clock_offset(spark, one_ping):
    assert collect_sorted_rows(
        jobs.segments_wide(spark, one_ping, zone="Asia/Kolkata")
    ) == [
        (1, "a", 1, NOON, NOON + 19_980 * US, 19_980 * US, *b.HOP_TIMES)
        + (2, 400 * US, 12 * MS, 7 * MS, "2024-10-20 17:30:00.000000")
    ]


def test_directional_output_uses_uplink_column_names_for_both_directions(
    spark, one_ping
):
    segments_df = jobs.segments_directional(spark, one_ping)
    assert collect_sorted_rows(
        segments_df, "direction", "xran_epc_ns", "cloudlet_proc_ns", "ue_xran_adjust_ns"
    ) == [
        ("downlink", 350 * US, 30 * US, 7 * MS),
        ("uplink", 300 * US, 0, 12 * MS),
    ]


def test_legacy_export_preserves_shifted_column_names(spark, one_ping):
    segments_df = jobs.segments_legacy_export(spark, one_ping)
    assert collect_sorted_rows(segments_df, "cloudlet_epc_s", "epc_cloudlet_s") == [
        (0.00003, 0.00018)
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.segments_wide,
        jobs.segments_directional,
        jobs.segments_legacy_export,
        jobs.rejected_sequences,
    ],
)
def test_rerun_adds_only_new_pings(spark, data_dir, store_dir, job):
    write_table(data_dir, ICMP_OBSERVATIONS, ping("a") + ping("b", without=[7]))
    initial_rows = collect_sorted_rows(job(spark, data_dir, store_dir))
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        ping("a", run_id=2) + ping("b", without=[7], run_id=2),
    )
    assert initial_rows
    assert collect_sorted_rows(job(spark, data_dir, store_dir)) == initial_rows + [
        (2, *row[1:]) for row in initial_rows
    ]


def test_malformed_pings_are_accepted_or_rejected_with_reason(spark, data_dir):
    observations = [
        *ping("no server", without=[3, 4]),
        *ping("no step", without=[6]),
        *ping("eight rows", without=[6]),
        sighting("eight rows", b.UNMATCHED_LINK, NOON),
        *ping("stray"),
        sighting("stray", b.UNMATCHED_LINK, NOON),
        *ping("two stations"),
        sighting("two stations", b.SECOND_LINK_OF_STEP_6, NOON),
        *ping("repeated") * 3,
        *ping("radio probe"),
        sighting("radio probe", ("xran", b.ENB, b.S1), NOON),
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, observations)
    accepted = collect_sorted_rows(
        jobs.segments_wide(spark, data_dir), "sequence", "offset_ns"
    )
    assert accepted == [("radio probe", 0), ("repeated", 0)]
    assert collect_sorted_rows(
        jobs.rejected_sequences(spark, data_dir).drop("run_id")
    ) == [
        ("eight rows", 191, 8, 1, "missing_step"),
        ("no server", 231, 6, 0, "missing_probe"),
        ("no step", 191, 7, 0, "missing_step"),
        ("stray", 255, 9, 1, "extra_rows"),
        ("two stations", 255, 9, 0, "extra_rows"),
    ]


def test_strict_uses_first_arrival_and_lenient_uses_earliest_capture(spark, one_ping):
    first_arrival = sighting("a", b.LINKS[1], NOON + 12_450 * US, delay_ns=0)
    write_table(one_ping, ICMP_OBSERVATIONS, [first_arrival])
    assert collect_sorted_rows(jobs.segments_wide(spark, one_ping), "ue_xran_ns") == [
        (12_450 * US,)
    ]
    lenient_df = jobs.step_deltas(spark, one_ping).filter("step = 1")
    assert collect_sorted_rows(lenient_df, "delta_ns") == [(12_400 * US,)]


def test_unions_per_probe_tables_by_column_name(spark, data_dir, tmp_path):
    paths = {
        probe: tmp_path / f"{probe}.parquet" for probe in ("ue", "core", "cloudlet")
    }
    for probe, path in paths.items():
        probe_table = pa.Table.from_pylist(
            [row for row in ping("a") if row["probe"] == probe]
        )
        columns = sorted(
            set(probe_table.column_names) - {"probe"}, reverse=probe == "core"
        )
        pq.write_table(probe_table.select(columns), path)
    segments_df = jobs.segments_wide(
        spark,
        tmp_path / "nothing",
        probe_paths=paths | {"xran": tmp_path / "missing.parquet"},
        topology_path=f"{data_dir}/topology.parquet",
    )
    assert collect_sorted_rows(segments_df, "sequence", "rtt_ns") == [
        ("a", 19_980 * US)
    ]


def test_since_midnight_excludes_ping_spanning_local_midnight(spark, data_dir):
    midnight = b.parse_epoch_ns("2024-10-19 15:00")
    pings = ping("across", midnight - 1) + ping("after", midnight)
    write_table(data_dir, ICMP_OBSERVATIONS, pings)
    as_of = b.parse_utc("2024-10-19 16:00")
    today_df = jobs.segments_since_midnight(
        spark, data_dir, as_of=as_of, zone="Asia/Tokyo"
    )
    assert collect_sorted_rows(today_df, "sequence") == [("after",)]


def test_sequence_counts_as_reused_only_when_gap_is_exceeded(spark, data_dir):
    gap_end_ns = NOON + b.STEP_TIMES[-1] + 10 * SECOND
    pings = (
        ping("a")
        + ping("a", gap_end_ns)
        + ping("b", without=[2])
        + ping("b", gap_end_ns + 1)
    )
    write_table(data_dir, ICMP_OBSERVATIONS, pings)
    segments_df = jobs.segments_reused_sequences(spark, data_dir)
    assert collect_sorted_rows(segments_df, "sequence", "use_no", "start_ns") == [
        ("a", 1, NOON),
        ("b", 2, gap_end_ns + 1),
    ]


def test_nearest_offset_lookup_has_nanosecond_precision(spark, data_dir):
    write_table(
        data_dir, CLOCK_OFFSETS, [sample(NOON, 1), sample(NOON + 100 * SECOND, 2)]
    )
    starts = [
        -60 * SECOND - 1,
        -60 * SECOND,
        50 * SECOND,
        50 * SECOND + 1,
        160 * SECOND + 1,
    ]
    pings = [
        row for n, start in enumerate(starts) for row in ping(str(n), NOON + start)
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, pings)
    corrected = collect_sorted_rows(
        jobs.segments_nearest_offset(spark, data_dir), "sequence", "offset_ns"
    )
    assert [offset for _, offset in corrected] == [None, 1, 1, 2, None]


def test_range_offset_uses_samples_between_first_and_last_ping_start_of_run(
    spark, data_dir
):
    pings = [*ping("a"), *ping("b", NOON + 2 * SECOND), *ping("c", NOON + 1, run_id=2)]
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        pings + ping("lost", NOON + 3 * SECOND, without=[7]),
    )
    offsets = {-1: 900, 0: 10, 1: None, 2: 15, 3: 900}
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(NOON + n * SECOND, offsets[n]) for n in offsets],
    )
    assert collect_sorted_rows(jobs.segments_range_offset(spark, data_dir)) == [
        (1, "a", 1, 2, 12.5, 12_399_987.5, 6_600_012.5),
        (1, "b", 1, 2, 12.5, 12_399_987.5, 6_600_012.5),
        (2, "c", 1, 0, 0, 12_400_000, 6_600_000),
    ]


def test_radio_hop_split_is_unaffected_by_radio_probe_clock_skew(spark, one_ping):
    skewed_ns = NOON + 40 * SECOND
    radio_packets = [
        ("a", b.ENB, b.S1, 12 * MS),
        ("a", b.S1, b.ENB, 14 * MS),
        ("b", b.ENB, b.S1, 0),
    ]
    rows = [
        sighting(sequence, ("xran", src, dst), skewed_ns + elapsed_ns)
        for sequence, src, dst, elapsed_ns in radio_packets
    ]
    write_table(one_ping, ICMP_OBSERVATIONS, rows + ping("b"))
    split_df = jobs.radio_hop_split(spark, one_ping)
    assert collect_sorted_rows(split_df) == [
        (1, "a", 19_980 * US, 17_980 * US, 1020 * US)
    ]


def test_only_pings_changed_by_late_observations_need_backfill(spark, one_ping):
    rows = [
        *ping("at the limit", delay_ns=30 * SECOND),
        *ping("late", delay_ns=30 * SECOND + US),
    ]
    rows += [
        *ping("changed"),
        sighting("changed", b.LINKS[0], NOON - US, delay_ns=-31 * SECOND),
    ]
    write_table(one_ping, ICMP_OBSERVATIONS, rows + ping("a", delay_ns=b.DAY))
    unwritten_df = jobs.unwritten_segments(spark, one_ping)
    assert collect_sorted_rows(unwritten_df, "sequence", "start_ns") == [
        ("changed", NOON - US),
        ("late", NOON),
    ]


def test_polling_waits_for_in_flight_pings_and_recovers_from_interruption(
    spark, data_dir, store_dir, monkeypatch
):
    cutoffs = [b.parse_utc("2024-10-20 12:00"), b.parse_utc("2024-10-20 13:00")]
    early_ns = NOON - 60 * SECOND
    pings = [
        *ping("early", early_ns),
        *ping("in flight", NOON - 15 * MS),
        *ping("too late", early_ns, without=[7]),
        sighting("too late", b.LINKS[7], early_ns, delay_ns=90 * SECOND),
        *ping("unfinished", NOON + 3590 * SECOND, without=[7]),
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, pings)
    original_append = Table.append

    def fail_on_rejects_append(table, *args):
        if table.spec is REJECTS:
            raise InterruptedError
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", fail_on_rejects_append)
        segments_incremental(spark, data_dir, store_dir, cuts=cutoffs[:1], close=False)
    for _ in range(2):
        status_df = segments_incremental(
            spark, data_dir, store_dir, cuts=cutoffs[1:], close=False
        )
    assert collect_sorted_rows(status_df, "sequence", "status", "poll") == [
        ("early", "stored", 1),
        ("in flight", "stored", 2),
        ("too late", "rejected", 1),
    ]
    stored_df = Store(spark, store_dir).table(SEGMENTS).read()
    assert collect_sorted_rows(stored_df, "xran_epc_ns") == [(300 * US,)] * 2
    final_df = segments_incremental(spark, data_dir, store_dir, cuts=[])
    assert collect_sorted_rows(final_df.filter("poll = 3"), "sequence", "status") == [
        ("unfinished", "rejected")
    ]


def test_polling_finds_backdated_pings_and_skips_fully_processed_files(
    spark, one_ping, store_dir
):
    def poll(*times: str, close: bool = False) -> list[tuple]:
        cutoffs = [b.parse_utc(f"2024-10-20 {time}") for time in times]
        status_df = segments_incremental(
            spark, one_ping, store_dir, cuts=cutoffs, close=close
        )
        return collect_sorted_rows(status_df, "sequence", "poll")

    assert poll("12:10") == [("a", 1)]
    b.corrupt_files(f"{one_ping}/icmp_observations.parquet")
    write_table(one_ping, ICMP_OBSERVATIONS, ping("a") + ping("b", NOON + 300 * SECOND))
    assert poll("12:20") == [("a", 1), ("b", 2)]
    for poll_number, sequence in enumerate("cd", start=3):
        write_table(one_ping, ICMP_OBSERVATIONS, ping(sequence, NOON - b.DAY))
        assert poll(close=True)[-1] == (sequence, poll_number)


def test_polling_incrementally_reads_store_written_by_capture_replay(
    spark, data_dir, tmp_path
):
    for sequence, minute in ((1, 0), (2, 5)):
        write_ping_captures(
            tmp_path / "captures", sequence, NOON + minute * 60 * SECOND
        )
        capture_replay(spark, data_dir, data_dir, capture_dir=tmp_path / "captures")
        cutoff = b.parse_utc(f"2024-10-20 12:{sequence}0")
        status_df = segments_incremental(
            spark, data_dir, data_dir, cuts=[cutoff], close=False
        )
    b.corrupt_files(f"{data_dir}/icmp_observations")
    assert collect_sorted_rows(
        segments_incremental(spark, data_dir, data_dir, cuts=[])
    ) == collect_sorted_rows(status_df)
    assert collect_sorted_rows(status_df, "sequence", "poll") == [
        ("1/256", 1),
        ("2/512", 2),
    ]


def test_segments_wide_supports_time_range_and_per_run_correction(spark, data_dir):
    pings = [row for n in range(4) for row in ping(str(n), NOON + n * 60 * SECOND)]
    write_table(data_dir, ICMP_OBSERVATIONS, pings)
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(NOON + n * 60 * SECOND, 10**n) for n in range(4)],
    )
    time_range = {
        "start": b.parse_utc("2024-10-20 12:01"),
        "end": b.parse_utc("2024-10-20 12:03"),
    }
    stored_df = jobs.segments_wide(
        spark, data_dir, data_dir, correction="run", **time_range
    )
    assert collect_sorted_rows(stored_df, "sequence", "offset_ns") == [
        ("1", 55),
        ("2", 55),
    ]
    summary_df = hop_summary(spark, data_dir).filter("hop = 'ue_xran_adjust'")
    assert collect_sorted_rows(summary_df, "samples", "median_ms") == [(2, 12.399945)]


def test_backfill_processes_days_independently_and_matches_daily_runs(
    spark, data_dir, store_dir
):
    midnight = b.parse_epoch_ns("2024-10-21 04:00")
    next_noon = NOON + b.DAY
    first_day_rows = (
        ping("twice") + ping("retried", without=[7]) + ping("across", midnight - 1)
    )
    write_table(data_dir, ICMP_OBSERVATIONS, first_day_rows)
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        ping("twice", midnight) + ping("retried", next_noon),
    )
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [sample(NOON, 1), sample(midnight, 5), sample(next_noon, 9)],
    )
    days = [date(2024, 10, 20), date(2024, 10, 21)]
    expected = [("retried", days[1], 1, 9), ("twice", days[0], 1, 1)]
    columns = ("sequence", "local_date", "offset_samples", "offset_ns")
    assert (
        collect_sorted_rows(jobs.segments_daily_backfill(spark, data_dir), *columns)
        == expected
    )
    for day, expected_cumulative in [
        (days[0], expected[1:]),
        (days[1], expected),
        (days[0], expected),
    ]:
        stored_df = jobs.segments_daily_backfill(
            spark, data_dir, store_dir, first_day=day, last_day=day
        )
        assert collect_sorted_rows(stored_df, *columns) == expected_cumulative


def test_hops_sum_to_rtt_and_every_ping_is_stored_or_rejected(spark, medium_dir):
    stored_df = jobs.segments_wide(spark, medium_dir)
    rejected_df = jobs.rejected_sequences(spark, medium_dir)
    pings = run_sql(
        f"SELECT DISTINCT run_id, sequence FROM {PATH_SIGHTINGS}", medium_dir
    )
    assert sorted(
        collect_sorted_rows(stored_df, *PING_KEY)
        + collect_sorted_rows(rejected_df, *PING_KEY)
    ) == collect_sorted_rows(pings)
    assert stored_df.filter(f"{' + '.join(HOP_COLUMNS)} != rtt_ns").isEmpty()
    offset_cancels = "ue_xran_adjust_ns + xran_ue_adjust_ns = ue_xran_ns + xran_ue_ns"
    assert stored_df.filter(offset_cancels).count() == stored_df.count()
