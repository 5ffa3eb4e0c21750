"""Tests that streaming output is unaffected by input batching, interruptions and restarts."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.errors import StreamingQueryException

from hopscope.plans import maintenance
from hopscope.sources.files import Folder
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    BUCKET_PINGS,
    BUCKET_STATS,
    CLOCK_LOGS,
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    PACKETS,
    SEGMENTS,
    UNCOUNTED_PINGS,
)
from hopscope.streaming import (
    collectors,
    collectors_sql,
    live,
    live_sql,
    polled,
    polled_sql,
)
from tests.support import building as b
from tests.support.building import MINUTE, NOON, SECOND, ping, sighting, write_table
from tests.support.captures import write_ping_captures
from tests.support.comparing import assert_same_rows, collect_sorted_rows, run_sql

pytestmark = pytest.mark.usefixtures("few_partitions")


def split_by_arrival(rows: list[dict], num_files: int) -> list[list[dict]]:
    """Split rows into files by arrival order, keeping rows with the same ingest_ts together."""

    def get_ingest_ts(row: dict):
        return row["ingest_ts"]

    batches = [[] for _ in range(num_files)]
    for _, group in groupby(sorted(rows, key=get_ingest_ts), get_ingest_ts):
        batches[sum(map(len, batches)) * num_files // len(rows)] += group
    return batches


def read_open_pings(spark, store_dir: str, job: str) -> list[tuple]:
    state_df = spark.read.format("statestore").load(
        f"{store_dir}/streams/{job}/checkpoint"
    )
    return collect_sorted_rows(state_df.select("key.sequence").dropna())


@pytest.fixture
def stop_at_a_write(monkeypatch):
    """Interrupt a job's next write, just before or just after the rows become visible."""
    original_move = Folder.move

    def inject_failure(*, exposed: bool) -> None:
        def move_and_interrupt(folder: Folder, name: str, target: str) -> None:
            is_target_visible = not target.startswith("_")
            if exposed or not is_target_visible:
                original_move(folder, name, target)
            if is_target_visible:
                monkeypatch.undo()
                raise InterruptedError("stopped for the test")

        monkeypatch.setattr(Folder, "move", move_and_interrupt)

    return inject_failure


@pytest.mark.parametrize(
    ("job", "source", "statement"),
    [
        (collectors.stream_observations, PACKETS, collectors_sql.STREAM_OBSERVATIONS),
        (collectors.stream_offsets, CLOCK_LOGS, collectors_sql.STREAM_OFFSETS),
        (collectors.stream_dedup, ICMP_OBSERVATIONS, collectors_sql.STREAM_DEDUP),
        (
            collectors.stream_probe_liveness,
            ICMP_OBSERVATIONS,
            collectors_sql.STREAM_PROBE_LIVENESS,
        ),
        (live.stream_segments, ICMP_OBSERVATIONS, live_sql.STREAM_SEGMENTS),
        (live.stream_rejects, ICMP_OBSERVATIONS, live_sql.STREAM_REJECTS),
        (live.stream_bucket_stats, ICMP_OBSERVATIONS, live_sql.STREAM_BUCKET_STATS),
        (
            polled.stream_filtered_offsets,
            ICMP_OBSERVATIONS,
            polled_sql.STREAM_FILTERED_OFFSETS,
        ),
        (
            polled.stream_dashboard_refresh,
            ICMP_OBSERVATIONS,
            polled_sql.STREAM_DASHBOARD_REFRESH,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_matches_sql_with_small_batches_and_restart(
    spark, awkward_dir, data_dir, store_dir, stop_at_a_write, job, source, statement
):
    write_table(data_dir, CLOCK_OFFSETS, b.read_rows(awkward_dir, CLOCK_OFFSETS))
    rows = b.read_rows(awkward_dir, source)
    unordered_batches = [rows[start::3] for start in range(3)]
    for batch in (
        split_by_arrival(rows, 3) if source is ICMP_OBSERVATIONS else unordered_batches
    ):
        write_table(data_dir, source, batch)
    stop_at_a_write(exposed=True)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, store_dir, max_files=1, every=timedelta(milliseconds=100))
    resumed_df = job(spark, data_dir, store_dir, max_files=1)
    assert_same_rows(resumed_df, run_sql(statement, data_dir))


def test_ping_state_is_retained_for_on_time_observations_then_evicted(
    spark, data_dir, store_dir
):
    def ingest_and_get_rejects(*observations: dict) -> list[tuple]:
        write_table(data_dir, ICMP_OBSERVATIONS, list(observations))
        return collect_sorted_rows(
            live.stream_rejects(spark, data_dir, store_dir, close=False), "sequence"
        )

    # Worst case: one observation has the maximum allowed lateness, another the maximum forward clock skew.
    deadline_ns = NOON + b.STEP_TIMES[6] + 10 * SECOND
    delayed_row = sighting("slow", b.LINKS[7], deadline_ns, delay_ns=30 * SECOND)
    clock_ahead_row = sighting(
        "ahead", b.LINKS[0], deadline_ns + MINUTE, delay_ns=-30 * SECOND
    )
    assert (
        ingest_and_get_rejects(
            *ping("slow", without=[7]), *ping("lost", without=[7]), clock_ahead_row
        )
        == []
    )
    assert read_open_pings(spark, store_dir, "rejects") == [
        ("ahead",),
        ("lost",),
        ("slow",),
    ]
    assert ingest_and_get_rejects(delayed_row, *ping("next", NOON + 10 * MINUTE)) == [
        ("ahead",),
        ("lost",),
    ]
    assert read_open_pings(spark, store_dir, "rejects") == [("next",)]


def test_closed_stream_resumes_without_losing_or_duplicating_pings(
    spark, data_dir, store_dir
):
    starts = [NOON, NOON + 5 * SECOND, NOON + MINUTE]
    for num_delivered in range(1, 4):
        pings = [
            row
            for start in starts[:num_delivered][-2:]
            for row in ping(str(start), start)
        ]
        write_table(data_dir, ICMP_OBSERVATIONS, pings)
        stored_df = live.stream_segments(spark, data_dir, store_dir)
    assert collect_sorted_rows(stored_df, "start_ns") == [(start,) for start in starts]


def test_out_of_order_pings_are_logged_and_stored(spark, data_dir, store_dir, caplog):
    for start in (NOON, NOON - 10 * MINUTE):
        write_table(data_dir, ICMP_OBSERVATIONS, ping("a", start))
        stored_df = live.stream_segments(spark, data_dir, store_dir, close=False)
    assert "8 sightings came out of order" in caplog.text
    assert collect_sorted_rows(stored_df, "start_ns") == [(NOON - 10 * MINUTE,)]


def test_bucket_waits_for_open_ping_and_is_written_once(
    spark, data_dir, store_dir, caplog
):
    def run_and_get_counts(**options) -> list[int]:
        stats_df = live.stream_bucket_stats(spark, data_dir, store_dir, **options)
        return [
            count
            for _, count in collect_sorted_rows(
                stats_df.filter("hop = 'ue_xran'"), "bucket", "samples"
            )
        ]

    def read_sequences(spec) -> list[str]:
        return [
            sequence
            for (sequence,) in collect_sorted_rows(
                Store(spark, store_dir).table(spec).read(), "sequence"
            )
        ]

    duplicates = [
        sighting("straggler", b.LINKS[7], NOON + n * 9 * SECOND) for n in range(1, 40)
    ]
    on_time_pings = [
        *ping("early", NOON - MINUTE),
        *ping("prompt"),
        *ping("later", NOON + 3 * MINUTE),
    ]
    latest_ping = ping("newest", NOON + 6 * MINUTE)
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        [*on_time_pings, *ping("straggler"), *duplicates, *latest_ping],
    )
    assert (run_and_get_counts(close=False), read_sequences(BUCKET_PINGS)) == (
        [1],
        ["later", "prompt"],
    )
    assert (run_and_get_counts(), read_sequences(BUCKET_PINGS)) == ([1, 2, 1, 1], [])

    pings_after_close = ping("shut out", NOON + 6 * MINUTE + SECOND) + ping(
        "next", NOON + 7 * MINUTE
    )
    write_table(data_dir, ICMP_OBSERVATIONS, pings_after_close)
    assert (run_and_get_counts(), read_sequences(UNCOUNTED_PINGS)) == (
        [1, 2, 1, 1, 1],
        ["shut out"],
    )
    assert "1 pings came after their bucket was closed" in caplog.text
    assert not Folder(spark, store_dir).exists(f"_retired/{BUCKET_STATS.name}")


def test_interruption_before_write_is_visible_causes_no_downstream_duplicates(
    spark, data_dir, tmp_path, stop_at_a_write
):
    write_ping_captures(tmp_path / "captures", 1, NOON)
    stop_at_a_write(exposed=False)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        collectors.stream_captures(
            spark, data_dir, data_dir, capture_dir=tmp_path / "captures"
        )
    stored_df = collectors.stream_captures(
        spark, data_dir, data_dir, capture_dir=tmp_path / "captures"
    )
    status_df = collectors.stream_probe_liveness(spark, data_dir)
    assert (
        stored_df.count()
        == sum(count for (count,) in collect_sorted_rows(status_df, "sightings"))
        == 8
    )


def test_streams_skip_expired_purged_and_already_processed_rows(
    spark, data_dir, store_dir
):
    def count_observations(*store_args: str) -> int:
        status_df = collectors.stream_probe_liveness(spark, store_dir, *store_args)
        return sum(count for (count,) in collect_sorted_rows(status_df, "sightings"))

    write_table(
        data_dir, ICMP_OBSERVATIONS, ping("old") + ping("new", NOON + 10 * MINUTE)
    )
    maintenance.store_restore(spark, data_dir, store_dir)
    assert count_observations(store_dir) == 16
    maintenance.retention_expire(
        spark, store_dir, store_dir, as_of=b.parse_utc("2024-11-19 12:05")
    )
    assert (count_observations(), count_observations(store_dir)) == (8, 16)
    maintenance.table_purge(spark, store_dir, store_dir, everything=True)
    assert collectors.stream_dedup(spark, store_dir).isEmpty()


def test_dedup_drops_weeks_late_duplicates_without_scanning_other_id_buckets(
    spark, data_dir, store_dir
):
    history = [
        row for run_id in range(0, 20_000, 1000) for row in ping("a", run_id=run_id)
    ]
    write_table(data_dir, ICMP_OBSERVATIONS, history)
    collectors.stream_dedup(spark, data_dir, store_dir)
    b.corrupt_files(store_dir, "id_bucket=[!0]*/*/*.parquet")
    late_rows = ping("a", run_id=1000, delay_ns=40 * b.DAY) + ping("b", run_id=1000)
    write_table(data_dir, ICMP_OBSERVATIONS, late_rows)
    collectors.stream_dedup(spark, data_dir, store_dir)
    stored_df = spark.read.schema("run_id long, sequence string").parquet(
        f"{store_dir}/first_arrivals"
    )
    counts_df = stored_df.filter("id_bucket = 0").groupBy("run_id", "sequence").count()
    assert collect_sorted_rows(counts_df) == [
        (0, "a", 8),
        (1000, "a", 8),
        (1000, "b", 8),
    ]


def test_ping_retains_clock_correction_from_write_time(spark, data_dir, store_dir):
    write_table(
        data_dir,
        CLOCK_OFFSETS,
        [b.sample(NOON, 100_000), b.sample(NOON, 7, device_id=2)],
    )
    write_table(data_dir, ICMP_OBSERVATIONS, ping("first"))
    live.stream_live_correction(spark, data_dir, store_dir)
    clock_log = b.make_clock_log(
        1, b.make_chrony_line("2024-10-20T08:05:00-04:00", "+500us")
    )
    write_table(data_dir, CLOCK_LOGS, [clock_log])
    later_pings = ping("second", NOON + 10 * MINUTE) + ping(
        "silent", NOON + 10 * MINUTE, device_id=2
    )
    write_table(data_dir, ICMP_OBSERVATIONS, later_pings)
    stored_df = live.stream_live_correction(spark, data_dir, store_dir)
    assert collect_sorted_rows(
        stored_df, "sequence", "offset_samples", "offset_ns", "ue_xran_adjust_ns"
    ) == [
        ("first", 1, 100_000, 12_300_000),
        ("second", 2, 300_000, 12_100_000),
        ("silent", 1, 7, 12_399_993),
    ]
    assert Store(spark, store_dir).table(CLOCK_OFFSETS).read().count() == 3
    assert not spark.streams.active


def test_long_running_streams_can_be_chained_through_store(spark, data_dir, tmp_path):
    capture_dir = tmp_path / "captures"
    capture_dir.mkdir()
    segments_table = Store(spark, data_dir).table(SEGMENTS)
    trigger_options = {"every": timedelta(milliseconds=200)}

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                live.stream_live_correction,
                spark,
                data_dir,
                data_dir,
                **trigger_options,
            ),
            pool.submit(
                collectors.stream_captures,
                spark,
                data_dir,
                data_dir,
                capture_dir=capture_dir,
                **trigger_options,
            ),
        ]
        try:
            b.wait_until(lambda: len(spark.streams.active) == 3, *futures)
            write_ping_captures(tmp_path / "upload", 1, NOON)
            write_ping_captures(tmp_path / "upload", 2, NOON + 10 * MINUTE)
            (tmp_path / "upload").rename(capture_dir / "upload")
            b.wait_until(segments_table.exists, *futures)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [future.exception() for future in futures] == [None, None]
    assert collect_sorted_rows(segments_table.read(), "sequence", "rtt_ns") == [
        ("1/256", b.STEP_TIMES[-1])
    ]
