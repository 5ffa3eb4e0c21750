"""Tests that chained batch jobs, streams and restores on one store never lose or duplicate rows."""

from pathlib import Path

import pytest

from hopscope.path import PING_KEY
from hopscope.plans import captures, maintenance, probes, segments
from hopscope.sources.readers import read_table
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    ICMP_OBSERVATIONS,
    OVERTAKEN_SIGHTINGS,
    PACKETS,
    REJECTS,
    UNCOUNTED_PINGS,
    to_ddl,
)
from hopscope.streaming import collectors, live, polled
from hopscope.streaming.handover import stream_handover
from tests.support import building as b
from tests.support.building import DAY, MINUTE, NOON, make_packet, ping, write_table
from tests.support.captures import write_ping_captures
from tests.support.comparing import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("few_partitions")


def store_sightings(spark, store_dir: str, *batches: list[dict]) -> None:
    table = Store(spark, store_dir).table(ICMP_OBSERVATIONS)
    for rows in batches:
        table.append(spark.createDataFrame(rows, to_ddl(ICMP_OBSERVATIONS.columns)))


def clone_store_via_snapshot(spark, store_dir: str, **options) -> str:
    """Snapshot the store, restore it to a new directory, and return the new path."""
    maintenance.store_snapshot(spark, store_dir, store_dir, **options)
    (snapshot,) = Path(store_dir, "snapshots").iterdir()
    maintenance.store_restore(spark, snapshot, f"{store_dir}-restored")
    return f"{store_dir}-restored"


@pytest.mark.parametrize(
    "job",
    [
        live.stream_segments,
        live.stream_rejects,
        live.stream_bucket_stats,
        collectors.stream_dedup,
        polled.stream_dashboard_refresh,
    ],
)
def test_max_files_does_not_affect_results_for_store_input(spark, data_dir, job):
    rows = (
        ping("a")
        + ping("lost", without=[7])
        + ping("a", NOON + DAY)
        + ping("b", NOON + DAY)
    )
    # Each append writes one file per date and probe partition. The UE rows are loaded last.
    ue_rows = [row for row in rows if row["probe"] == "ue"]
    store_sightings(
        spark, data_dir, [row for row in rows if row not in ue_rows], ue_rows
    )
    expected = job(spark, data_dir).toArrow()
    assert expected.num_rows
    assert_same_rows(job(spark, data_dir, max_files=1), expected)


def test_rate_limited_backlog_leaves_only_latest_pings_pending(
    spark, data_dir, store_dir
):
    def run_stream() -> list[tuple]:
        pings_df = live.stream_segments(
            spark, data_dir, store_dir, max_files=4, close=False
        )
        return collect_sorted_rows(pings_df, "sequence")

    store_sightings(spark, data_dir, ping("a") + ping("b", NOON + DAY))
    assert run_stream() == [("a",)]
    b.corrupt_files(f"{data_dir}/{ICMP_OBSERVATIONS.name}")
    store_sightings(spark, data_dir, ping("c", NOON + 2 * DAY))
    assert run_stream() == [("a",), ("b",)]


@pytest.mark.parametrize(
    ("batch_job", "stream", "sequences"),
    [
        (segments.segments_wide, live.stream_segments, ["a", "b"]),
        (segments.segments_wide, live.stream_live_correction, ["a", "b"]),
        (segments.segments_wide, polled.stream_filtered_offsets, ["a", "b"]),
        (segments.rejected_sequences, live.stream_rejects, ["lost a", "lost b"]),
    ],
)
def test_stream_skips_pings_written_by_batch_job(
    spark, data_dir, batch_job, stream, sequences
):
    for job, sequence, start_ns in (
        (batch_job, "a", NOON),
        (stream, "b", NOON + MINUTE),
    ):
        rows = ping(sequence, start_ns) + ping(
            f"lost {sequence}", start_ns, without=[7]
        )
        write_table(data_dir, ICMP_OBSERVATIONS, rows)
        stored_df = job(spark, data_dir, data_dir)
    assert [
        sequence for (sequence,) in collect_sorted_rows(stored_df, "sequence")
    ] == sequences


def test_streams_resume_after_restore(spark, data_dir, store_dir):
    jobs = (
        live.stream_rejects,
        live.stream_bucket_stats,
        polled.stream_dashboard_refresh,
    )
    write_table(data_dir, ICMP_OBSERVATIONS, ping("a") + ping("lost", without=[7]))
    assert [job(spark, data_dir, store_dir).count() for job in jobs] == [1, 7, 6]
    write_table(data_dir, ICMP_OBSERVATIONS, ping("b", NOON + MINUTE))
    restored_dir = clone_store_via_snapshot(spark, store_dir)
    rejects_df, *reports = (job(spark, data_dir, restored_dir) for job in jobs)
    assert rejects_df.count() == 1
    assert [collect_sorted_rows(report_df, "samples") for report_df in reports] == [
        [(1,)] * 14,
        [(1,)] * 12,
    ]
    assert read_table(spark, restored_dir, UNCOUNTED_PINGS).isEmpty()


def test_captures_are_ingested_exactly_once_across_jobs_and_restores(
    spark, data_dir, store_dir, tmp_path
):
    options = {"capture_dir": tmp_path / "captures"}
    write_ping_captures(tmp_path / "captures", 1, NOON)
    assert captures.capture_replay(spark, data_dir, store_dir, **options).count() == 8
    write_ping_captures(tmp_path / "captures", 2, NOON)
    assert (
        collectors.stream_captures(spark, data_dir, store_dir, **options).count() == 16
    )
    assert captures.capture_replay(spark, data_dir, store_dir, **options).count() == 16
    write_ping_captures(tmp_path / "captures", 3, NOON)
    observations_only_dir = clone_store_via_snapshot(
        spark, store_dir, tables=[ICMP_OBSERVATIONS.name]
    )
    assert (
        collectors.stream_captures(
            spark, data_dir, observations_only_dir, **options
        ).count()
        == 24
    )


def test_observation_stream_skips_batch_frames_but_keeps_streamed_duplicates(
    spark, data_dir, store_dir
):
    write_table(data_dir, PACKETS, [make_packet(1), make_packet(2, tcp_seq=5)])
    probes.probe_icmp_ingest(spark, data_dir, store_dir)
    probes.probe_tcp_ingest(spark, data_dir, store_dir)
    for _ in range(2):
        write_table(data_dir, PACKETS, [make_packet(3)])
        stored_df = collectors.stream_observations(spark, data_dir, store_dir)
    assert collect_sorted_rows(stored_df, "frame_no") == [(1,), (2,), (3,), (3,)]


def test_on_time_observations_are_persisted_even_behind_watermark(
    spark, data_dir, store_dir, caplog
):
    def process_batch(observations: list[dict], close: bool = False) -> None:
        write_table(data_dir, ICMP_OBSERVATIONS, observations)
        live.stream_rejects(spark, data_dir, store_dir, close=close)

    # A window ends 10 seconds after its observation, and the watermark delay is 61 seconds.
    cutoff_ns = NOON - 71 * b.SECOND
    boundary_rows = [
        b.sighting(sequence, b.LINKS[0], cutoff_ns + ns)
        for sequence, ns in (("at", 0), ("after", 1))
    ]
    process_batch([b.sighting("first", b.LINKS[0], NOON)])
    process_batch(
        [*boundary_rows, *ping("old", NOON - 10 * MINUTE), *ping("late", delay_ns=DAY)]
    )
    process_batch([], close=True)
    out_of_order_df = (
        read_table(spark, store_dir, OVERTAKEN_SIGHTINGS)
        .groupBy("job", "sequence")
        .count()
    )
    assert collect_sorted_rows(out_of_order_df) == [
        ("rejects", "at", 1),
        ("rejects", "old", 8),
    ]
    rejected_rows = collect_sorted_rows(
        read_table(spark, store_dir, REJECTS), "sequence"
    )
    assert rejected_rows == [("after",), ("at",), ("first",)]
    assert "9 sightings came out of order" in caplog.text


def test_backfilled_probe_data_completes_pings_on_next_stream_run(spark, data_dir):
    store_sightings(spark, data_dir, ping("a", without=[3, 4]) + ping("b", NOON + DAY))
    assert collect_sorted_rows(
        live.stream_segments(spark, data_dir, data_dir), "sequence"
    ) == [("b",)]
    store_sightings(spark, data_dir, ping("a")[3:5])
    assert collect_sorted_rows(
        live.stream_segments(spark, data_dir, data_dir), "sequence"
    ) == [("a",), ("b",)]


def test_handover_preserves_rows_from_earlier_stages(spark, data_dir, tmp_path):
    first_ns, second_ns, third_ns = (NOON + days * DAY for days in (-10, 0, 10))
    unmatched_row = b.sighting(
        "spoilt", b.UNMATCHED_LINK, b.parse_epoch_ns("2024-10-15"), delay_ns=0
    )
    rows = [
        *ping("reused", first_ns),
        *ping("reused", second_ns),
        *ping("new", third_ns),
        unmatched_row,
    ]
    write_table(
        data_dir,
        ICMP_OBSERVATIONS,
        rows + ping("spoilt", unmatched_row["epoch_ns"] - b.SECOND),
    )
    for _ in range(2):
        stored_df = stream_handover(
            spark, data_dir, tmp_path / "old", restore_dir=tmp_path / "new"
        )
    assert collect_sorted_rows(stored_df, *PING_KEY, "stage") == [
        (1, "new", 3),
        (1, "reused", 1),
        (1, "reused", 2),
        (1, "spoilt", 1),
    ]
