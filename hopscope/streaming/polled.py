"""Poll-based streaming version of the main job, and the live dashboards built on it.

Unlike the jobs in :mod:`hopscope.streaming.live`, these write a ping within one ``interval`` of its
last observation, regardless of probe clocks, and accept each sequence number once per run. Polls
are driven by ``ingest_ts``, never the system clock, so a backlog produces the same rows as a live
run. With ``close`` disabled, polls that could still receive observations wait for the next run.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from hopscope import defaults
from hopscope.functions.numbers import floor_to
from hopscope.functions.times import NS_PER_US, ns_to_datetime, nanoseconds
from hopscope.operators import reports
from hopscope.operators.forms import with_start_text
from hopscope.operators.polls import PollSchedule
from hopscope.path import CORRECTED_HOPS, CORRECTION_COLUMNS, PING_KEY, TIME_COLUMNS
from hopscope.plans.polling import PollCorrection, build_poll_corrector
from hopscope.sources.readers import read_table
from hopscope.sources.spans import Span
from hopscope.sources.store import Batch, Store
from hopscope.sources.tables import (
    DASHBOARD_PINGS,
    DASHBOARD_REJECTS,
    DASHBOARD_UPDATES,
    REJECTS,
    SEGMENTS,
    TOPOLOGY,
)
from hopscope.streaming.collectors import start_capture_collector
from hopscope.streaming.polling import PollJob
from hopscope.streaming.runner import await_any_termination

__all__ = [
    "dashboard_view",
    "stream_capture_to_dashboard",
    "stream_dashboard_refresh",
    "stream_filtered_offsets",
]


def stream_filtered_offsets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: timedelta = defaults.POLL_INTERVAL,
    grace: timedelta = defaults.ALLOWED_LATENESS,
    correction: PollCorrection = "poll",
    zone: str = defaults.TIMEZONE,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Write each poll's new pings, corrected with the clock samples taken while they were sent.

    The ``device`` correction uses all of a device's samples instead. A ping still incomplete
    ``grace`` after its first observation goes to ``rejects``. Pings already in either table are
    skipped.
    """
    store = Store(spark, store_dir)
    PollJob(
        store,
        "polls",
        every,
        topology=read_table(spark, data_dir, TOPOLOGY),
        pings=SEGMENTS,
        rejects=REJECTS,
        schedule=PollSchedule(interval, grace),
        finish=_make_segment_transform(
            build_poll_corrector(spark, data_dir, correction, "poll_ts"), zone
        ),
        max_files=max_files,
        close=close,
    ).poll(data_dir)
    segments = store.table(SEGMENTS).read()
    return segments.select(
        *PING_KEY,
        "poll_ts",
        "device_id",
        *TIME_COLUMNS,
        "offset_samples",
        *CORRECTION_COLUMNS,
    )


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    interval: timedelta = defaults.POLL_INTERVAL,
    grace: timedelta = defaults.ALLOWED_LATENESS,
    bucket: timedelta = timedelta(minutes=1),
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """At each poll, write updated statistics for every time bucket with new pings, open or closed.

    Returns all updates; ``dashboard_view`` returns only the latest. The job writes its uncorrected
    pings to separate tables, so it can run alongside any of the main jobs.
    """
    store = Store(spark, store_dir)
    pings_table = store.table(DASHBOARD_PINGS)
    updates_table = store.table(DASHBOARD_UPDATES)

    def write_updates(new_pings: DataFrame, batch: Batch) -> None:
        bucket_start = floor_to("start_ns", nanoseconds(bucket))
        boundary = explode(array(bucket_start, bucket_start + nanoseconds(bucket) - 1))
        bucket_bounds = new_pings.select(
            bucket_start.alias("bucket_ns"), boundary.alias("start_ns")
        )
        bucket_pings = pings_table.read_matching(
            bucket_bounds, "start_ns", each=["bucket_ns"]
        )
        updated_stats = reports.bucket_updates(bucket_pings, new_pings, bucket)
        updates_table.append_new(updated_stats, ["refresh_ts", "bucket", "hop"], batch)

    PollJob(
        store,
        "dashboard",
        every,
        topology=read_table(spark, data_dir, TOPOLOGY),
        pings=DASHBOARD_PINGS,
        rejects=DASHBOARD_REJECTS,
        schedule=PollSchedule(interval, grace),
        on_stored=write_updates,
        max_files=max_files,
        close=close,
    ).poll(data_dir)
    return updates_table.read().select(*DASHBOARD_UPDATES.columns)


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime | None = None,
    trailing: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return the latest dashboard update for each bucket that starts in the ``trailing`` window.

    The window ends at the latest bucket, or at ``as_of``, which also excludes later updates. Reads
    the store written by ``stream_dashboard_refresh``; given raw observations, runs that job first.
    """
    updates_table = Store(spark, data_dir).table(DASHBOARD_UPDATES)
    if not updates_table.exists():
        updates_table = Store(spark).table(DASHBOARD_UPDATES)
        stream_dashboard_refresh(spark, data_dir, updates_table.root.path)
    end = as_of or ns_to_datetime((updates_table.newest_us() or 0) * NS_PER_US)
    first_us, last_us = (
        nanoseconds(bound) // NS_PER_US for bound in (end - trailing, end)
    )
    recent_updates = updates_table.read(
        updates_table.writes([Span(first_us=first_us, last_us=last_us)])
    )
    latest_updates = reports.get_latest_updates(
        recent_updates, end - trailing, end, as_of
    )
    return latest_updates.select(*DASHBOARD_UPDATES.columns)


def stream_capture_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    capture_dir: str | None = None,
    interval: timedelta = defaults.POLL_INTERVAL,
    bucket: timedelta = timedelta(hours=1),
    zone: str = defaults.TIMEZONE,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Run the end-to-end pipeline on one store: capture files to observations, hops and statistics.

    Probes can upload their files at any time, so incomplete pings never time out. With ``every``,
    the capture collector and the main job run concurrently until either stops, and any dashboard
    job can read the store in the meantime.
    """
    store = Store(spark, store_dir)
    job = PollJob(
        store,
        "captured",
        every,
        topology=read_table(spark, data_dir, TOPOLOGY),
        pings=SEGMENTS,
        rejects=None,
        schedule=PollSchedule(interval, grace=None),
        finish=_make_segment_transform(
            build_poll_corrector(spark, data_dir, "device", "poll_ts"), zone
        ),
        max_files=max_files,
        close=close,
    )
    await_any_termination(
        start_capture_collector(store, data_dir, capture_dir, zone, None, max_files)
    )
    job.catch_up(store.root)
    if every is not None:
        collector = start_capture_collector(
            store, data_dir, capture_dir, zone, every, max_files
        )
        try:
            await_any_termination(collector, job.follow(store.root))
        finally:
            collector.stop()
    stats = reports.bucket_stats(
        store.table(SEGMENTS).read(), bucket, [*CORRECTED_HOPS, "rtt"]
    )
    return stats.selectExpr(
        "bucket", "hop as metric", "samples", "median_ms", "stddev_ms"
    )


def _make_segment_transform(
    apply_correction: Callable[[DataFrame], DataFrame], zone: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda pings: with_start_text(apply_correction(pings), zone)
