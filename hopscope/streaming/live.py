"""Streaming version of the main job, for observations that arrive in ``ingest_ts`` order.

Observations that arrive more than ``lateness`` from their capture time are dropped, so it must
exceed the time span of a capture file. The batch job ``unwritten_segments`` finds the rows they
would have changed. Once a job has caught up, it finalizes its remaining pings. With ``close``
disabled, it keeps them open for the next run instead, which is what scheduled runs should do.

Every job skips rows already in its output table, so it can run after a batch job or a restore.
"""

import logging
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from hopscope import defaults
from hopscope.functions.numbers import floor_to
from hopscope.functions.times import NS_PER_US, nanoseconds
from hopscope.operators import clock
from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import with_start_text
from hopscope.operators.pings import (
    to_complete_hops,
    with_incomplete_reason,
    filter_incomplete_with_reason,
)
from hopscope.operators.reports import bucket_stats
from hopscope.operators.upkeep import purge
from hopscope.operators.verdicts import (
    filter_previously_rejected,
    apply_reject_revisions,
)
from hopscope.path import CORRECTION_COLUMNS, HOPS, PING_KEY, TIME_COLUMNS
from hopscope.sources.files import Folder
from hopscope.sources.readers import read_table, get_or_seed_table
from hopscope.sources.store import Batch, Store
from hopscope.sources.tables import (
    BUCKET_PINGS,
    BUCKET_STATS,
    CLOCK_OFFSETS,
    REJECTS,
    REVISED_REJECTS,
    SEGMENTS,
    UNCOUNTED_PINGS,
    TableSpec,
)
from hopscope.streaming.collectors import start_clock_collector
from hopscope.streaming.medians import RunningMedians
from hopscope.streaming.sessions import PingJob, SessionTiming

__all__ = [
    "stream_bucket_stats",
    "stream_live_correction",
    "stream_rejects",
    "stream_segments",
]

_log = logging.getLogger(__name__)

# Maximum number of bucket partitions per batch; older pings go into the earliest one.
_SEPARATE_BUCKETS = 16


def stream_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = defaults.TIMEZONE,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Assemble pings from streamed observations and write each complete ping's hops exactly once.

    Clock correction uses each device's median offset as of the start of the job.
    """
    store = Store(spark, store_dir)
    job = PingJob(store, "segments", every, max_files, close, SessionTiming(lateness))
    assemble_segments(job, data_dir, zone)
    return (
        store.table(SEGMENTS)
        .read()
        .select(*PING_KEY, *TIME_COLUMNS, *CORRECTION_COLUMNS)
    )


def assemble_segments(
    job: PingJob,
    data_dir: str,
    zone: str,
    admit: Callable[[DataFrame], DataFrame] = lambda observations: observations,
    stage: int | None = None,
) -> None:
    """Run the :func:`stream_segments` query, filtered by ``admit`` and tagged with ``stage``."""
    apply_correction = clock.make_median_corrector(
        read_table(job.store.spark, data_dir, CLOCK_OFFSETS)
    )

    def write_batch(pings: DataFrame, batch: Batch) -> None:
        segments = with_start_text(apply_correction(pings), zone).withColumn(
            "stage", lit(stage)
        )
        _append_new_pings(job, SEGMENTS, segments, batch)

    job.assemble(data_dir, _select_complete_pings, write_batch, admit)


def stream_live_correction(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Run the clock collector alongside the main job, correcting with the samples stored so far.

    Each row records the offset applied and the number of samples it is based on. When processing
    a backlog, clock logs that have already arrived are ingested before pings are corrected. Medians
    are computed from stored per-device offset counts, which every batch of logs updates.
    """
    store = Store(spark, store_dir)
    job = PingJob(store, "segments", every, max_files, close, SessionTiming(lateness))
    get_or_seed_table(store, data_dir, CLOCK_OFFSETS)
    medians = RunningMedians(store)
    segments_table = store.table(SEGMENTS)

    def write_batch(pings: DataFrame, batch: Batch) -> None:
        if every is None or not collector.isActive:
            collector.awaitTermination()
        corrected = clock.correct_by_device(medians.of(pings), pings)
        _append_new_pings(job, SEGMENTS, with_start_text(corrected, zone), batch)

    collector = start_clock_collector(
        store, data_dir, log_dir, zone, every, max_files, medians.refresh
    )
    try:
        job.assemble(data_dir, _select_complete_pings, write_batch)
        if every is None:
            collector.awaitTermination()
    finally:
        collector.stop()
    return segments_table.read().select(
        *PING_KEY, "device_id", *TIME_COLUMNS, "offset_samples", *CORRECTION_COLUMNS
    )


def stream_rejects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Quarantine pings that are still incomplete once no more on-time observations can arrive.

    Out-of-order observations can change or complete a rejected ping. The new version is then
    written to ``revised_rejects``, and the result contains the rejects that remain after revision.
    """
    store = Store(spark, store_dir)
    job = PingJob(store, "rejects", every, max_files, close, SessionTiming(lateness))

    def write_revisions(pings: DataFrame, batch: Batch) -> None:
        revised = filter_previously_rejected(
            pings, store.table(REJECTS).read_matching(pings, *PING_KEY)
        )
        if not revised.isEmpty():
            store.table(REVISED_REJECTS).append(with_incomplete_reason(revised), batch)

    job.assemble(
        data_dir,
        _select_incomplete_pings,
        partial(_append_new_pings, job, REJECTS),
        revise=write_revisions,
    )
    current_rejects = read_current_rejects(store)
    return current_rejects.select(
        *PING_KEY, "first_ns", "sightings", "step_mask", "reason"
    )


def read_current_rejects(store: Store, since: datetime | None = None) -> DataFrame:
    """Return rejects with revisions applied, optionally only those first seen from ``since`` on."""
    rejects, revisions = (
        filter_time_range(store.table(spec).read(), "first_ns", since)
        for spec in (REJECTS, REVISED_REJECTS)
    )
    has_revisions = store.table(REVISED_REJECTS).exists()
    return apply_reject_revisions(rejects, revisions) if has_revisions else rejects


def stream_bucket_stats(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    bucket: timedelta = timedelta(minutes=1),
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    every: timedelta | None = None,
    max_files: int | None = None,
    close: bool = True,
) -> DataFrame:
    """Write exact per-hop statistics for the live dashboard as each time bucket closes.

    An exact median needs all of a bucket's values, which is too much for one row of stream state.
    Complete pings are staged in ``bucket_pings`` instead, partitioned by bucket. Once no more pings
    can start in a bucket, its statistics are appended and its partitions are purged. Only ``close``
    can close a bucket early; its late pings are then logged and written to ``uncounted_pings``.
    """
    store = Store(spark, store_dir)
    job = PingJob(
        store, "bucket_stats", every, max_files, close, SessionTiming(lateness)
    )
    staging_table = store.table(BUCKET_PINGS)
    stats_table = store.table(BUCKET_STATS)
    job_folder = Folder(spark, job.folder)
    width_ns = nanoseconds(bucket)
    start_col = col("start_ns")

    def get_published_until_ns() -> int:
        return (
            0
            if (last_us := stats_table.newest_us()) is None
            else last_us * NS_PER_US + width_ns
        )

    def get_closed_partitions(time_ns: int) -> set[str]:
        bucket_ends = (
            partition.measurement for partition in staging_table.folders().values()
        )
        return {bucket_end for bucket_end in bucket_ends if int(bucket_end) <= time_ns}

    def publish_closed_buckets(finished_ns: int) -> None:
        """Write statistics for buckets that end by ``finished_ns`` and purge their staged pings."""
        from_ns = get_published_until_ns()
        until_ns = finished_ns - finished_ns % width_ns
        due_pings = staging_table.read().filter(
            start_col.between(from_ns, until_ns - 1)
        )
        if not due_pings.isEmpty():
            job_folder.make("publishing")
            stats_table.append(bucket_stats(due_pings, bucket, HOPS))
        purge(staging_table, get_closed_partitions(until_ns))

    def write_batch(pings: DataFrame, batch: Batch) -> None:
        is_late = start_col < get_published_until_ns()
        bucket_end = floor_to(start_col, width_ns) + width_ns
        late_count, max_end_ns = pings.agg(count_if(is_late), F.max(bucket_end)).first()
        # Until this stream has published, late pings are ones an earlier stream already counted.
        if late_count and job_folder.exists("publishing"):
            _log.warning(
                "%d pings came after their bucket was closed; see uncounted_pings",
                late_count,
            )
            store.table(UNCOUNTED_PINGS).append(pings.filter(is_late), batch)
        due_ns = greatest(
            bucket_end, lit(max_end_ns - (_SEPARATE_BUCKETS - 1) * width_ns)
        )
        on_time_pings = pings.filter(~is_late).withColumn("due_ns", due_ns)
        staging_table.append_new(on_time_pings, [*PING_KEY, "start_ns"], batch)
        # A backlog that is processed in one batch and then closed is published at the end anyway.
        if (max_files or not job.closes) and get_closed_partitions(job.watermark_ns()):
            publish_closed_buckets(job.finished_before_ns())

    job.assemble(data_dir, _select_complete_pings, write_batch)
    if bucket_ends := [
        int(partition.measurement) for partition in staging_table.folders().values()
    ]:
        publish_closed_buckets(
            max(bucket_ends) if job.closes else job.finished_before_ns()
        )
    return stats_table.read().select(*BUCKET_STATS.columns)


def _append_new_pings(
    job: PingJob, spec: TableSpec, pings: DataFrame, batch: Batch
) -> None:
    """Append finalized pings, skipping those that any job has already written to the table."""
    job.store.table(spec).append_new(pings, [*PING_KEY, spec.time], batch)


def _select_complete_pings(pings: DataFrame) -> DataFrame:
    return to_complete_hops(pings).select(
        *PING_KEY, "device_id", "end_ns", *TIME_COLUMNS
    )


def _select_incomplete_pings(pings: DataFrame) -> DataFrame:
    return filter_incomplete_with_reason(pings).select(*REJECTS.columns)
