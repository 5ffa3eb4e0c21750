"""Streaming ingestion of probe and clock data. These jobs never drop rows for arriving late."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from hopscope import defaults
from hopscope.operators.clock import SAMPLE_KEY, SAMPLE_VALUES, get_latest_samples
from hopscope.operators.dedup import SIGHTING_KEY, first_arrivals
from hopscope.operators.health import probe_status
from hopscope.operators.probes import (
    filter_known_addresses,
    extract_ping_sightings,
    extract_tcp_sightings,
)
from hopscope.plans.captures import replay_captures
from hopscope.plans.probes import read_stored_traffic
from hopscope.sources.logs import parse_clock_logs
from hopscope.sources.readers import read_table, stream_files, stream_table
from hopscope.sources.store import Batch, Store
from hopscope.sources.tables import (
    CAPTURE_FILES,
    CLOCK_LOGS,
    CLOCK_OFFSETS,
    FIRST_ARRIVALS,
    ICMP_OBSERVATIONS,
    NETWORK_NODES,
    PACKETS,
    PROBE_STATUS,
    TCP_OBSERVATIONS,
)
from hopscope.streaming.checkpoints import max_file_overlap_ns
from hopscope.streaming.runner import StreamJob, await_any_termination

__all__ = [
    "stream_captures",
    "stream_dedup",
    "stream_observations",
    "stream_offsets",
    "stream_probe_liveness",
]


def stream_observations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    zone: str = defaults.TIMEZONE,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Filter packets to known addresses and write pings and TCP segments to separate tables.

    Frames already written by another job or a restore are skipped. Duplicates within the stream
    are kept.
    """
    store = Store(spark, store_dir)

    def write_batch(packets: DataFrame, batch: Batch) -> None:
        allowed_packets = filter_known_addresses(
            packets, read_table(spark, data_dir, NETWORK_NODES)
        )
        pings = extract_ping_sightings(allowed_packets, zone)
        segments = extract_tcp_sightings(allowed_packets)
        for spec, df in ((ICMP_OBSERVATIONS, pings), (TCP_OBSERVATIONS, segments)):
            table = store.table(spec)
            frame_key = ["run_id", "probe", "frame_no", "epoch_ns"]
            table.append(
                table.absent(
                    df, frame_key, unless=lambda write: write.job == batch.job
                ),
                batch,
            )

    source_stream = stream_table(spark, data_dir, PACKETS, max_files)
    StreamJob(store, "observations", every).run(source_stream, write_batch)
    return read_stored_traffic(store).select(
        *("run_id", "probe", "frame_no", "protocol", "src", "dst", "epoch_ns"),
        *("sequence", "seqnum", "acknum", "tsval"),
    )


def stream_captures(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    capture_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest ping sightings from new files in ``capture_dir`` or the ``capture_files`` table.

    Files already loaded by ``capture_replay``, or whose sightings were restored, are skipped.
    """
    store = Store(spark, store_dir)
    await_any_termination(
        start_capture_collector(store, data_dir, capture_dir, zone, every, max_files)
    )
    sightings = store.table(ICMP_OBSERVATIONS).read()
    return sightings.select(
        "file_id", "frame_no", "run_id", "probe", "src", "dst", "sequence", "epoch_ns"
    )


def start_capture_collector(
    store: Store,
    data_dir: str,
    capture_dir: str | None,
    zone: str,
    every: timedelta | None,
    max_files: int | None,
) -> StreamingQuery:
    """Start the streaming query for :func:`stream_captures`."""

    def write_batch(files: DataFrame, batch: Batch) -> None:
        replay_captures(
            store, files, read_table(store.spark, data_dir, NETWORK_NODES), zone, batch
        )

    source_stream = stream_files(
        store.spark, data_dir, CAPTURE_FILES, capture_dir, max_files
    )
    return StreamJob(store, "captures", every).start(source_stream, write_batch)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Deduplicate sightings, keeping the first arrival no matter how late its duplicates arrive.

    This guarantee would require unbounded streaming state, so each batch is deduplicated against
    the target table instead, reading only the writes that may contain its pings. ``max_files``
    splits a backlog only if its files are in ingestion order with no overlap, because a later file
    could otherwise contain an earlier arrival.
    """
    store = Store(spark, store_dir)
    target_table = store.table(FIRST_ARRIVALS)

    def write_batch(sightings: DataFrame, batch: Batch) -> None:
        target_table.append_new(first_arrivals(sightings), SIGHTING_KEY, batch)

    job = StreamJob(store, "first_arrivals", every)
    if (
        max_files
        and max_file_overlap_ns(job.checkpoint.backlog(data_dir, ICMP_OBSERVATIONS))
        is None
    ):
        backlog = stream_table(spark, data_dir, ICMP_OBSERVATIONS, max_files)
        replace(job, every=None).run(backlog, write_batch)
    job.run(stream_table(spark, data_dir, ICMP_OBSERVATIONS), write_batch)
    return target_table.read().select(*SIGHTING_KEY, "epoch_ns", "ingest_ts")


def stream_offsets(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
    zone: str = defaults.TIMEZONE,
    every: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Parse clock logs as they arrive, in any order, and merge them into the stored offsets."""
    store = Store(spark, store_dir)
    await_any_termination(
        start_clock_collector(store, data_dir, log_dir, zone, every, max_files)
    )
    return store.table(CLOCK_OFFSETS).read().select(*SAMPLE_KEY, *SAMPLE_VALUES)


def start_clock_collector(
    store: Store,
    data_dir: str,
    log_dir: str | None,
    zone: str,
    every: timedelta | None,
    max_files: int | None,
    on_stored: Callable[[Batch], None] | None = None,
) -> StreamingQuery:
    """Start the streaming query for :func:`stream_offsets`, calling ``on_stored`` after each batch.

    Writes are append-only. Each sample records its source log line, and samples for the same second
    are deduplicated on read, keeping the one from the latest line.
    """

    def write_batch(logs: DataFrame, batch: Batch) -> None:
        store.table(CLOCK_OFFSETS).append(
            get_latest_samples(parse_clock_logs(logs, zone)), batch
        )
        if on_stored:
            on_stored(batch)

    source_stream = stream_files(
        store.spark, data_dir, CLOCK_LOGS, log_dir, max_files, zone
    )
    return StreamJob(store, "offsets", every).start(source_stream, write_batch)


def stream_probe_liveness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    as_of: datetime = defaults.AS_OF,
    silence: timedelta = timedelta(hours=1),
    every: timedelta | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Track total and late sighting counts and the last report time per device and probe.

    A probe is ``live`` if it last reported at or after ``as_of - silence``. Each batch appends its
    updated rows, which supersede earlier versions when the table is read.
    """
    store = Store(spark, store_dir)
    job = StreamJob(store, "probe_status", every)
    status_table = store.table(PROBE_STATUS)
    source_stream = stream_table(spark, data_dir, ICMP_OBSERVATIONS, max_files)
    status_updates = probe_status(source_stream, defaults.ALLOWED_LATENESS)
    job.run(status_updates, status_table.append, output_mode="update", stateful=True)
    return status_table.read().withColumn(
        "live", col("last_ingest_ts") >= lit(as_of - silence)
    )
