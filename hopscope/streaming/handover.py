"""Simulate a batch-to-streaming cutover and a store migration to verify no ping is duplicated."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hopscope import defaults
from hopscope.operators.filters import filter_time_range
from hopscope.operators.pings import get_complete_pings
from hopscope.path import CORRECTION_COLUMNS, HOP_COLUMNS, PING_KEY
from hopscope.plans import maintenance
from hopscope.plans.segments import store_segments
from hopscope.sources.files import Folder
from hopscope.sources.readers import read_tables
from hopscope.sources.store import Store
from hopscope.sources.tables import ICMP_OBSERVATIONS, SEGMENTS, TOPOLOGY
from hopscope.streaming.live import assemble_segments
from hopscope.streaming.sessions import PingJob

__all__ = ["stream_handover"]


def stream_handover(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    restore_dir: str | None = None,
    live_from: datetime = defaults.POLL_CUTOFFS[0],
    restore_at: datetime = defaults.POLL_CUTOFFS[1],
    zone: str = defaults.TIMEZONE,
    max_files: int | None = None,
) -> DataFrame:
    """Populate ``segments`` in three stages: batch, streaming, and streaming after a restore.

    Stage 1 runs ``segments_wide`` on data ingested before ``live_from``. Stage 2 runs the streaming
    job on data ingested before ``restore_at``. A snapshot of the store is then restored to
    ``restore_dir``, where stage 3 streams all the data. Neither stream starts from a checkpoint;
    each skips pings already in the table. Every row records the ``stage`` that wrote it, and the
    job is idempotent.
    """
    source_store = Store(spark, store_dir)
    restored_store = Store(spark, restore_dir)

    def filter_ingested_before(
        cutoff: datetime | None, sightings: DataFrame
    ) -> DataFrame:
        return filter_time_range(
            sightings, "ingest_ts", end=cutoff, include_end=False, prune=False
        )

    def run_streaming_stage(stage: int, store: Store, cutoff: datetime | None) -> None:
        job = PingJob(store, f"stage{stage}", max_files=max_files, close=True)
        assemble_segments(
            job,
            data_dir,
            zone,
            admit=partial(filter_ingested_before, cutoff),
            stage=stage,
        )

    sightings, topology = read_tables(spark, data_dir, ICMP_OBSERVATIONS, TOPOLOGY)
    pings = get_complete_pings(filter_ingested_before(live_from, sightings), topology)
    store_segments(pings.withColumn("stage", lit(1)), data_dir, source_store.root, zone)
    run_streaming_stage(2, source_store, restore_at)

    snapshot_dir = maintenance.get_backup_folder(source_store, "snapshots", restore_at)
    if not Folder(spark, snapshot_dir).exists(f"{SEGMENTS.name}.parquet/_SUCCESS"):
        maintenance.store_snapshot(
            spark, source_store.root, source_store.root, as_of=restore_at
        )
    maintenance.store_restore(spark, snapshot_dir, restored_store.root)
    run_streaming_stage(3, restored_store, None)
    segments = restored_store.table(SEGMENTS).read()
    return segments.select(
        *PING_KEY, "start_ns", "stage", "rtt_ns", *HOP_COLUMNS, *CORRECTION_COLUMNS
    )
