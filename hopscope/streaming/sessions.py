"""Sessionize an arrival-ordered stream of ICMP observations into pings.

A ping is a session window over the observations of one run and sequence. Spark keeps its aggregates
in state until the watermark shows that no more on-time observations can arrive for it, then emits
it once and evicts the state.

Spark event time has microsecond precision, while capture times are in nanoseconds. Windows and the
watermark therefore use an event time scaled by 1000, so that session gaps are compared exactly.
Event time is also advanced after each close, so that closing never makes later observations late.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    session_window,
    struct,
    timestamp_micros,
    unix_micros,
)

from hopscope import defaults
from hopscope.functions.times import NS_PER_US, nanoseconds, is_on_time
from hopscope.operators.pings import (
    diagnostic_aggregates,
    prepare_for_aggregation,
    filter_path_probes,
    ping_aggregates,
)
from hopscope.operators.skew import join_summary
from hopscope.path import PING_KEY
from hopscope.session import materialize
from hopscope.sources.files import Folder
from hopscope.sources.readers import (
    newest_ns,
    read_pruned_by_key,
    read_table,
    stream_parquet,
    stream_table,
)
from hopscope.sources.store import Batch, create_empty_df
from hopscope.sources.tables import (
    ICMP_OBSERVATIONS,
    OVERTAKEN_SIGHTINGS,
    TOPOLOGY,
    TableSpec,
)
from hopscope.streaming.checkpoints import max_file_overlap_ns
from hopscope.streaming.runner import StreamJob

_log = logging.getLogger(__name__)

_HEARTBEATS = TableSpec("heartbeats", {"clock_ns": "bigint"})
_MARGIN = timedelta(seconds=1)


@dataclass(frozen=True)
class SessionTiming:
    """Allowed lateness, session inactivity gap, and event-time overlap between input files."""

    lateness: timedelta = defaults.ALLOWED_LATENESS
    gap: timedelta = defaults.REUSE_GAP
    overlap: timedelta = timedelta(0)

    @property
    def watermark_delay(self) -> timedelta:
        """Watermark delay, allowing probe clock skew of the full lateness in both directions."""
        return 2 * self.lateness + self.overlap + _MARGIN

    @property
    def time_to_close(self) -> timedelta:
        """How far event time must advance past the last arrival to close every session."""
        return self.lateness + self.gap + self.watermark_delay + _MARGIN


def sessionize_stream(
    observations: DataFrame,
    heartbeats: DataFrame,
    topology: DataFrame,
    timing: SessionTiming,
    lead_ns: int,
) -> DataFrame:
    """Return a stream of closed ping sessions, complete or not, with their aggregates.

    Event time is the capture time plus ``lead_ns``. ``heartbeats`` rows contain only ``clock_ns``
    and advance the watermark when no observations do.
    """
    events = (
        prepare_for_aggregation(
            observations.filter(is_on_time(timing.lateness)), topology
        )
        .withColumn("clock_ns", col("epoch_ns") + lead_ns)
        .unionByName(heartbeats, allowMissingColumns=True)
        .withColumn("stretched", timestamp_micros("clock_ns"))
        .withWatermark("stretched", _to_scaled_interval(timing.watermark_delay))
    )
    return (
        events.groupBy(
            *PING_KEY, session_window("stretched", _to_scaled_interval(timing.gap))
        )
        .agg(
            *ping_aggregates(),
            *diagnostic_aggregates(),
            expr("bool_or(link is not null) as is_ping"),
        )
        .filter("is_ping")
        .drop("session_window", "is_ping")
    )


def sessionize_batch(
    observations: DataFrame, topology: DataFrame, timing: SessionTiming
) -> DataFrame:
    """Apply :func:`sessionize_stream` to a static DataFrame, which needs no heartbeats."""
    empty_heartbeats = create_empty_df(observations.sparkSession, _HEARTBEATS.columns)
    return sessionize_stream(
        observations, empty_heartbeats, topology, timing, lead_ns=0
    )


@dataclass(frozen=True)
class PingJob(StreamJob):
    """A streaming job that processes closed ping sessions.

    An idle stream doesn't advance its watermark, so its last sessions stay open. ``close`` declares
    that all their observations have arrived, by sending a heartbeat timestamped shortly after the
    last arrival. The job can be resumed afterwards and still accepts every on-time observation.

    A micro-batch reads each store write in full. Only a backlog is split into batches of
    ``max_files``, and the watermark delay then grows by the overlap between its files, so the limit
    doesn't affect results. An on-time observation that arrives behind the watermark is written to
    ``overtaken_sightings``, and its ping is recomputed from the source table.
    """

    max_files: int | None = None
    close: bool = False
    timing: SessionTiming = SessionTiming()

    @property
    def closes(self) -> bool:
        """Whether all sessions are closed on return. A job that runs indefinitely never closes."""
        return self.close and self.every is None

    def lead_ns(self) -> int:
        """Return the cumulative event-time offset added by previous closes."""
        return int(self._closes().last("[0-9]*") or 0)

    def assemble(
        self,
        data_dir: str,
        transform: Callable[[DataFrame], DataFrame],
        write: Callable[[DataFrame, Batch], None],
        prefilter: Callable[[DataFrame], DataFrame] = lambda observations: observations,
        revise: Callable[[DataFrame, Batch], None] = lambda pings, batch: None,
    ) -> None:
        """Sessionize ``data_dir``, apply ``transform`` to closed pings and ``write`` the result.

        Only observations that pass ``prefilter`` are used. All recomputed pings go to ``revise``
        before ``transform``, because a partial ping may already have been written.
        """
        spark = self.store.spark
        close_markers = self._closes()
        lead_ns = self.lead_ns()

        def filter_observations(observations: DataFrame) -> DataFrame:
            return filter_path_probes(prefilter(observations)).filter(
                is_on_time(self.timing.lateness)
            )

        def run(job: PingJob, max_files: int | None = None) -> None:
            job._run_sessions(
                data_dir, max_files, filter_observations, transform, write, revise
            )

        # An interrupted close has already sent its heartbeat, so it must be completed first.
        start_marker = f"begun-{lead_ns}"
        if not close_markers.exists(start_marker) and (
            self.max_files or self.checkpoint.is_interrupted()
        ):
            backlog = filter_observations(
                self.checkpoint.backlog(data_dir, ICMP_OBSERVATIONS)
            )
            overlap = timedelta(
                microseconds=(max_file_overlap_ns(backlog) or 0) // NS_PER_US
            )
            (latest_ns,) = backlog.agg(F.max("epoch_ns")).first()
            backlog_job = replace(
                self, every=None, timing=replace(self.timing, overlap=overlap)
            )
            run(backlog_job, self.max_files)
            self._send_heartbeat(latest_ns, lead_ns)
        if self.closes and not close_markers.exists(start_marker):
            close_markers.publish(start_marker, b"")
        if close_markers.exists(start_marker):
            lead_ns += nanoseconds(self.timing.time_to_close)
            self._send_heartbeat(newest_ns(spark, data_dir, ICMP_OBSERVATIONS), lead_ns)
            run(replace(self, every=None))
            close_markers.publish(f"{lead_ns:019}", b"")
        if not self.closes:
            run(self)

    def watermark_ns(self) -> int:
        """Return the watermark of the last committed micro-batch as a capture time."""
        return (
            self.checkpoint.watermark_us(self.checkpoint.last_committed())
            - self.lead_ns()
        )

    def finished_before_ns(self) -> int:
        """Return a cutoff time such that every ping starting before it has been written.

        This is the watermark, unless repeated observations keep an older session open, which can
        only be detected by reading the state store.
        """
        if self.checkpoint.last_committed() < 0:
            return 0
        open_sessions = self.store.spark.read.format("statestore").load(
            self.checkpoint.path
        )
        start_ns = unix_micros("key.sessionStartTime") - self.lead_ns()
        earliest = least(F.min(start_ns), lit(self.watermark_ns()))
        return open_sessions.filter("key.sequence is not null").agg(earliest).first()[0]

    def _run_sessions(
        self,
        data_dir: str,
        max_files: int | None,
        filter_observations: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        write: Callable[[DataFrame, Batch], None],
        revise: Callable[[DataFrame, Batch], None],
    ) -> None:
        """Run the session query. Spark only counts dropped rows, so raw rows also go to the sink."""
        spark = self.store.spark
        lead_ns = self.lead_ns()
        is_ping = col("sighting").isNull()
        observations = filter_observations(
            stream_table(spark, data_dir, ICMP_OBSERVATIONS, max_files)
        )
        topology = read_table(spark, data_dir, TOPOLOGY)

        def get_drop_cutoff_ns(batch_id: int) -> int:
            return (
                self.checkpoint.watermark_us(batch_id - 1)
                - lead_ns
                - nanoseconds(self.timing.gap)
            )

        def is_ping_or_dropped(batch_id: int) -> Column:
            return is_ping | (col("sighting.epoch_ns") <= get_drop_cutoff_ns(batch_id))

        def recompute_pings(dropped: DataFrame, batch_id: int) -> DataFrame:
            stored = filter_observations(
                read_pruned_by_key(
                    spark, data_dir, ICMP_OBSERVATIONS, dropped, "run_id"
                )
            )
            stored = join_summary(
                stored, dropped.select(*PING_KEY).distinct(), PING_KEY, "left_semi"
            )
            pings = sessionize_batch(stored, topology, self.timing)
            return materialize(
                pings.filter(col("last_ns") <= get_drop_cutoff_ns(batch_id))
            )

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            pings = batch_df.filter(is_ping).drop("sighting")
            dropped = batch_df.filter(~is_ping).select(
                "sighting.*", lit(self.name).alias("job")
            )
            if dropped_count := dropped.count():
                _log.warning(
                    "%d sightings came out of order; see overtaken_sightings",
                    dropped_count,
                )
                self.store.table(OVERTAKEN_SIGHTINGS).append(dropped, batch)
                revise(recomputed := recompute_pings(dropped, batch.number), batch)
                pings = pings.unionByName(transform(recomputed))
            if not (dropped_count and pings.isEmpty()):
                write(pings, batch)

        heartbeats = stream_parquet(spark, self.folder, _HEARTBEATS)
        closed_sessions = transform(
            sessionize_stream(observations, heartbeats, topology, self.timing, lead_ns)
        )
        passthrough = observations.select(
            struct(*observations.columns).alias("sighting")
        )
        combined = closed_sessions.unionByName(passthrough, allowMissingColumns=True)
        self.run(combined, write_batch, stateful=True, wanted=is_ping_or_dropped)

    def _closes(self) -> Folder:
        return Folder(self.store.spark, f"{self.folder}/closes")

    def _send_heartbeat(self, time_ns: int | None, lead_ns: int) -> None:
        if time_ns is not None:
            single_row_df = self.store.spark.range(1, numPartitions=1)
            heartbeat = single_row_df.selectExpr(f"{time_ns + lead_ns}L as clock_ns")
            heartbeat.write.parquet(
                f"{self.folder}/{_HEARTBEATS.name}.parquet", mode="append"
            )


def _to_scaled_interval(duration: timedelta) -> str:
    return f"{nanoseconds(duration)} microseconds"
