"""Run scheduled polls over a stream of observations, driven by ingestion time.

A micro-batch covers every poll that its ingestion times have passed, which may be none or a month's
worth. Observations of pending pings are appended once to a state table in the job's folder, and
read back for as long as they can affect a result.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from hopscope.functions.times import NS_PER_US, nanoseconds, to_ns
from hopscope.operators.pings import (
    to_complete_hops,
    filter_path_probes,
    filter_incomplete_with_reason,
)
from hopscope.operators.polls import (
    PollSchedule,
    aggregate_at_deciding_poll,
    get_first_seen_links,
    with_deciding_poll,
)
from hopscope.path import PING_KEY
from hopscope.session import materialize, default_settings, run_concurrently
from hopscope.sources.files import Folder
from hopscope.sources.readers import stream_table
from hopscope.sources.spans import Span
from hopscope.sources.store import Batch, Store, Table, create_empty_df, file_settings
from hopscope.sources.tables import ICMP_OBSERVATIONS, TableSpec
from hopscope.streaming.checkpoints import max_file_overlap_ns
from hopscope.streaming.runner import StreamJob, await_any_termination

_REQUIRED_COLUMNS = (
    *PING_KEY,
    "probe",
    "src",
    "dst",
    "device_id",
    "epoch_ns",
    "ingest_ts",
)
WAITING_SIGHTINGS = TableSpec(
    "waiting_sightings",
    {
        **{name: ICMP_OBSERVATIONS.columns[name] for name in _REQUIRED_COLUMNS},
        "seen_ns": "bigint",
    },
    aged_by="seen_ns",
    found_by=PING_KEY,
)


class _PollBatch(NamedTuple):
    """The polls in the range ``(since_ns, until_ns]``, written as a single batch.

    ``micro_batch`` is the ID of the micro-batch that delivered new observations, if any.
    """

    job: str
    number: int = 0
    since_ns: int = 0
    until_ns: int = 0
    newest_ns: int = 0
    micro_batch: int | None = None
    closing: bool = False

    @property
    def batch(self) -> Batch:
        return Batch(self.job, self.number)


@dataclass(frozen=True, kw_only=True)
class PollJob(StreamJob):
    """Writes each ping to ``pings`` or ``rejects`` at its deciding poll, unless already in either.

    ``finish`` transforms new pings before they are written, and ``on_stored`` is then called with
    the written rows. A poll runs once a later arrival shows that its input is complete. ``close``
    signals that no more data will arrive for the remaining polls. An observation delivered after
    its poll has run is picked up by the next one, so none is lost and no earlier decision changes.
    """

    topology: DataFrame
    pings: TableSpec
    rejects: TableSpec | None
    schedule: PollSchedule = PollSchedule()
    finish: Callable[[DataFrame], DataFrame] = lambda pings: pings
    on_stored: Callable[[DataFrame, Batch], None] | None = None
    max_files: int | None = None
    close: bool = False

    def poll(self, data_dir: str) -> None:
        """Process the observations in ``data_dir`` and, with ``every``, continue until stopped."""
        self.catch_up(data_dir)
        if self.every is not None:
            await_any_termination(self.follow(data_dir))

    def catch_up(self, data_dir: str) -> None:
        """Process the backlog. With ``max_files``, polls lag by its files' maximum time overlap."""
        previous = self._last_turn()
        closing = self.close and self.every is None
        if (
            previous.number
            and previous.micro_batch is None
            and not self._waiting.holds(previous.batch)
        ):
            self._hold(previous)
        if self.max_files or self.checkpoint.is_interrupted():
            backlog = filter_path_probes(
                self.checkpoint.backlog(data_dir, ICMP_OBSERVATIONS)
            )
            process_batch = partial(
                self._take, lag_ns=max_file_overlap_ns(backlog) or 0
            )
        else:
            # There is only one micro-batch, so it can also close the remaining polls.
            process_batch = partial(self._take, closing=closing)
        stream = stream_table(
            self.store.spark, data_dir, ICMP_OBSERVATIONS, self.max_files
        )
        replace(self, every=None).run(filter_path_probes(stream), process_batch)

        previous = self._last_turn()
        poll_batch = self._after(previous, previous.newest_ns, closing=closing)
        if (
            previous.number
            and not previous.closing
            and (closing or poll_batch.until_ns > poll_batch.since_ns)
        ):
            self._hold(poll_batch)

    def follow(self, data_dir: str) -> StreamingQuery:
        """Start polling new observations, without splitting a write across micro-batches."""
        stream = stream_table(self.store.spark, data_dir, ICMP_OBSERVATIONS)
        return self.start(filter_path_probes(stream), self._take)

    @property
    def _waiting(self) -> Table:
        return Store(self.store.spark, self.folder).table(WAITING_SIGHTINGS)

    @property
    def _turns(self) -> Folder:
        return Folder(self.store.spark, f"{self.folder}/turns")

    def _last_turn(self) -> _PollBatch:
        for subfolder in reversed(self._turns.glob("[0-9]*")):
            if path := self._turns.last(f"{subfolder}/*.json"):
                return _PollBatch(*json.loads(self._turns.read_text(path)))
        return _PollBatch(f"{self.name}-{Batch.single().job}")

    def _after(
        self,
        previous: _PollBatch,
        newest_ns: int,
        lag_ns: int = 0,
        closing: bool = False,
    ) -> _PollBatch:
        cutoff_ns = newest_ns + (
            nanoseconds(self.schedule.interval) if closing else -lag_ns
        )
        until_ns = max(self.schedule.poll_by(cutoff_ns), previous.until_ns)
        return _PollBatch(
            previous.job,
            previous.number + 1,
            previous.until_ns,
            until_ns,
            newest_ns,
            None,
            closing,
        )

    def _take(self, observations: DataFrame, batch: Batch, **options) -> None:
        if (poll_batch := self._last_turn()).micro_batch != batch.number:
            (max_ingest_ns,) = observations.agg(to_ns(F.max("ingest_ts"))).first()
            newest_ns = max(
                max_ingest_ns or 0, poll_batch.newest_ns, poll_batch.until_ns
            )
            poll_batch = self._after(poll_batch, newest_ns, **options)._replace(
                micro_batch=batch.number
            )
        self._hold(poll_batch, observations)

    def _hold(
        self, poll_batch: _PollBatch, observations: DataFrame | None = None
    ) -> None:
        """Run a batch of polls, recording it first so that a restart replays it identically."""
        if not self._turns.exists(
            path := f"{poll_batch.number // 1000:09}/{poll_batch.number:012}.json"
        ):
            self._turns.publish(path, json.dumps(poll_batch).encode())
        if observations is None:
            observations = create_empty_df(self.store.spark, ICMP_OBSERVATIONS.columns)
        polled = with_deciding_poll(
            self._undecided(poll_batch, observations), self.topology, self.schedule
        )
        polled = materialize(polled)
        is_due = expr(
            f"poll_ns is not null and ({poll_batch.closing} or poll_ns <= {poll_batch.until_ns})"
        )

        finalized = materialize(aggregate_at_deciding_poll(polled.filter(is_due)))
        spark = polled.sparkSession
        write_tasks = [
            partial(write, finalized, poll_batch.batch)
            for write in (self._store, self._reject)
        ]
        with default_settings(spark, file_settings(spark)):
            run_concurrently(spark, call, write_tasks)

        self._waiting.append(polled.filter(col("is_new") & ~is_due), poll_batch.batch)
        if self.schedule.grace is not None:
            expired = (
                write
                for write in self._waiting.writes()
                if not write.span.meets(self._recent(poll_batch))
            )
            self._waiting.retire(write.folder for write in expired)

    def _store(self, finalized: DataFrame, batch: Batch) -> None:
        pings_table = self.store.table(self.pings)
        if not (complete := to_complete_hops(finalized)).isEmpty():
            pings_table.append(self.finish(complete), batch)
        if self.on_stored and pings_table.holds(batch):
            self.on_stored(pings_table.read_batch(batch), batch)

    def _reject(self, finalized: DataFrame, batch: Batch) -> None:
        if (
            self.rejects
            and not (incomplete := filter_incomplete_with_reason(finalized)).isEmpty()
        ):
            self.store.table(self.rejects).append(incomplete, batch)

    def _recent(self, poll_batch: _PollBatch) -> Span:
        """Return the span of arrivals not yet polled, or still within the grace period."""
        grace_ns = nanoseconds(self.schedule.grace) if self.schedule.grace else 0
        return Span(first_us=(poll_batch.since_ns - grace_ns) // NS_PER_US)

    def _undecided(self, poll_batch: _PollBatch, observations: DataFrame) -> DataFrame:
        """Return the links of pings that ``poll_batch`` may finalize, with an ``is_new`` flag."""
        pending_table = self._waiting
        recent_span = self._recent(poll_batch)._replace(
            last_us=poll_batch.until_ns // NS_PER_US
        )
        seen_ns = greatest(to_ns("ingest_ts"), lit(poll_batch.since_ns)).alias(
            "seen_ns"
        )
        links = observations.select(
            *_REQUIRED_COLUMNS, seen_ns, lit(True).alias("is_new")
        )

        def merge_pending(pending: DataFrame) -> DataFrame:
            return get_first_seen_links(
                links.unionByName(pending.withColumn("is_new", lit(False)))
            )

        is_recent = col("seen_ns") >= recent_span.first_us * NS_PER_US
        links = merge_pending(
            pending_table.read(pending_table.writes([recent_span])).filter(is_recent)
        )
        if self.schedule.grace is None and pending_table.exists():
            links = materialize(links)
            links = merge_pending(pending_table.read_matching(links, *PING_KEY))
        for spec in filter(None, (self.pings, self.rejects)):
            links = self.store.table(spec).absent(links, PING_KEY)
        return links
