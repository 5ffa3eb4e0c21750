"""Incremental version of the main job, meant to poll on a schedule every few minutes."""

import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial, reduce
from operator import call
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hopscope import defaults
from hopscope.functions.times import nanoseconds, ns_to_timestamp
from hopscope.operators.clock import correct_by_group, make_median_corrector
from hopscope.operators.forms import with_start_text
from hopscope.operators.pings import (
    diagnostic_aggregates,
    prepare_for_aggregation,
    to_complete_hops,
    ping_aggregates,
    filter_incomplete_with_reason,
)
from hopscope.path import PING_KEY
from hopscope.session import materialize, default_settings, run_concurrently
from hopscope.sources.files import Folder
from hopscope.sources.readers import read_pruned_by_key, read_new_files, read_table
from hopscope.sources.store import Batch, Store, file_settings
from hopscope.sources.tables import (
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    REJECTS,
    SEGMENTS,
    TOPOLOGY,
)
from hopscope.sources.totals import RunningTotal

__all__ = ["segments_incremental"]

# Which clock samples are used to correct a ping: all samples from its device, or only those taken
# while the device was sending the pings stored by the same poll.
PollCorrection = Literal["device", "poll"]


def build_poll_corrector(
    spark: SparkSession, data_dir: str, correction: PollCorrection, poll: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies clock correction to pings.

    ``poll`` names the column that identifies the poll storing each ping.
    """

    def correct_by_poll(pings: DataFrame) -> DataFrame:
        send_times = pings.select("device_id", ns_to_timestamp("start_ns").alias("ts"))
        samples = read_pruned_by_key(
            spark, data_dir, CLOCK_OFFSETS, send_times, *send_times.columns
        )
        return correct_by_group(pings, samples, [poll])

    if correction == "device":
        return make_median_corrector(read_table(spark, data_dir, CLOCK_OFFSETS))
    if correction == "poll":
        return correct_by_poll
    raise ValueError(
        f"the correction is by 'device' or by 'poll', not by {correction!r}"
    )


class _Poll(NamedTuple):
    """The sequence number and ingestion-time cutoffs of a poll.

    A poll reads sightings ingested before ``cut_ns`` and finalizes all pings first ingested before
    ``due_ns``. A ``closing`` poll ignores both cutoffs and finalizes every ping.
    """

    number: int = 0
    cut_ns: int = 0
    due_ns: int = 0
    closing: bool = False

    def sees(self, ingest_ts: Column) -> Column:
        return lit(self.closing) | (ingest_ts < ns_to_timestamp(lit(self.cut_ns)))

    def decides(self, ingest_ts: Column) -> Column:
        return lit(self.closing) | (ingest_ts < ns_to_timestamp(lit(self.due_ns)))


def segments_incremental(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    cuts: Sequence[datetime] = defaults.POLL_CUTOFFS,
    grace: timedelta = defaults.ALLOWED_LATENESS,
    close: bool = True,
    correction: PollCorrection = "device",
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Run a poll for each cutoff in ``cuts``, storing or rejecting pending pings.

    A poll reads the sightings ingested before its cutoff, regardless of event time. It rejects an
    incomplete ping only once ``grace`` has elapsed since its first sighting, as the rest may arrive
    late. With ``close``, which scheduled runs disable, a final poll processes everything with no
    grace period. Outcomes are final, so a file whose pings are all finalized isn't read again.

    The ``poll`` correction uses only the clock samples taken while a poll's pings were sent.

    Polls are checkpointed in the store. A later run retries an interrupted poll, skips cutoffs
    that have already been covered, and continues with the new ones.
    """
    store = Store(spark, store_dir)
    segments = store.table(SEGMENTS)
    rejects = store.table(REJECTS)
    poll_log = Folder(spark, f"{store.root}/polls")
    processed_files = RunningTotal(
        spark, f"{poll_log.path}/settled_files", {"file": "bigint"}
    )
    topology = read_table(spark, data_dir, TOPOLOGY)
    apply_correction = build_poll_corrector(spark, data_dir, correction, "poll")

    def finalize_pings(poll: _Poll, sightings: DataFrame) -> None:
        prepared_df = prepare_for_aggregation(
            sightings.filter(poll.sees(col("ingest_ts"))), topology
        )
        is_due = poll.decides(F.min("ingest_ts")).alias("is_due")
        pings = materialize(
            prepared_df.groupBy(*PING_KEY).agg(
                *ping_aggregates(), *diagnostic_aggregates(), is_due
            )
        )

        pending_df = pings.withColumn("poll", lit(poll.number))
        if existing_tables := [
            table for table in (segments, rejects) if table.exists()
        ]:
            finalized_dfs = run_concurrently(
                spark,
                lambda table: table.read_matching(pings, *PING_KEY),
                existing_tables,
            )
            finalized_keys = reduce(
                DataFrame.union, (df.select(*PING_KEY) for df in finalized_dfs)
            )
            pending_df = materialize(
                pending_df.join(finalized_keys, [*PING_KEY], "anti")
            )
        outputs = {
            segments: with_start_text(
                apply_correction(to_complete_hops(pending_df)), zone
            ),
            rejects: filter_incomplete_with_reason(pending_df.filter("is_due")),
        }
        batch = Batch("poll", poll.number)
        run_concurrently(
            spark, lambda table: table.append(outputs[table], batch), list(outputs)
        )

    def run_poll(poll: _Poll) -> _Poll:
        # Log the poll before running it, so a retry after an interruption uses the same cutoffs.
        if not (is_retry := poll_log.exists(filename := f"{poll.number:09}.json")):
            poll_log.publish(filename, json.dumps(poll).encode())
        files_to_skip = processed_files.after(poll.number - 1)
        sightings = read_new_files(spark, data_dir, ICMP_OBSERVATIONS, files_to_skip)

        # A retry marks no files as processed, since it may read files that arrived too late to be
        # included in the first attempt's output.
        files = sightings.groupBy("file").agg(
            poll.decides(F.max("ingest_ts")).alias("is_settled")
        )
        files = files.filter(col("is_settled") & lit(not is_retry))
        steps = partial(finalize_pings, poll, sightings), partial(
            processed_files.prepare, poll.number, files
        )
        with default_settings(spark, file_settings(spark)):
            _, commit_processed_files = run_concurrently(spark, call, steps)
        # Mark files as processed only after their pings have been written.
        commit_processed_files()
        return poll

    last_poll = (
        _Poll(*json.loads(poll_log.read_text(filename)))
        if (filename := poll_log.last("*.json"))
        else _Poll()
    )
    if last_poll.number and not processed_files.has(last_poll.number):
        run_poll(last_poll)
    for cutoff_ns in sorted(map(nanoseconds, cuts)):
        if cutoff_ns > last_poll.cut_ns:
            last_poll = run_poll(
                _Poll(last_poll.number + 1, cutoff_ns, cutoff_ns - nanoseconds(grace))
            )
    if close:
        run_poll(last_poll._replace(number=last_poll.number + 1, closing=True))

    stored_df = segments.read().selectExpr(
        *PING_KEY, "'stored' status", "poll", "start_ns", "rtt_ns"
    )
    rejected_df = rejects.read().selectExpr(*PING_KEY, "'rejected' status", "poll")
    return stored_df.unionByName(rejected_df, allowMissingColumns=True)
