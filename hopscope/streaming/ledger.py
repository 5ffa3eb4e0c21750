"""Audit streaming output for data loss and duplicates, and reconcile pings affected by late data.

A stream finalizes a ping once the watermark or an explicit close signals that all its sightings
have arrived. If a probe delivers after that, the ping can be rejected as several fragments. These
batch jobs re-evaluate every ping from the sightings table, using the streaming rules but no
streaming state. Run them daily with ``since`` to prune older date partitions.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from hopscope import defaults
from hopscope.functions.times import (
    local_date,
    nanoseconds,
    is_on_time,
    ns_to_timestamp,
)
from hopscope.operators.clock import make_median_corrector
from hopscope.operators.filters import filter_time_range
from hopscope.operators.forms import with_start_text
from hopscope.operators.pings import to_complete_hops, with_incomplete_reason
from hopscope.operators.skew import join_summary
from hopscope.operators.verdicts import REPAIRABLE_OUTCOMES, classify_ping_outcomes
from hopscope.path import PATH_PROBES, PING_KEY
from hopscope.session import materialize, materialize_as_parquet
from hopscope.sources.readers import newest_ns, read_pruned_by_key, read_table
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    CLOCK_OFFSETS,
    ICMP_OBSERVATIONS,
    REJECTS,
    REVISED_REJECTS,
    SEGMENTS,
    TOPOLOGY,
)
from hopscope.streaming.live import (
    read_current_rejects,
    stream_rejects,
    stream_segments,
)
from hopscope.streaming.sessions import SessionTiming, sessionize_batch

__all__ = ["reconcile_pings", "sighting_ledger"]


def sighting_ledger(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime | None = None,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Count sightings and pings by local date and processing status (``fate``).

    A sighting is ``off_path`` or ``late``, or else it inherits the status and start date of its
    ping. The status is normally ``stored`` or ``rejected``, or ``undecided`` if the ping is in
    neither table. ``wrongly_rejected`` pings have since become complete, and ``rejected_in_parts``
    pings have multiple reject records. A ``spoilt`` ping is stored even though its on-time
    sightings are incomplete, and a ``doubled`` ping is stored more than once. The sighting counts
    sum to the source table's row count.

    An existing store is not modified. Without ``store_dir``, the segments and rejects streams first
    populate a new store.
    """
    store = Store(spark, store_dir)
    if not store_dir:
        for job in (stream_segments, stream_rejects):
            job(spark, data_dir, store.root, lateness=lateness)
    exclusion_reason = when(~col("probe").isin(*PATH_PROBES), "off_path").when(
        ~is_on_time(lateness).eqNullSafe(True), "late"
    )
    sightings = filter_time_range(
        read_table(spark, data_dir, ICMP_OBSERVATIONS), "epoch_ns", since
    )
    tagged_sightings = sightings.select(
        col("epoch_ns").alias("first_ns"), exclusion_reason.alias("fate")
    )
    return (
        _classify_sightings(store, data_dir, since, SessionTiming(lateness))
        .unionByName(
            tagged_sightings.filter("fate is not null"), allowMissingColumns=True
        )
        .groupBy(
            local_date(ns_to_timestamp("first_ns"), zone).alias("local_date"), "fate"
        )
        .agg(expr("sum(nvl(reports, 1)) as sightings"), expr("count(reports) as pings"))
    )


def reconcile_pings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    since: datetime | None = None,
    lateness: timedelta = defaults.ALLOWED_LATENESS,
    close: bool = True,
    zone: str = defaults.TIMEZONE,
) -> DataFrame:
    """Reprocess missing or incorrectly rejected pings and return the repairs made.

    Each row has a ping's previous ledger status (``fate``) and its new ``outcome``. The job is
    append-only and idempotent, and a rerun after an interruption completes the remaining work.
    With ``close=False``, pings that may still receive sightings are left to the streaming jobs,
    which must not run concurrently with this one. Only runs with pings to repair are re-read.
    """
    store = Store(spark, store_dir)
    timing = SessionTiming(lateness)
    repairable_pings = _classify_sightings(store, data_dir, since, timing).filter(
        col("fate").isin(*REPAIRABLE_OUTCOMES)
    )
    if not close:
        last_arrival_ns = newest_ns(spark, data_dir, ICMP_OBSERVATIONS) or 0
        repairable_pings = repairable_pings.filter(
            repairable_pings.last_ns
            < last_arrival_ns - nanoseconds(lateness + timing.gap)
        )
    repairable_pings = materialize(repairable_pings.drop("last_ns", "reports"))

    sightings = read_pruned_by_key(
        spark, data_dir, ICMP_OBSERVATIONS, repairable_pings, "run_id"
    )
    sightings = filter_time_range(sightings, "epoch_ns", since and since - timing.gap)
    sightings = join_summary(
        sightings, repairable_pings.select(*PING_KEY), PING_KEY, "left_semi"
    )
    pings = sessionize_batch(sightings, read_table(spark, data_dir, TOPOLOGY), timing)
    pings = materialize_as_parquet(
        with_incomplete_reason(pings).join(repairable_pings, [*PING_KEY, "first_ns"])
    )

    if not (
        missing_segments := to_complete_hops(pings.filter("times_stored = 0"))
    ).isEmpty():
        apply_clock_correction = make_median_corrector(
            read_table(spark, data_dir, CLOCK_OFFSETS)
        )
        store.table(SEGMENTS).append(
            with_start_text(apply_clock_correction(missing_segments), zone)
        )
    rows_by_table = {
        REJECTS: pings.filter("times_rejected = 0 and reason is not null"),
        REVISED_REJECTS: pings.filter("times_rejected > 0"),
    }
    for spec, df in rows_by_table.items():
        if not df.isEmpty():
            store.table(spec).append(df)
    outcome_expr = "if(reason is null, 'stored', 'rejected') as outcome"
    return pings.selectExpr(*PING_KEY, "first_ns", "fate", outcome_expr, "reason")


def _classify_sightings(
    store: Store, data_dir: str, since: datetime | None, timing: SessionTiming
) -> DataFrame:
    """Classify pings from ``since`` on, looking back one session gap to exclude earlier starts."""
    spark = store.spark
    lookback_start = since and since - timing.gap
    sightings = read_table(spark, data_dir, ICMP_OBSERVATIONS).filter(
        is_on_time(timing.lateness)
    )
    outcomes = classify_ping_outcomes(
        filter_time_range(sightings, "epoch_ns", lookback_start),
        read_table(spark, data_dir, TOPOLOGY),
        filter_time_range(store.table(SEGMENTS).read(), "start_ns", lookback_start),
        read_current_rejects(store, lookback_start),
        timing.gap,
    )
    return filter_time_range(outcomes, "first_ns", since)
