"""Compute the ping outcomes of a job that polls the sightings at a fixed interval.

Each poll stores the pings that are complete given the sightings so far, and rejects those that have
timed out. The deciding poll is derived from a ping's own arrival times, so a single query plan
covers any number of polls without replaying them.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct, when

from hopscope import defaults
from hopscope.functions.numbers import floor_to
from hopscope.functions.times import nanoseconds, ns_to_timestamp
from hopscope.operators.pings import (
    STEP_MASK,
    diagnostic_aggregates,
    prepare_for_aggregation,
    ping_aggregates,
)
from hopscope.path import ALL_STEPS_MASK, LINK_KEY, PING_KEY, STEPS


@dataclass(frozen=True)
class PollSchedule:
    """A schedule of polls that run at multiples of ``interval`` and read all earlier arrivals.

    An incomplete ping is rejected once its first sighting is older than ``grace``, if set.
    """

    interval: timedelta = defaults.POLL_INTERVAL
    grace: timedelta | None = defaults.ALLOWED_LATENESS

    def __post_init__(self):
        if self.interval <= timedelta(0):
            raise ValueError("the interval between polls must be positive")

    def poll_after(self, arrival_ns: Column | str) -> Column:
        """Return the time of the first poll strictly after ``arrival_ns``."""
        return floor_to(arrival_ns, nanoseconds(self.interval)) + nanoseconds(
            self.interval
        )

    def poll_by(self, arrival_ns: int) -> int:
        """Return the time of the last poll at or before ``arrival_ns``."""
        return arrival_ns - arrival_ns % nanoseconds(self.interval)


def get_first_seen_links(sightings: DataFrame) -> DataFrame:
    """Deduplicate by ping and link, keeping the row first visible to polls (lowest ``seen_ns``)."""
    order_cols = ["seen_ns", "ingest_ts", "epoch_ns", "device_id"]
    other_cols = [
        name
        for name in sightings.columns
        if name not in (*PING_KEY, *LINK_KEY, *order_cols)
    ]
    first_row = F.min(struct(*order_cols, *other_cols)).alias("first")
    return (
        sightings.groupBy(*PING_KEY, *LINK_KEY)
        .agg(first_row)
        .select(*PING_KEY, *LINK_KEY, "first.*")
    )


def with_deciding_poll(
    links: DataFrame, topology: DataFrame, schedule: PollSchedule
) -> DataFrame:
    """Add ``poll_ns``, the time of the poll that stores or rejects each ping, or null if none does.

    ``links`` comes from :func:`get_first_seen_links`, so the window sees only distinct links.
    """
    next_poll = schedule.poll_after("seen_ns")
    ping_window = Window.partitionBy(*PING_KEY)
    cumulative_window = ping_window.orderBy(next_poll)
    has_all_steps = expr(STEP_MASK).over(cumulative_window) == ALL_STEPS_MASK
    deciding_poll = when(
        has_all_steps & (count("*").over(cumulative_window) == len(STEPS)), next_poll
    )
    if schedule.grace is not None:
        timeout_poll = schedule.poll_after(col("seen_ns") + nanoseconds(schedule.grace))
        deciding_poll = least(deciding_poll, timeout_poll)
    return (
        prepare_for_aggregation(links, topology)
        .withColumn("poll_ns", deciding_poll)
        .withColumn("poll_ns", F.min("poll_ns").over(ping_window))
    )


def aggregate_at_deciding_poll(links_with_poll: DataFrame) -> DataFrame:
    """Aggregate each ping from :func:`with_deciding_poll` as of its deciding poll, ``poll_ts``."""
    visible_links = links_with_poll.filter("seen_ns < poll_ns").withColumn(
        "poll_ts", ns_to_timestamp("poll_ns")
    )
    return visible_links.groupBy(*PING_KEY, "poll_ts").agg(
        *ping_aggregates(), *diagnostic_aggregates()
    )
