"""Reconciliation of stored verdicts against the current sightings.

A ping's verdict is a row in ``segments`` or ``rejects``. Late-arriving sightings can invalidate a
reject. The reject row is left in place and a *revision* is appended. The revision describes the
whole ping and, at read time, supersedes every reject with the same key in its time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from hopscope.operators.pings import (
    IS_COMPLETE,
    prepare_for_aggregation,
    aggregate_ping_sessions,
)
from hopscope.path import PING_KEY

# Outcomes that can be fixed by appending a verdict or a revision. Stored hops are never retracted.
REPAIRABLE_OUTCOMES = ("undecided", "wrongly_rejected", "rejected_in_parts")

_OUTCOME_EXPR = f"""case
    when times_stored > 1 then 'doubled'
    when times_stored + times_rejected = 0 then 'undecided'
    when {IS_COMPLETE} then if(times_rejected = 0, 'stored', 'wrongly_rejected')
    when times_stored = 1 then 'spoilt'
    else if(times_rejected = 1, 'rejected', 'rejected_in_parts') end"""


def filter_previously_rejected(pings: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return the ``pings`` that are fully or partially covered by a row in ``rejects``."""
    return pings.alias("whole").join(
        rejects.alias("part"), _containment_condition(), "left_semi"
    )


def apply_reject_revisions(rejects: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply the latest ``revisions`` to ``rejects``. A null ``reason`` acts as a tombstone.

    Sightings are append-only, so a ping's latest revision is the one with the widest time range
    and the most sightings.
    """
    ping_window = Window.partitionBy(*PING_KEY).orderBy(
        "first_ns", desc("last_ns"), desc("sightings")
    )
    prev_max_last_ns = F.max("last_ns").over(
        ping_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_df = revisions.withColumn("reached_ns", prev_max_last_ns).filter(
        "nvl(first_ns > reached_ns, true)"
    )
    unchanged_df = rejects.alias("part").join(
        latest_df.alias("whole"), _containment_condition(), "left_anti"
    )
    revised_df = latest_df.filter("reason is not null")
    return unchanged_df.unionByName(revised_df, allowMissingColumns=True).select(
        *rejects.columns
    )


def classify_ping_outcomes(
    sightings: DataFrame,
    topology: DataFrame,
    segments: DataFrame,
    rejects: DataFrame,
    session_gap: timedelta,
) -> DataFrame:
    """Return each ping's outcome (``fate``) and its counts of reports, stored rows and rejects.

    A verdict has the timestamp of one of its ping's sightings, so both are aggregated in the same
    time bucket and no join is needed. Verdicts whose sightings have expired are ignored.
    """
    verdicts = segments.selectExpr(
        *PING_KEY, "start_ns as at_ns", "true as is_stored"
    ).unionByName(
        rejects.selectExpr(*PING_KEY, "first_ns as at_ns", "false as is_stored")
    )
    events = prepare_for_aggregation(sightings, topology).withColumn(
        "at_ns", col("epoch_ns")
    )
    # Verdicts use a sentinel step, distinct from path steps and the null of an unmatched sighting.
    events = events.unionByName(
        verdicts.withColumn("step", lit(-1)), allowMissingColumns=True
    )
    count_conditions = {
        "reports": "is_stored is null",
        "times_stored": "is_stored",
        "times_rejected": "not is_stored",
    }
    pings = aggregate_ping_sessions(events, session_gap, "at_ns", count_conditions)
    return pings.selectExpr(
        *PING_KEY, "first_ns", "last_ns", *count_conditions, f"{_OUTCOME_EXPR} as fate"
    )


def _containment_condition() -> Column:
    same_key = " and ".join(f"part.{name} = whole.{name}" for name in PING_KEY)
    return expr(
        f"{same_key} and part.first_ns between whole.first_ns and whole.last_ns"
    )
