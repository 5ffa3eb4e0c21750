"""Experiment jobs that measure round-trip time (RTT) per probe instead of per-step timestamps.

Ping logs come from the ``ping_logs`` table or from a ``log_dir`` of text files. Once they are
ingested into ``data_dir``, reports read the stored RTTs and no longer need the logs.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hopscope.operators import experiments
from hopscope.operators.skew import prepare_lookup
from hopscope.session import materialize
from hopscope.sources.logs import parse_ping_logs
from hopscope.sources.readers import read_files, read_table, read_tables
from hopscope.sources.store import Store
from hopscope.sources.tables import (
    DEVICE_RTTS,
    EXPERIMENT_RTTS,
    NETWORK_NODES,
    PACKETS,
    PING_LOGS,
    PING_RUNS,
)

__all__ = [
    "experiment_breakdown",
    "experiment_campaign",
    "experiment_probe_ingest",
    "experiment_role_counts",
    "experiment_rtt_join",
    "experiment_summary",
    "ping_log_ingest",
]

_log = logging.getLogger(__name__)


def ping_log_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
) -> DataFrame:
    """Ingest RTTs from device ping logs and return them numbered within each experiment.

    Files are identified by path, so a file can be redelivered with appended lines. The job fails
    if a previously ingested line has changed. Replies are numbered in file path order, regardless
    of delivery order, so name log files by their start time.
    """
    table = Store(spark, store_dir).table(DEVICE_RTTS)
    line_key = ["experiment", "log_id", "line_no"]
    replies = parse_ping_logs(read_files(spark, data_dir, PING_LOGS, log_dir))
    if table.exists():
        replies = materialize(replies)
        existing = table.read_matching(replies, "experiment").selectExpr(
            *line_key, "rtt_ns loaded_ns"
        )
        replies = materialize(
            replies.join(existing, line_key, "left").filter("not rtt_ns <=> loaded_ns")
        )
        if changed_row := replies.filter("loaded_ns is not null").first():
            raise ValueError(
                f"a log of experiment {changed_row.experiment} has changed since it was loaded; "
                "deliver new replies under a new name"
            )
    table.append(replies)
    numbered = experiments.number_replies(table.read())
    return numbered.select("log_id", "line_no", "experiment", "reply_no", "rtt_ns")


def experiment_probe_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute request-to-reply RTTs at the core and server probes and store them by experiment."""
    table = Store(spark, store_dir).table(EXPERIMENT_RTTS)
    inputs = read_tables(spark, data_dir, PACKETS, PING_RUNS, NETWORK_NODES)
    table.append(experiments.compute_reply_rtts(*inputs))
    return table.read().select(
        "experiment", "run_id", "probe", "frame_no", "src", "dst", "data_time", "rtt_ns"
    )


def experiment_role_counts(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Count each experiment's per-role and joined rows, and check that the counts match."""
    logged_experiments = read_files(
        spark, data_dir, PING_LOGS, log_dir, with_empty=True
    ).select("experiment")
    replies = _read_replies(spark, data_dir, log_dir).unionByName(
        logged_experiments, allowMissingColumns=True
    )
    return experiments.count_by_role(replies, _read_probe_rtts(spark, data_dir))


def experiment_rtt_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ping's RTTs from both sides of the core and from the server into one row.

    Rows with the same payload timestamp are matched one-to-one in arrival order.
    """
    return experiments.match_rtts(_read_probe_rtts(spark, data_dir))


def experiment_summary(
    spark: SparkSession, data_dir: str, *, log_dir: str | None = None
) -> DataFrame:
    """Split each experiment's median RTT into radio, core, backhaul and server latency.

    The split uses per-role medians, so it tolerates lost pings.
    """
    replies = _read_replies(spark, data_dir, log_dir)
    return experiments.median_shares(replies, _read_probe_rtts(spark, data_dir))


def experiment_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    log_dir: str | None = None,
    experiment: int | None = None,
) -> DataFrame:
    """Decompose RTTs into radio, core and backhaul latency for one or all experiments.

    If the device and probe ping counts differ, ``counts_match`` is false and a warning is logged.
    That experiment's radio latency is unreliable because it is computed from unrelated pings.
    """
    experiment_ids = () if experiment is None else [experiment]
    replies = materialize(
        _filter_experiments(_read_replies(spark, data_dir, log_dir), experiment_ids)
    )
    return _compute_breakdown(
        replies, _filter_experiments(_read_probe_rtts(spark, data_dir), experiment_ids)
    )[1]


def experiment_campaign(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    log_dir: str | None = None,
    only: Sequence[int] = (),
) -> DataFrame:
    """Ingest new ping logs and aggregate segment latency by site, mobility and traffic.

    The report covers all stored RTTs, or those of the experiments in ``only``, so it also runs
    without any logs. ``mismatched`` counts the experiments with lost or duplicated pings.
    """
    store = Store(spark, store_dir)
    ping_log_ingest(spark, data_dir, store.root, log_dir=log_dir)
    replies = store.table(DEVICE_RTTS).read()
    rtts = _read_probe_rtts(spark, data_dir)
    replies, breakdown = _compute_breakdown(
        _filter_experiments(replies, only), _filter_experiments(rtts, only)
    )
    return experiments.aggregate_by_condition(
        replies, breakdown, read_table(spark, data_dir, PING_RUNS)
    )


def _compute_breakdown(
    replies: DataFrame, rtts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the replies and the per-segment RTT breakdown, both with a ``counts_match`` flag."""
    counts = experiments.count_by_role(replies, rtts)
    match_flags = prepare_lookup(
        counts.selectExpr("experiment", "device_rows = joined_rows counts_match")
    )
    if mismatch_count := match_flags.filter("not counts_match").count():
        _log.warning("device and probe counts differ in %d experiments", mismatch_count)
    breakdown = experiments.decompose_rtts(experiments.number_replies(replies), rtts)
    return replies.join(match_flags, "experiment"), breakdown.join(
        match_flags, "experiment"
    )


def _filter_experiments(df: DataFrame, experiment_ids: Sequence[int]) -> DataFrame:
    return df.filter(col("experiment").isin(*experiment_ids)) if experiment_ids else df


def _read_replies(spark: SparkSession, data_dir: str, log_dir: str | None) -> DataFrame:
    table = Store(spark, data_dir).table(DEVICE_RTTS)
    if table.exists() and not log_dir:
        return table.read()
    return parse_ping_logs(read_files(spark, data_dir, PING_LOGS, log_dir))


def _read_probe_rtts(spark: SparkSession, data_dir: str) -> DataFrame:
    return experiments.with_roles(
        *read_tables(spark, data_dir, EXPERIMENT_RTTS, NETWORK_NODES)
    )
