"""Health metrics for the network, the probes and their clocks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from hopscope.functions.times import (
    arrival_lag_ns,
    is_on_time,
    ns_to_timestamp,
    utc_date,
)
from hopscope.operators.labels import with_address_names, with_site, with_step
from hopscope.operators.ordering import with_previous_value, with_row_number
from hopscope.operators.pings import (
    STEP_MASK,
    get_earliest_step_times,
    filter_path_probes,
)
from hopscope.operators.quantiles import MEDIAN, Quantile, exact_median, exact_quantiles
from hopscope.operators.reports import to_ms_exprs
from hopscope.operators.skew import join_summary, apply_with_skew_handling
from hopscope.path import ALL_STEPS_MASK, LINK_KEY, PATH_PROBES, PING_KEY, STEPS
from hopscope.session import materialize


def loss_by_step(
    sightings: DataFrame, topology: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count pings by site and last observed step.

    A missing earlier step is a missed capture rather than packet loss, since the ping got further.
    """
    pings = (
        with_step(filter_path_probes(sightings), topology)
        .groupBy(*PING_KEY)
        .agg(expr("nvl(max(step), -1) as last_step"), expr(f"{STEP_MASK} as step_mask"))
    )
    return (
        with_site(pings, runs)
        .groupBy("site", "last_step")
        .agg(
            expr("count(*) as pings"),
            expr("count_if(bit_count(step_mask) <= last_step) as with_holes"),
        )
        .selectExpr("*", "pings / sum(pings) over (partition by site) as share")
    )


def find_unknown_links(
    sightings: DataFrame, topology: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find links missing from the topology and count the otherwise complete pings each affects."""
    sightings = filter_path_probes(sightings)
    unmatched = materialize(
        sightings.join(topology, list(LINK_KEY), "left_anti")
        .groupBy(*PING_KEY, *LINK_KEY)
        .agg(
            expr("count(*) as sightings"),
            expr("min(epoch_ns) as first_ns"),
            expr("max(epoch_ns) as last_ns"),
        )
    )
    affected = join_summary(
        sightings, unmatched.select(*PING_KEY), PING_KEY, "left_semi"
    )
    step_masks = (
        with_step(affected, topology)
        .groupBy(*PING_KEY)
        .agg(expr(f"{STEP_MASK} as step_mask"))
    )
    links = (
        join_summary(unmatched, step_masks, PING_KEY)
        .groupBy(*LINK_KEY)
        .agg(
            expr("sum(sightings) as sightings"),
            expr("count(*) as pings"),
            expr(f"count_if(step_mask = {ALL_STEPS_MASK}) as otherwise_complete"),
            expr("min(first_ns) as first_ns"),
            expr("max(last_ns) as last_ns"),
        )
    )
    metric_cols = links.drop(*LINK_KEY).columns
    return with_address_names(links, nodes).select(
        *LINK_KEY, "src_role", "dst_role", *metric_cols
    )


def find_probe_outages(sightings: DataFrame) -> DataFrame:
    """Find streaks of consecutive missed pings for each device and probe."""
    pings = (
        filter_path_probes(sightings)
        .groupBy("device_id", *PING_KEY)
        .agg(
            expr("min(epoch_ns) as epoch_ns"),
            *(expr(f"bool_or(probe = '{probe}') as {probe}") for probe in PATH_PROBES),
        )
    )
    return apply_with_skew_handling(
        materialize(pings), ["device_id"], _find_missed_streaks
    )


def run_quality(sightings: DataFrame, topology: DataFrame) -> DataFrame:
    """Compute device-side packet loss, longest loss streak, median RTT and jitter for each run."""
    last_step = STEPS[-1]
    device_sightings = with_step(
        sightings, topology.filter(f"step in (0, {last_step})"), "inner"
    )
    sent = get_earliest_step_times(device_sightings).filter("e0 is not null")
    sent = materialize(sent.selectExpr(*PING_KEY, "e0", f"e{last_step} - e0 as rtt_ns"))
    return apply_with_skew_handling(sent, ["run_id"], _compute_run_quality)


def estimate_server_clock_skew(segments: DataFrame, runs: DataFrame) -> DataFrame:
    """Count negative backhaul latencies and estimate server clock skew per site and day.

    Assumes the minimum latency is the same in both directions. A server clock that runs ahead
    increases the measured uplink latency and decreases the downlink latency by the same amount.
    """
    hops = {"up": "epc_cloudlet_ns", "down": "cloudlet_epc_ns"}
    return (
        with_site(segments, runs)
        .groupBy("site", utc_date(ns_to_timestamp("start_ns")).alias("event_date"))
        .agg(
            *(
                expr(f"count({hop}) as {direction}_samples")
                for direction, hop in hops.items()
            ),
            *(
                expr(f"count_if({hop} < 0) as negative_{direction}")
                for direction, hop in hops.items()
            ),
            *(
                expr(f"min({hop}) as min_{direction}_ns")
                for direction, hop in hops.items()
            ),
        )
        .filter("up_samples > 0 and down_samples > 0")
        .selectExpr("*", "min_up_ns / 2 - min_down_ns / 2 as server_ahead_ns")
    )


def arrival_lag(sightings: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Compute capture-to-ingestion lag statistics and count late sightings for each probe."""
    lags = sightings.select(
        "probe", arrival_lag_ns().alias("lag"), is_on_time(allowed_lateness).alias("ok")
    )
    extra_aggs = [
        expr("count_if(not ok) late"),
        expr("min(lag) as min"),
        expr("max(lag) as max"),
    ]
    quantiles = {"median": MEDIAN, "p99": Quantile(99)}
    return exact_quantiles(
        lags, ["probe"], "lag", quantiles, also=extra_aggs, hot=True
    ).selectExpr(
        "probe",
        "samples as sightings",
        "late as late_sightings",
        *to_ms_exprs("min", *quantiles, "max"),
    )


def probe_status(sightings: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Return total and late sighting counts and the latest timestamps per device and probe."""
    return sightings.groupBy("device_id", "probe").agg(
        expr("count(*) as sightings"),
        count_if(~is_on_time(allowed_lateness)).alias("late_sightings"),
        expr("max(ingest_ts) as last_ingest_ts"),
        expr("max(epoch_ns) as last_epoch_ns"),
    )


def _find_missed_streaks(pings: DataFrame, hot: bool) -> DataFrame:
    # Gaps and islands: the difference between a ping's row number among all the device's pings and
    # among those the probe missed is constant within a streak, so it serves as the streak ID.
    missed = (
        with_row_number(
            pings, ["device_id"], ["epoch_ns", *PING_KEY], "ping_no", hot=hot
        )
        .unpivot(
            ["device_id", *PING_KEY, "epoch_ns", "ping_no"],
            list(PATH_PROBES),
            "probe",
            "seen",
        )
        .filter("not seen")
    )
    return (
        with_row_number(missed, ["device_id", "probe"], ["ping_no"], "miss_no", hot=hot)
        .groupBy("device_id", "probe", expr("ping_no - miss_no as stretch"))
        .agg(
            expr("min_by(run_id, ping_no) as first_run_id"),
            expr("min_by(sequence, ping_no) as first_sequence"),
            expr("min(epoch_ns) as start_ns"),
            expr("max(epoch_ns) as end_ns"),
            expr("count(*) as pings"),
        )
        .drop("stretch")
    )


def _compute_run_quality(sent: DataFrame, hot: bool) -> DataFrame:
    run_key, order_by = ["run_id"], ["e0", "sequence"]
    numbered = with_row_number(sent, run_key, order_by, "ping_no", hot=hot).selectExpr(
        "*", "if(rtt_ns is null, null, struct(ping_no, rtt_ns)) as answer"
    )
    loss_streak_expr = "if(rtt_ns is null, ping_no - nvl(last_answer.ping_no, 0), 0)"
    run_stats = (
        with_previous_value(
            numbered, run_key, order_by, "answer", "last_answer", hot=hot
        )
        .groupBy(*run_key)
        .agg(
            expr("count(*) as sent"),
            expr("count(rtt_ns) as answered"),
            expr(f"max({loss_streak_expr}) as longest_loss"),
            expr("avg(abs(rtt_ns - last_answer.rtt_ns)) as jitter"),
        )
    )
    medians = exact_median(sent, run_key, "rtt_ns", hot=hot).selectExpr(
        *run_key, "median as median_rtt"
    )
    return run_stats.join(medians, run_key, "left").selectExpr(
        *run_key,
        "sent",
        "answered",
        "longest_loss",
        *to_ms_exprs("median_rtt", "jitter"),
    )
