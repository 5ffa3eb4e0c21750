"""Conversions between the storage and reporting formats for hop latencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from hopscope.functions.numbers import floor_div
from hopscope.functions.times import (
    NS_PER_SECOND,
    NS_PER_US,
    format_local_timestamp,
    ns_to_timestamp,
)
from hopscope.operators.skew import join_summary
from hopscope.path import (
    CORRECTED_RADIO_HOPS,
    DOWNLINK_HOPS,
    HOP_COLUMNS,
    HOPS,
    PING_KEY,
    STEPS,
    UPLINK_HOPS,
)

# Current name to legacy label. Two labels are off by one step, and the uplink backhaul hop has none.
_LEGACY_LABELS = {
    "ue_xran": "ue_xran",
    "xran_epc": "xran_epc",
    "cloudlet_proc": "cloudlet_epc",
    "cloudlet_epc": "epc_cloudlet",
    "epc_xran": "epc_xran",
    "xran_ue": "xran_ue",
    "rtt": "rtt",
    "offset": "offset",
    "ue_xran_adjust": "ue_xran_adjust",
    "xran_ue_adjust": "xran_ue_adjust",
}

# SQL expressions that derive each reported metric from a stored row.
METRICS = {
    **dict(zip(HOPS, HOP_COLUMNS, strict=True)),
    "ue_xran_adjust": "ue_xran_ns - offset_ns",
    "xran_ue_adjust": "xran_ue_ns + offset_ns",
    "rtt": "end_ns - start_ns",
    "radio": "ue_xran_ns + xran_ue_ns",
    "core": "xran_epc_ns + epc_xran_ns",
    "backhaul": "epc_cloudlet_ns + cloudlet_epc_ns",
}

# Maps each path section to its (uplink, downlink) hops.
HOPS_BY_SECTION = dict(
    zip(
        ("radio", "core", "backhaul"),
        zip(UPLINK_HOPS, reversed(DOWNLINK_HOPS)),
        strict=True,
    )
)


def unpivot_metrics(
    segments: DataFrame,
    metrics: Sequence[str],
    id_cols: Sequence[str] = (),
    name: str = "hop",
) -> DataFrame:
    """Unpivot non-null metrics to rows of ``id_cols``, the metric (column ``name``) and ``value``."""
    wide_df = segments.selectExpr(
        *id_cols, *(f"{METRICS[metric]} as {metric}" for metric in metrics)
    )
    return wide_df.unpivot(list(id_cols), list(metrics), name, "value").filter(
        "value is not null"
    )


def select_round_trips(archive: DataFrame) -> DataFrame:
    """Return archive rows with ``rtt_ns``, excluding uplink rows, which duplicate the downlink RTT."""
    round_trips = archive.filter("measurement in ('segments', 'downlink')")
    return round_trips.withColumn("rtt_ns", expr(METRICS["rtt"]))


def with_start_text(segments: DataFrame, timezone: str) -> DataFrame:
    """Add ``htime``, the ping's formatted local start time, to complete the ``segments`` schema."""
    return segments.withColumn(
        "htime", format_local_timestamp(ns_to_timestamp("start_ns"), timezone)
    )


def to_directional(segments: DataFrame) -> DataFrame:
    """Split each corrected segment into an uplink and a downlink row, both using uplink hop names."""
    return segments.selectExpr(
        *PING_KEY,
        "device_id",
        "start_ns",
        """stack(2,
            'uplink', ue_xran_ns, xran_epc_ns, epc_cloudlet_ns, 0L, ue_xran_adjust_ns,
            'downlink', xran_ue_ns, epc_xran_ns, cloudlet_epc_ns, cloudlet_proc_ns,
                xran_ue_adjust_ns
        ) as (direction, ue_xran_ns, xran_epc_ns, epc_cloudlet_ns, cloudlet_proc_ns,
              ue_xran_adjust_ns)""",
        "rtt_ns",
        f"{' + '.join(HOP_COLUMNS)} as stepsum_ns",
        "offset_samples",
        "offset_ns",
    )


def from_directional(directional_df: DataFrame) -> DataFrame:
    """Add ``end_ns`` and all seven hops to directional rows, with nulls for the opposite direction."""
    is_uplink = col("direction") == "uplink"
    hop_exprs = {"cloudlet_proc_ns": when(~is_uplink, col("cloudlet_proc_ns"))}
    for up, down in HOPS_BY_SECTION.values():
        hop_exprs[f"{up}_ns"] = when(is_uplink, col(f"{up}_ns"))
        hop_exprs[f"{down}_ns"] = when(~is_uplink, col(f"{up}_ns"))
    return directional_df.withColumns(
        {**hop_exprs, "end_ns": expr("start_ns + rtt_ns")}
    )


def select_directional_rows(archive: DataFrame) -> DataFrame:
    """Select archived uplink and downlink rows, using the hop names of :func:`to_directional`."""
    directional_df = archive.filter("measurement in ('uplink', 'downlink')")
    hop_exprs = (
        f"if(measurement = 'uplink', {METRICS[up]}, {METRICS[down]}) as {up}_ns"
        for up, down in (*HOPS_BY_SECTION.values(), CORRECTED_RADIO_HOPS)
    )
    return directional_df.selectExpr(
        *PING_KEY,
        "start_ns",
        "measurement as direction",
        *hop_exprs,
        "cloudlet_proc_ns",
        f"{METRICS['rtt']} as rtt_ns",
    )


def merge_history(archive: DataFrame) -> DataFrame:
    """Merge the latest row of each measurement type into one row per archived ping.

    A ``segments`` row takes precedence. Otherwise each direction supplies its own hops, and the more
    recent of the two supplies the shared columns. Nulls are never filled from older rows.
    """
    shared_cols = ("ingest_ts", "offset_ns", "end_ns", "device_id")
    measurements = ("segments", "uplink", "downlink")
    latest_expr = f"max(struct({', '.join((*shared_cols, *HOP_COLUMNS))}))"
    origin_expr = """case
        when segments is not null then 'segments'
        when downlink is null then 'uplink_only'
        when uplink is null then 'downlink_only'
        else 'paired' end"""
    direction_by_hop = {
        f"{hop}_ns": "uplink" if hop in UPLINK_HOPS else "downlink" for hop in HOPS
    }
    return (
        archive.filter(f"measurement in {measurements}")
        .groupBy(*PING_KEY, "start_ns")
        .agg(
            expr("count(*) as source_rows"),
            *(
                expr(f"{latest_expr} filter (where measurement = '{name}') {name}")
                for name in measurements
            ),
        )
        .selectExpr(
            *PING_KEY,
            "start_ns",
            "source_rows",
            f"{origin_expr} as origin",
            *(
                f"coalesce(segments, greatest(uplink, downlink)).{name} {name}"
                for name in shared_cols
            ),
            *(
                f"coalesce(segments, {direction}).{hop} as {hop}"
                for hop, direction in direction_by_hop.items()
            ),
        )
        .selectExpr(
            "*",
            *(f"{METRICS[name]} {name}_ns" for name in ("rtt", *CORRECTED_RADIO_HOPS)),
        )
    )


def to_legacy_format(segments: DataFrame) -> DataFrame:
    """Convert corrected segments to seconds, with the labels used by legacy dashboards and data."""
    seconds_exprs = (
        f"{new}_ns / {NS_PER_SECOND} as {old}_s" for new, old in _LEGACY_LABELS.items()
    )
    legacy_df = segments.selectExpr(*PING_KEY, "start_ns", *seconds_exprs)
    return legacy_df.withColumn("time_us", floor_div("start_ns", NS_PER_US))


def to_step_rows(step_times: DataFrame) -> DataFrame:
    """Unpivot timestamps ``e0`` to ``e7`` to one row per step. Step 0's delta is its own timestamp."""
    previous = ["bigint(null)", *(f"e{n}" for n in STEPS[:-1])]
    stack_args = ", ".join(
        f"{n}, e{n}, {previous[n]}, e{n} - nvl({previous[n]}, 0)" for n in STEPS
    )
    return step_times.selectExpr(
        *PING_KEY,
        f"stack({len(STEPS)}, {stack_args}) as (step, epoch_ns, previous_ns, delta_ns)",
        "e0 as start_ns",
        f"e{STEPS[-1]} - e0 as rtt_ns",
        " + ".join(f"(e{n} - {previous[n]})" for n in STEPS[1:]) + " as stepsum_ns",
    )


def pair_directions(archive: DataFrame) -> DataFrame:
    """Return deduplicated uplink and downlink rows for archived pings that have both directions."""
    directional_df = archive.filter("measurement in ('uplink', 'downlink')").selectExpr(
        *PING_KEY,
        "measurement as direction",
        "start_ns",
        f"{METRICS['rtt']} as rtt_ns",
        *(
            f"if(measurement = 'uplink', {up}_ns, {down}_ns) as {section}_ns"
            for section, (up, down) in HOPS_BY_SECTION.items()
        ),
        "nvl(cloudlet_proc_ns, 0) as cloudlet_proc_ns",
        "offset_ns",
    )
    pings = directional_df.groupBy(*PING_KEY).agg(
        expr("min(direction) = max(direction) as one_way")
    )
    return join_summary(
        directional_df, pings.filter("one_way").select(*PING_KEY), PING_KEY, "left_anti"
    ).distinct()
